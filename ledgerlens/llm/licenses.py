"""Find licence notices: fixed phrases, and text blocks close to known notices.

Blocks are matched to notices by an exact set-similarity join.  The words of the
notices are ordered by their frequency in the whole corpus, rarest first.  A
block that holds enough of a notice must hold one of its rarest words (prefix
filter), have enough words (length filter), and have enough words left from the
first common one on (positional filter); only then are the sets compared.

A block is a paragraph: lines up to one without words, so that a notice may be wrapped
over lines and stand in comments.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, map_texts

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Whole paragraphs of common public notices.
NOTICES = {
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "apache-2.0-warranty": """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
        License for the specific language governing permissions and limitations under the License.""",
    "gpl-terms": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version.""",
    "mit-terms": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:""",
    "isc-terms": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd-terms": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:""",
    "bsd-warranty": """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED.""",
    "mpl-2.0-notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "cc-by-notice": """This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of
        this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons, PO Box 1866,
        Mountain View, CA 94042, USA.""",
    "cc0-notice": """The person who associated a work with this deed has dedicated the work to the public domain by waiving all of
        his or her rights to the work worldwide under copyright law, including all related and neighboring rights, to the
        extent allowed by law.""",
}
CONTAINMENT = 0.75
_BLOCK_END = re.compile(r"\n[^\w\n]*(?=\n)")
# Bytes between words become spaces, A-Z lower case; bytes over 0x7F belong to words.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode().translate(_WORD_BYTES).split()


def notice_frequencies(docs: DataFrame, notices: dict[str, str]) -> dict[bytes, int]:
    """In how many documents each word of the notices occurs."""
    wanted = {w for n in notices.values() for w in words_of(n)}

    def count(texts: list[str]) -> dict:
        found: Counter = Counter()
        for text in texts:
            found.update(wanted.intersection(words_of(text)))
        return {"rows": [0] * len(found), "word": list(found), "n": list(found.values())}

    counts = map_texts(id_and_text(docs).select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {w: 0 for w in wanted} | {bytes(r["word"]): r["n"] for r in counts.collect()}


class NoticeIndex:
    """Notices by their rarest words, for the containment threshold."""

    def __init__(self, notices: dict[str, str], frequency: dict[bytes, int], containment: float = CONTAINMENT):
        self.rank = {w: i for i, w in enumerate(sorted(frequency, key=lambda w: (frequency[w], w)))}
        self.notices, self.prefixes = [], {}
        for k, (label, notice) in enumerate(notices.items()):
            words = sorted(set(words_of(notice)), key=self.rank.__getitem__)
            least = ceil(containment * len(words) - 1e-9)
            self.notices.append((label, set(words), least))
            for at, word in enumerate(words[: len(words) - least + 1]):
                self.prefixes.setdefault(word, []).append((k, at))
        self.rare = frozenset(self.prefixes)

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """The labels of the notices that a block holds, and how much of each."""
        block = set(words)
        own = sorted(block & self.rank.keys(), key=self.rank.__getitem__)
        tested, found = set(), {}
        for i, word in enumerate(own):
            for k, at in self.prefixes.get(word, ()):
                label, notice, least = self.notices[k]
                if k in tested or len(own) < least or min(len(own) - i, len(notice) - at) < least:
                    continue
                tested.add(k)
                common = len(notice & block)
                if common >= least:
                    found[label] = common / len(notice)
        return found


def phrase_places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[tuple[int, str]]:
    """Where the words of a phrase stand one after another, with its label."""
    found = []
    for phrase, label in phrases:
        at = -1
        try:
            while True:
                at = words.index(phrase[0], at + 1)
                if words[at : at + len(phrase)] == phrase:
                    found.append((at, label))
        except ValueError:
            pass
    return found


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each document, an empty or null text included.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` of the phrases
    (null without any); ``base_labels`` and ``labels``, the latter with those of
    similar notices; ``score``, 1 for a phrase, else the largest containment.
    """
    frequency = notice_frequencies(docs, notices)
    cut = [(words_of(p), label) for p, label in phrases.items()]

    def setup():
        index = NoticeIndex(notices, frequency, containment)
        starts = {p[0] for p, _ in cut}

        def scan(texts: list[str]) -> dict:
            rows = []
            for text in texts:
                words = words_of(text)
                present = set(words)
                places = phrase_places(words, cut) if present & starts else []
                base = {label for _, label in places}
                found: dict[str, float] = {}
                if not index.rare.isdisjoint(present):
                    for block in _BLOCK_END.split(text):
                        for label, share in index.matches(words_of(block)).items():
                            found[label] = max(share, found.get(label, 0))
                at = [a for a, _ in places]
                rows.append(
                    (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                     ",".join(sorted(base | found.keys())), 1.0 if base else max(found.values(), default=0.0))
                )
            names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
            return dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {n: [] for n in names}

        return scan

    return map_texts(
        id_and_text(docs), None,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double", setup,
    )
