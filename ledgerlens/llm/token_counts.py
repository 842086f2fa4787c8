"""Count the tokens of whole texts without keeping any token.

Only lengths leave a task.  The words of a batch that haven't been met before go
to the tokenizer together, in batches of about equal bytes; the lengths of the
others are remembered.  A text whose words can't be told apart by single spaces is
cut where the tokenizer always starts anew: before a space that a visible
character follows, unless a special token starts there.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, map_texts
from ledgerlens.llm.words import WordCodes

BATCH_CHARS = 1 << 18


def batches_of_chars(strings: list[str], size: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Cut a list into runs of about ``size`` characters; a longer string stands alone."""
    first = chars = 0
    for i, s in enumerate(strings):
        if chars and chars + len(s) > size:
            yield strings[first:i]
            first, chars = i, 0
        chars += len(s)
    if first < len(strings):
        yield strings[first:]


class TokenCounter:
    """Numbers of tokens, for a tokenizer of the kind 'byte-level BPE' given as JSON."""

    def __init__(self, tokenizer_json: str, batch_chars: int = BATCH_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        kind = json.loads(tokenizer_json)
        before = kind["pre_tokenizer"] or {}
        special = [t["content"] for t in kind["added_tokens"]]
        plain = all(not (t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"]) for t in kind["added_tokens"])
        if before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"] or kind["normalizer"] or not plain or " " in "".join(special):
            raise ValueError("texts can be cut safely only for a byte-level tokenizer without normaliser")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.batch_chars = batch_chars
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.cut = re.compile(rf" (?=[!-~\w])(?!\ (?:{self.special.pattern}))")
        self.of_words = WordCodes(self._encode_words, np.uint32, True, self._whole)

    def lengths(self, strings: list[str]) -> list[int]:
        """The number of tokens of each string, encoded as it is."""
        return [len(e) for part in batches_of_chars(strings, self.batch_chars) for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def parts(self, text: str) -> list[str]:
        """A long text in parts whose tokens are those of the text."""
        found, first = [], 0
        while m := self.cut.search(text, first + self.batch_chars):
            found.append(text[first : m.start()])
            first = m.start()
        return [*found, text[first:]]

    def _whole(self, text: str) -> bytes:
        return np.array(self.lengths(self.parts(text)), dtype=np.uint32).tobytes()

    def _encode_words(self, words: list[str | tuple[str]]) -> list[bytes | None]:
        """Words that follow a space, and first words (in a tuple).  None for those
        whose tokens depend on what stands around them."""

        def alone(w: str | tuple[str]) -> bool:
            return not self.special.search(w[0]) if isinstance(w, tuple) else bool(w) and not w[0].isspace() and not self.special.search(w)

        apart = [alone(w) for w in words]
        found = iter(self.lengths([w[0] if isinstance(w, tuple) else " " + w for w, ok in zip(words, apart, strict=True) if ok]))
        return [np.uint32(next(found)).tobytes() if ok else None for ok in apart]

    def count(self, texts: list[str]) -> list[int]:
        return [int(lengths.sum()) for lengths in self.of_words(texts)]


_COUNTERS: dict[str, TokenCounter] = {}


def shared_counter(tokenizer_json: str) -> TokenCounter:
    """One counter for each tokenizer and Python worker."""
    if tokenizer_json not in _COUNTERS:
        _COUNTERS[tokenizer_json] = TokenCounter(tokenizer_json)
    return _COUNTERS[tokenizer_json]


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row.

    A null text counts as empty, and an empty one has no tokens.  Strings of special
    tokens inside a text count as those tokens; none are added.  Repeated rows stay.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def setup():
        counter = shared_counter(shared.value)
        return lambda texts: {"n_tokens": counter.count(texts)}

    return map_texts(id_and_text(docs).withColumn("n_bytes", F.octet_length("text").cast("long")), None, "n_tokens long", setup)
