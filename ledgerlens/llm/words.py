"""Turn texts into arrays of codes, remembering the words already met.

Most words of a corpus are repeats, so a Python worker looks words up in a
dictionary and works out only those that it hasn't met.  The dictionary stops
growing at a given size; words met later are worked out again in each batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

REMEMBERED_WORDS = 300_000


class WordCodes:
    """Codes of texts cut at single spaces.

    ``encode`` gets a list of new words and returns the codes of each as the
    bytes of an array of ``dtype``.  With ``first_apart`` the first word of a
    text comes as a tuple of one string, since no space stands before it.
    ``encode`` may return None for a word whose codes depend on its neighbours;
    a text with such a word goes to ``whole`` as it is.
    """

    def __init__(
        self,
        encode: Callable[[list], list[bytes | None]],
        dtype: type,
        first_apart: bool = False,
        whole: Callable[[str], bytes] | None = None,
        remembered: int = REMEMBERED_WORDS,
    ):
        self.encode, self.dtype, self.first_apart, self.whole = encode, dtype, first_apart, whole
        self.remembered = remembered
        self.known: dict = {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        rows, gaps, new = [], [], {}
        get = self.known.get
        for text in texts:
            words = text.split(" ")
            if self.first_apart:
                words[0] = (words[0],)
            codes = list(map(get, words))
            holes = []
            try:
                at = -1
                while True:
                    at = codes.index(None, at + 1)
                    holes.append((at, words[at]))
                    new[words[at]] = None
            except ValueError:
                pass
            rows.append(codes)
            gaps.append(holes)
        found = dict(zip(new, self.encode(list(new)), strict=True)) if new else new
        arrays = []
        for text, codes, holes in zip(texts, rows, gaps, strict=True):
            for at, word in holes:
                codes[at] = found[word]
            try:
                data = b"".join(codes)
            except TypeError:
                data = self.whole(text)
            arrays.append(np.frombuffer(data, dtype=self.dtype))
        if len(self.known) < self.remembered:
            self.known.update((k, v) for k, v in found.items() if v is not None)
        return arrays
