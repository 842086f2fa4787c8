"""Byte-level BPE encoding and decoding.

A text is cut by the split pattern and every match is merged on its own:
the adjacent pair with the lowest rank first, the leftmost of equal ones.  A
segment tree over the byte positions of a match holds the rank of the pair
that starts at each position, so its root names the next merge, and a merge
updates only the paths of the merged position and its live neighbours.

Words repeat, so each Python worker remembers the ids of the words it has met;
short matches that are new are merged many at a time, each in a tree of its
own, as rows of one NumPy array.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import regex

from ledgerlens.llm.words import REMEMBERED_WORDS, WordCodes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int64).max
NO_TOKEN = (1 << 31) - 1
LONGEST_ROW = 64
_BEFORE_WORD = re.compile(r" (?=\S)")


class BytePairEncoder:
    """Encode and decode with a vocabulary given as lines of base64 token and rank."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED_WORDS):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.numerals = [str(i) for i in range(len(self.tokens))]
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {
            (self.ranks[t[:i]] << 32) | self.ranks[t[i:]]: r
            for t, r in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        }
        self.pair_rank = pairs
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_values = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.encode_batch = WordCodes(self._encode_words, np.uint32, True, self._encode_whole, remembered)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def numbers(self, ids: np.ndarray) -> str:
        """The ids in decimal, separated by spaces."""
        return " ".join(map(self.numerals.__getitem__, ids.tolist()))

    def _encode_words(self, words: list[str | tuple[str]]) -> list[bytes | None]:
        """Encode words that follow a space, and first words (in a tuple).

        The split pattern always starts a match at a space before a word, so
        such words can be encoded alone; an empty word, or one that starts with
        white space, can't be.
        """
        alone = [isinstance(w, tuple) or bool(w) and not w[0].isspace() for w in words]
        ids = iter(self._encode_strings([w[0] if isinstance(w, tuple) else " " + w for w, ok in zip(words, alone, strict=True) if ok]))
        return [next(ids) if ok else None for ok in alone]

    def _encode_whole(self, text: str) -> bytes:
        return b"".join(self._encode_strings(self._cut_before_words(text)))

    @staticmethod
    def _cut_before_words(text: str) -> list[str]:
        at = [0, *(m.start() for m in _BEFORE_WORD.finditer(text)), len(text)]
        return [text[a:b] for a, b in zip(at, at[1:], strict=False)]

    def _encode_strings(self, strings: list[str]) -> list[bytes]:
        """The ids of each string, as bytes of unsigned 32-bit integers."""
        matches, ends = [], []
        for s in strings:
            if s[1:].isalpha() and (s[0] == " " or s[0].isalpha()):
                matches.append(s)
            else:
                matches += self.split(s)
            ends.append(len(matches))
        pieces = [m.encode() for m in matches]
        known = np.array([self.ranks.get(p, -1) for p in pieces], dtype=np.int64)
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        counts = np.ones(len(pieces), dtype=np.int64)
        parts = []
        rest = known < 0
        width = 2
        while width <= LONGEST_ROW:
            rows = np.flatnonzero(rest & (sizes <= width) & (sizes > width // 2))
            if len(rows):
                ids, live = self._merge_rows([pieces[i] for i in rows], sizes[rows], width)
                counts[rows] = live.sum(axis=1)
                parts.append((np.repeat(rows, counts[rows]), ids[live]))
            width *= 2
        for i in np.flatnonzero(rest & (sizes > LONGEST_ROW)):
            ids = self.merge(pieces[i])
            counts[i] = len(ids)
            parts.append((np.full(len(ids), i), np.array(ids, dtype=np.int64)))
        start = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(start[-1], dtype=np.uint32)
        whole = np.flatnonzero(~rest)
        out[start[whole]] = known[whole]
        for piece, ids in parts:
            first = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            within = np.arange(len(piece)) - np.repeat(first, np.diff(np.r_[first, len(piece)]))
            out[start[piece] + within] = ids
        data, cuts = out.tobytes(), (4 * start[[0, *ends]]).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right  # with NO_TOKEN on either side it is no pair
        at = np.searchsorted(self.pair_keys, key)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == key, self.pair_values[at], -1)

    def _merge_rows(self, pieces: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most ``width`` bytes, one step of each at a time.

        Returns the id that starts at each byte position, and which positions
        still start a token.  All arrays are flat; a piece has ``width`` places
        in each and twice as many in ``tree``.
        """
        n = len(pieces)
        raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), dtype=np.uint8)
        place = np.tile(np.arange(width), n)
        size = np.repeat(sizes, width)
        live = place < size
        ids = np.where(live, self.byte_ids[raw], NO_TOKEN)
        ids = np.r_[ids, NO_TOKEN]  # the last place stands for what lies outside a piece
        outside = n * width
        index = np.arange(outside)
        following = np.r_[np.where(place + 1 < size, index + 1, outside), outside]
        before = np.r_[np.where(place > 0, index - 1, outside), outside]
        rank = self._rank(ids[:-1], ids[following[:-1]])
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = np.where(rank < 0, NONE, rank * width + place).reshape(n, width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        tree = np.r_[tree.ravel(), np.full(2 * width, NONE)]
        row = np.flatnonzero(tree[1 :: 2 * width][:n] < NONE)
        while len(row):
            merged, at = np.divmod(tree[row * (2 * width) + 1], width)
            at += row * width
            gone = following[at]
            after, previous = following[gone], before[at]
            ids[at], ids[gone] = merged, NO_TOKEN
            following[at], before[after] = after, at
            rank = self._rank(np.r_[merged, ids[previous]], np.r_[ids[after], merged])
            changed = np.r_[at, previous]
            value = np.where(rank < 0, NONE, rank * width + changed % width)
            changed = np.r_[changed, gone]
            root = changed // width * (2 * width)
            node = changed % width + width
            tree[root + node] = np.r_[value, np.full(len(row), NONE)]
            for _ in range(width.bit_length() - 1):
                node >>= 1
                left = root + 2 * node
                tree[root + node] = np.minimum(tree[left], tree[left + 1])
            row = row[tree[row * (2 * width) + 1] < NONE]
        ids = ids[:-1]
        return ids.reshape(n, width), (ids != NO_TOKEN).reshape(n, width)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one match of any length, by one segment tree."""
        n = len(piece)
        width = 1 << max(1, (n - 1).bit_length())
        ids: list[int] = [self.ranks[piece[i : i + 1]] for i in range(n)]
        following, before = list(range(1, n + 1)), list(range(-1, n))
        none, rank_of = width * len(self.tokens), self.pair_rank.get
        tree = [none] * (2 * width)

        def key(left: int) -> int:
            right = following[left]
            rank = rank_of((ids[left] << 32) | ids[right]) if right < n else None
            return none if rank is None else rank * width + left

        def put(position: int, value: int) -> None:
            node = position + width
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        for i in range(n):
            tree[width + i] = key(i)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = following[at]
            ids[at], ids[gone] = rank, -1
            following[at] = following[gone]
            if following[at] < n:
                before[following[at]] = at
            put(gone, none)
            put(at, key(at))
            if before[at] >= 0:
                put(before[at], key(before[at]))
        return [i for i in ids if i >= 0]


_ENCODERS: dict[bytes, BytePairEncoder] = {}


def shared_encoder(rank_lines: bytes) -> BytePairEncoder:
    """One encoder for each vocabulary and Python worker."""
    if rank_lines not in _ENCODERS:
        _ENCODERS[rank_lines] = BytePairEncoder(rank_lines)
    return _ENCODERS[rank_lines]
