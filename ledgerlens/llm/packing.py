"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised once and cut only where they exceed a sequence.  Their
pieces are dealt evenly to groups of a bounded size, and each group is packed
on its own by a local search.  Every piece starts in a sequence of its own.  The
fullest underfull sequence then takes length from emptier ones: it moves a piece
in, or exchanges one or two of its pieces for a longer one.  Each change adds to
the sum of squared fills, and sequences left empty disappear.
"""

from __future__ import annotations

import array
import base64
import zlib
from collections import defaultdict
from itertools import chain, combinations
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_pairs import SPLIT_PATTERN
from ledgerlens.llm.common import id_and_text, map_texts, stored
from ledgerlens.llm.words import WordCodes

SEQUENCE_LENGTH = 1024
PIECES_PER_GROUP = 16_384
_TOKENIZERS: dict[bytes, WordCodes] = {}


def tokenizer(rank_lines: bytes) -> WordCodes:
    """Token ids of texts, by a vocabulary of base64 tokens and ranks."""
    if rank_lines not in _TOKENIZERS:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines())}
        encode = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

        def words(new: list) -> list[bytes | None]:
            # A match of the split pattern starts at each space before a word,
            # so that such words and first words (in a tuple) can stand alone.
            return [
                array.array("I", encode(w[0])).tobytes()
                if isinstance(w, tuple)
                else array.array("I", encode(" " + w)).tobytes() if w and not w[0].isspace() else None
                for w in new
            ]

        _TOKENIZERS[rank_lines] = WordCodes(words, np.uint32, True, lambda text: array.array("I", encode(text)).tobytes())
    return _TOKENIZERS[rank_lines]


def token_pieces(docs: DataFrame, rank_file: str, end_id: int, length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``length``.

    One row a piece: ``doc_id``, ``piece`` from 0, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` and, if asked for, ``ids`` (unsigned
    32-bit integers).  Only the first piece may be shorter.  A null or empty text
    has one piece that holds ``end_id`` alone.
    """
    rank_lines = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def setup():
        encode = tokenizer(rank_lines.value)
        end = np.array([end_id], dtype=np.uint32).tobytes()

        def pieces(texts: list[str]) -> dict:
            found: dict[str, list] = {k: [] for k in ("rows", "piece", "start", "length", "ids_crc32", "ids")}
            for row, ids in enumerate(encode(texts)):
                data = ids.tobytes() + end
                n = len(data) // 4
                cuts = [0, *range(n % length or length, n, length), n] if n > length else [0, n]
                for k in range(len(cuts) - 1):
                    part = data[4 * cuts[k] : 4 * cuts[k + 1]]
                    for name, value in zip(found, (row, k, cuts[k], len(part) // 4, zlib.crc32(part), part), strict=True):
                        found[name].append(value)
            return found

        return pieces

    schema = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return map_texts(id_and_text(docs), None, schema, setup)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its offset there."""
    sequence = _search(lengths.tolist(), capacity)
    sequence = np.unique(sequence, return_inverse=True)[1]
    order = np.argsort(sequence, kind="stable")
    ends = np.cumsum(lengths[order])
    before = ends - lengths[order]
    first = np.flatnonzero(np.r_[True, np.diff(sequence[order]) > 0])[: len(lengths)]
    offset = np.empty_like(lengths)
    offset[order] = before - np.repeat(before[first], np.diff(np.r_[first, len(lengths)]))
    return sequence, offset


class _Shelves:
    """Items by a whole number each; the bits of ``used`` are the numbers in use."""

    def __init__(self):
        self.items: dict[int, dict[int, None]] = defaultdict(dict)
        self.used = 0

    def add(self, number: int, item: int) -> None:
        self.items[number][item] = None
        self.used |= 1 << number

    def remove(self, number: int, item: int) -> None:
        del self.items[number][item]
        if not self.items[number]:
            self.used ^= 1 << number

    def largest(self, limit: int) -> int:
        """The largest number in use up to ``limit``, or -1."""
        return (self.used & ((2 << limit) - 1)).bit_length() - 1

    def last(self, number: int) -> int:
        return next(reversed(self.items[number]))


def _search(size: list[int], capacity: int) -> list[int]:
    """The sequence of each piece, after passes over all underfull sequences until
    one pass changes nothing or no smaller number of sequences is possible."""
    sequence = list(range(len(size)))
    inside = [[i] for i in sequence]
    fill = size.copy()
    least = -(-sum(size) // capacity)
    improved = True
    while improved and sum(f > 0 for f in fill) > least:
        improved = False
        waiting, offered = _Shelves(), _Shelves()  # sequences by fill, and their pieces by length
        for s, f in enumerate(fill):
            if 0 < f < capacity:
                waiting.add(f, s)
                for i in inside[s]:
                    offered.add(size[i], i)
        while waiting.used:
            taker = waiting.last(waiting.largest(capacity))
            waiting.remove(fill[taker], taker)
            for i in inside[taker]:
                offered.remove(size[i], i)
            while change := _best_change(size, inside[taker], capacity - fill[taker], offered, capacity):
                gain, taken, returned = change
                giver = sequence[taken]
                waiting.remove(fill[giver], giver)
                offered.remove(size[taken], taken)
                inside[giver].remove(taken)
                inside[taker].append(taken)
                sequence[taken] = taker
                for i in returned:
                    inside[taker].remove(i)
                    inside[giver].append(i)
                    sequence[i] = giver
                    offered.add(size[i], i)
                fill[taker] += gain
                fill[giver] -= gain
                if fill[giver]:
                    waiting.add(fill[giver], giver)
                improved = True
    return sequence


def _best_change(size: list[int], own: list[int], room: int, offered: _Shelves, capacity: int) -> tuple[int, int, tuple] | None:
    """The change that adds most length to a sequence with the pieces ``own``: the
    length added, the piece taken and the pieces returned for it.

    The others are no fuller, so that any length added raises the squared fills.
    """
    length = offered.largest(room)
    gain, returned = length, ()
    if gain < room:
        by_length = defaultdict(list)
        for i in own:
            by_length[size[i]].append(i)
        few = [i for same in by_length.values() for i in same[:2]]  # more of a length offer nothing new
        for back in chain(((i,) for i in few), combinations(few, 2)):
            less = sum(size[i] for i in back)
            longest = offered.largest(min(less + room, capacity))
            if longest - less > gain:
                gain, length, returned = longest - less, longest, back
                if gain == room:
                    break
    return (gain, offered.last(length), returned) if gain > 0 else None


def _in_groups(pieces: DataFrame, per_group: int) -> DataFrame:
    """Store the pieces and deal them evenly, whatever their documents are."""
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "token_pieces")
    groups = max(1, -(-pieces.count() // per_group))
    return pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).drop("row")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Every row gets a place, rows that repeat or lack other values included; a table
    without rows gives none.
    """
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields]

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(pdf["length"].to_numpy(), capacity)
        group = int(pdf["group"].iloc[0])
        return pdf.drop(columns="group").assign(sequence_id=(group << 32) + sequence, offset=offset)

    grouped = _in_groups(pieces, per_group).groupBy("group")
    return grouped.applyInPandas(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def packed_sequences(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, per_group: int = PIECES_PER_GROUP // 4) -> DataFrame:
    """Whole sequences from pieces with their ``ids``.

    One row a sequence: ``sequence_id``, ``ids``, and in order of their places
    the ``doc_ids`` and ``offsets`` of the pieces in it.
    """

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(pdf["length"].to_numpy(), capacity)
        pdf = pdf.assign(sequence_id=(int(pdf["group"].iloc[0]) << 32) + sequence, offset=offset)
        rows = pdf.sort_values(["sequence_id", "offset"]).groupby("sequence_id", sort=False)
        return pd.DataFrame(
            [(k, np.frombuffer(b"".join(g["ids"]), dtype=np.int32), g["doc_id"].tolist(), g["offset"].tolist()) for k, g in rows],
            columns=["sequence_id", "ids", "doc_ids", "offsets"],
        )

    needed = pieces.select("doc_id", "length", "ids")
    return _in_groups(needed, per_group).groupBy("group").applyInPandas(
        fill, "sequence_id long, ids array<int>, doc_ids array<long>, offsets array<long>"
    )
