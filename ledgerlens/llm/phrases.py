"""Phrases whose words keep company, mined per language from one occurrence relation.

The relation is stored once: for blocks of texts, the words in order of piece and
place.  Phrases grow by one word a pass.  A pass joins each phrase's occurrences to
the next word of the same piece, which stands right behind them in the relation,
counts the groups, and keeps the frequent ones; before the next pass only occurrences
whose beginning and end are both frequent stay.  That test reads a bitmap of fixed
size, which may let others through; counting them exactly takes those out again.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import bound_batches, stored

LEAST, LONGEST, KEPT = 30, 4, 2000
COVERED_PERCENT = 80
BLOCK_BYTES = 2 << 20
FILTER_BITS = 26
ROWS_AT_ONCE = 50_000
COUNTS = "lang string, phrase string, n bigint"
_BREAK = b"."
# All marks between pieces become full stops, tabs become spaces, A-Z lower case.
_BYTES = bytes(0x2E if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_NEXT, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """Words numbered by first occurrence; number 0 stands between pieces."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    number[_BREAK]
    words = _BREAK.join(texts).translate(_BYTES).replace(_BREAK, b" . ").split()
    ids = np.fromiter(map(number.__getitem__, words), dtype=np.int32, count=len(words))
    ids = np.r_[np.int32(0), ids, np.int32(0)]
    # Words hold no spaces, so a joined list can be cut again.
    row = {"lang": [lang], "n": [int(np.count_nonzero(ids))], "words": [b" ".join(number)], "ids": [ids.astype(np.uint16 if len(number) <= 1 << 16 else np.int32).tobytes()]}
    return pa.RecordBatch.from_pydict(row)


def occurrences(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The stored relation: blocks of ``lang``, ``n`` words, ``words`` and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size: dict[str, int] = defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                held[lang].append(text)
                size[lang] += len(text) + 1
                # Many languages fill the memory together.
                full = [lang] if size[lang] >= block_bytes else list(held) if len(held) > 8 and sum(size.values()) >= 4 * block_bytes else []
                for done in full:
                    yield _block(done, held.pop(done))
                    del size[done]
        for lang, texts in held.items():
            yield _block(lang, texts)

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text <> ''")
    return stored(rows.mapInArrow(run, "lang string, n bigint, words binary, ids binary"), "word_occurrences")


def _word_codes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = zlib.crc32(lang.encode())
    return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], dtype=np.uint64)


def _slots(codes: np.ndarray, bits: int) -> np.ndarray:
    return (codes * _SPREAD) >> np.uint64(64 - bits)


def frequent_bitmap(frequent: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of 2**``bits`` bits in which every frequent phrase has one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist(), strict=True):
                code = 0
                for word in phrase.encode().split(b" "):
                    code = (code * int(_NEXT) + xxhash.xxh3_64_intdigest(word, zlib.crc32(lang.encode()))) % (1 << 64)
                slots.append(code)
            yield pa.RecordBatch.from_pydict({"slot": _slots(np.array(slots, dtype=np.uint64), bits).astype(np.int64)})

    slot = F.col("slot")
    cells = frequent.select("lang", "phrase").mapInArrow(run, "slot bigint").groupBy(F.shiftright(slot, 6).cast("int").alias("cell"))
    found = cells.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(slot, F.lit(64)).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), dtype=np.uint64)
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _is_set(bitmap: np.ndarray, codes: np.ndarray, bits: int) -> np.ndarray:
    slots = _slots(codes, bits)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) != 0


def grown(ids: np.ndarray, codes: np.ndarray, length: int, bitmap: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases of ``length`` words in a block: where each occurs first, and
    how often.  Both its beginning and its end, one word shorter, must be frequent."""
    own = codes[ids]
    code, whole = own, ids > 0
    for k in range(1, length - 1):
        code = code[:-1] * _NEXT + own[k:]
        whole = whole[:-1] & (ids[k:] > 0)
    at = np.flatnonzero(whole)
    kept = np.zeros(len(whole), dtype=bool)
    kept[at] = _is_set(bitmap, code[at], bits)
    at = np.flatnonzero(kept[:-1] & kept[1:])
    group, first, counts = ids[at].astype(np.int64), at, at
    for k in range(1, length):
        _, first, group, counts = np.unique(group * len(codes) + ids[at + k], return_index=True, return_inverse=True, return_counts=True)
    return at[first], counts


def _counted(relation: DataFrame, length: int, bitmap: np.ndarray | None, bits: int) -> DataFrame:
    """How often each phrase of ``length`` words occurs in all texts of its language."""
    shared = relation.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, joined, data in zip(*(batch.column(c).to_pylist() for c in ("lang", "words", "ids")), strict=True):
                words = joined.split(b" ")
                ids = np.frombuffer(data, dtype=np.uint16 if len(words) <= 1 << 16 else np.int32).astype(np.int32)
                texts = pa.array(words, pa.binary()).cast(pa.string())
                if length == 1:
                    at, counts = np.arange(1, len(words)), np.bincount(ids, minlength=len(words))[1:]
                    columns = [at]
                else:
                    at, counts = grown(ids, _word_codes(lang, words), length, shared.value, bits)
                    columns = [ids[at + k] for k in range(length)]
                for i in range(0, len(at), ROWS_AT_ONCE):
                    phrases = pc.binary_join_element_wise(*(texts.take(pa.array(c[i : i + ROWS_AT_ONCE])) for c in columns), " ")
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts[i : i + ROWS_AT_ONCE])], ["lang", "phrase", "n"])

    return relation.select("lang", "words", "ids").mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(relation: DataFrame, least: int = LEAST, longest: int = LONGEST, filter_bits: int = FILTER_BITS) -> list[DataFrame]:
    """For each length from 1 to ``longest``, the phrases found ``least`` times or more."""
    found: list[DataFrame] = []
    for length in range(1, longest + 1):
        bitmap = frequent_bitmap(found[-1], filter_bits) if found else None
        found.append(stored(_counted(relation, length, bitmap, filter_bits).where(F.col("n") >= least), "frequent_phrases"))
    return found


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _wide(c: str) -> Column:
    return F.col(c).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, kept: int = KEPT, covered_percent: int = COVERED_PERCENT, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``kept`` best phrases of two to ``longest`` words in each language.

    Pieces end at punctuation and line breaks, words at spaces and tabs; A-Z count as
    lower case.  A phrase found ``a`` times is cut in two parts, found ``l`` and ``r``
    times, where 2,000,000 a / (l + r), rounded down, is lowest: its ``score``.  It must
    occur ``least`` times, and goes if a longer phrase holds it in ``covered_percent``
    of its occurrences.  ``n`` counts all words of the language; a null language counts
    as ``und``, null and empty texts have no words, and repeated rows count each.
    """
    bound_batches(docs.sparkSession)
    relation = occurrences(docs)
    by_length = frequent_phrases(relation, least, longest, filter_bits)
    parts = by_length[0]
    for more in by_length[1:-1]:
        parts = parts.unionByName(more)
    found = by_length[1]
    for more in by_length[2:]:
        found = found.unionByName(more)
    words = F.split("phrase", " ")
    found = found.withColumnRenamed("n", "a").withColumn("words", words)
    size = F.size("words")
    cut = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"), _part(F.col("words"), F.col("k") + 1, size).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")

    longer = found.where(size > 2).select("lang", "words", F.col("a").alias("whole"), F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    longer = longer.select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    longer = longer.select("lang", _part(F.col("words"), F.col("start"), F.col("length")).alias("phrase"), "whole")
    scored = scored.join(longer.groupBy("lang", "phrase").agg(F.max("whole").alias("whole")), ["lang", "phrase"], "left")
    alone = F.coalesce(_wide("whole") * 100 < _wide("a") * covered_percent, F.lit(True))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = scored.where(alone).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
    totals = relation.groupBy("lang").agg(F.sum("n").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
