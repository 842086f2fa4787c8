"""Near-duplicate documents by MinHash bands, odd sketches and full sets.

A document is the set of its five-word shingles.  Documents with equal sets
collapse into one.  Each set gets MinHash samples; bands of them name buckets,
and all samples are folded into an odd sketch, a small bitmap of parities: the
population count of two sketches' XOR grows with the samples that differ, which
is precise for similar sets and clears most chance meetings without their texts.

What is left is confirmed on full sets, in two steps.  First every document is
compared with one document of its buckets, so that a group of copies costs one
comparison for each member, however large it is.  Then documents that share a
bucket but not yet a component are compared: pair by pair between small
components, while the members of a large one are dealt to blocks, and each
document that may belong to it is looked up in an index of every block.
"""

from __future__ import annotations

from math import exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, map_texts, stored
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import WordCodes

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 24, 4
SKETCH_LONGS = 8
BROADCAST_IDS = 1_000_000
SHINGLES_AT_ONCE = 4096
REMEMBERED_WORDS = 50_000  # hashing a word again is cheaper than the memory of more
LARGE_GROUP = 32
ROWS_PER_BLOCK = 512
_RANDOM = np.random.default_rng(7)
_FACTORS = (_RANDOM.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: list[str]) -> list[bytes]:
    """Words are runs without ASCII white space, with A-Z in lower case."""
    digest = xxhash.xxh3_64_digest
    return [b"".join(map(digest, w.encode().lower().split())) for w in words]


def word_hashes() -> WordCodes:
    return WordCodes(_word_hashes, np.uint64, remembered=REMEMBERED_WORDS)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The sorted distinct shingles of a text; one of all words if it is shorter."""
    n = len(words)
    if not n:
        return words
    size = min(n, SHINGLE_WORDS)
    x = np.full(n - size + 1, size, dtype=np.uint64)
    for k in range(size):
        x = x * _STEP + words[k : n - size + 1 + k]
    return np.unique(_mix(x))


def signature(shingles: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The bucket of each band, and the odd sketch, of a set that isn't empty."""
    x = shingles.astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(x), SHINGLES_AT_ONCE):
        np.minimum(least, (x[at : at + SHINGLES_AT_ONCE] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    samples = _mix(least + (np.arange(len(least), dtype=np.uint64) << np.uint64(32)))
    band = np.zeros(BANDS, dtype=np.uint64)
    for column in samples.reshape(BANDS, ROWS).T:
        band = _mix(band * _STEP + column)
    parity = np.bincount((samples % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return band.view(np.int64).tolist(), np.packbits(parity.astype(np.uint8)).view(np.int64)


def most_differing_bits(percent: int = PERCENT) -> int:
    """More bits than this differ for hardly any pair at the threshold."""
    samples, bits, alike = BANDS * ROWS, 64 * SKETCH_LONGS, percent / 100
    differing = samples * (1 - alike) + 5 * sqrt(samples * alike * (1 - alike))
    return int(bits / 2 * (1 - exp(-4 * differing / bits)) + 2 * sqrt(samples * (1 - alike)))


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key``, ``bands`` and the sketch ``s0``, ``s1``, ..."""

    def setup():
        hashes = word_hashes()

        def each(texts: list[str]) -> dict:
            found: dict[str, list] = {"n_shingles": [], "set_key": [], "bands": []}
            sketches = np.zeros((len(texts), SKETCH_LONGS), dtype=np.int64)
            for sketch, words in zip(sketches, hashes(texts), strict=True):
                shingles = shingle_set(words)
                found["n_shingles"].append(len(shingles))
                found["set_key"].append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
                bands = None
                if len(shingles):
                    bands, sketch[:] = signature(shingles)
                found["bands"].append(bands)
            return found | {f"s{k}": sketches[:, k] for k in range(SKETCH_LONGS)}

        return each

    longs = ", ".join(f"s{k} long" for k in range(SKETCH_LONGS))
    return map_texts(id_and_text(docs), None, f"n_shingles long, set_key binary, bands array<long>, {longs}", setup)


def _could_link(a: str, b: str, percent: int) -> Column:
    """By their sizes and sketches."""
    bits = " + ".join(f"bit_count({a}.s{k} ^ {b}.s{k})" for k in range(SKETCH_LONGS))
    least, most = f"least({a}.n_shingles, {b}.n_shingles)", f"greatest({a}.n_shingles, {b}.n_shingles)"
    return F.expr(f"100 * {least} >= {percent} * {most} and {bits} <= {most_differing_bits(percent)}")


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the documents with the given ids."""

    def setup():
        hashes = word_hashes()
        return lambda texts: {"shingles": [shingle_set(w).tobytes() for w in hashes(texts)]}

    # Ids of at most BROADCAST_IDS documents take a few megabytes.
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return map_texts(id_and_text(docs).join(ids, "doc_id"), None, "shingles binary", setup).withColumnRenamed("doc_id", "node")


def confirmed_links(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    pairs = stored(pairs.select("a", "b"), "candidate_pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_full_sets(docs, stored(ids, "candidate_ids")), "shingle_sets")
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")

    def confirm(batches):
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, type=pa.bool_()))

    return stored(both.mapInArrow(confirm, "a long, b long"), "confirmed_links")


def _match_block(pdf: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Link each probe to one similar member of each other component in the block."""
    sets = [np.frombuffer(s, dtype=np.uint64) for s in pdf["shingles"]]
    nodes, probing = pdf["node"].to_numpy(), pdf["probing"].to_numpy(dtype=bool)
    members, groups = np.flatnonzero(~probing), pdf["component"].to_numpy()
    sizes = np.array([len(sets[i]) for i in members], dtype=np.int64)
    values = np.concatenate([sets[i] for i in members]) if len(members) else np.empty(0, dtype=np.uint64)
    order = np.argsort(values)
    values, owner = values[order], np.repeat(np.arange(len(members)), sizes)[order]
    found = []
    for i in np.flatnonzero(probing) if len(members) else ():
        low, high = (np.searchsorted(values, sets[i], side=side) for side in ("left", "right"))
        n = high - low
        at = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
        common = np.bincount(owner[at], minlength=len(members))
        alike = np.flatnonzero(100 * common >= percent * (len(sets[i]) + sizes - common))
        others, first = np.unique(groups[members[alike]], return_index=True)
        found += [(nodes[i], nodes[members[alike[k]]]) for k, group in zip(first, others, strict=True) if group != groups[i]]
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def links_to_many(placed: DataFrame, crowded: DataFrame, groups: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links to large components and within crowded buckets.

    ``placed`` has ``bucket``, ``node``, ``component`` and its ``size``;
    ``crowded`` has the buckets with many documents of small components.  Of two
    large components, the members of the smaller are looked up in the other.
    """
    large = placed.where(F.col("size") > LARGE_GROUP).select("bucket", F.col("component").alias("other"), F.col("size").alias("other_size")).distinct()
    smaller = F.expr("struct(size, component) < struct(other_size, other)")
    probes = placed.join(large, "bucket").where(smaller).select(F.concat(F.lit("component "), "other").alias("home"), "node", "component").distinct()
    bucket = F.concat(F.lit("bucket "), "bucket").alias("home")
    crowd = stored(placed.where(F.col("size") <= LARGE_GROUP).join(crowded, "bucket").select(bucket, "node", "component"), "crowds")
    probes = stored(probes.unionByName(crowd), "probes")
    members = groups.select(F.concat(F.lit("component "), "component").alias("home"), "node", "component").unionByName(crowd)
    members = stored(members.join(probes.select("home").distinct(), "home"), "probed_members")

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("home").agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).alias(name))

    plan = stored(parts(members, "blocks").join(parts(probes, "chunks"), "home"), "lookup_plan")

    def dealt(rows: DataFrame, own: str, own_parts: str, other: str, other_parts: str, probing: bool) -> DataFrame:
        rows = rows.join(plan, "home").withColumn(own, F.pmod(F.xxhash64("node"), F.col(own_parts)))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_parts) - 1)))
        return rows.select("home", "block", "chunk", "node", "component", F.lit(probing).alias("probing"))

    rows = dealt(members, "block", "blocks", "chunk", "chunks", False).unionByName(
        dealt(probes, "chunk", "chunks", "block", "blocks", True)
    )
    rows = stored(rows, "looked_up")
    sets = stored(_full_sets(docs, stored(rows.select(F.col("node").alias("doc_id")).distinct(), "looked_up_ids")), "looked_up_sets")
    matched = rows.join(sets, "node").groupBy("home", "block", "chunk").applyInPandas(lambda pdf: _match_block(pdf, percent), "a long, b long")
    return stored(matched, "links_to_many")


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents link if their sets share at least ``percent`` of their union.  A
    document without words has an empty set and links with nothing, nor does one
    without id.
    """
    rows = stored(signatures(docs), "signatures")
    usable = F.col("set_key").isNotNull() & F.col("doc_id").isNotNull()
    sketch = [f"s{k}" for k in range(SKETCH_LONGS)]
    firsts = rows.where(usable).groupBy("set_key").agg(
        F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", *sketch))
    )
    sets = stored(firsts, "distinct_sets")
    met = sets.select("node", "n_shingles", *sketch, F.explode("bands").alias("bucket"))
    centres = met.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    # Each set's one partner: the centre that it shares most buckets with.
    shared = met.select("node", "bucket").join(stored(centres, "buckets"), "bucket").where("node <> centre")
    shared = shared.groupBy("node", "centre").agg(F.count("*").alias("n"))
    partner = shared.groupBy("node").agg(F.max(F.struct("n", (-F.col("centre")).alias("centre"))).alias("best"))
    pairs = partner.select(F.col("node").alias("a"), (-F.col("best.centre")).alias("b"))
    plain = sets.select("node", "n_shingles", *sketch)
    pairs = pairs.join(plain.alias("x"), F.col("a") == F.col("x.node")).join(plain.alias("y"), F.col("b") == F.col("y.node"))
    links = confirmed_links(pairs.where(_could_link("x", "y", percent)).select("a", "b"), docs, percent)

    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    groups_of = stored(groups.join(sizes, "component"), "sized_groups")
    placed = met.join(groups_of, "node", "left").withColumns(
        {"component": F.coalesce("component", "node"), "size": F.coalesce("size", F.lit(1))}
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = stored(placed.join(mixed.select("bucket"), "bucket"), "mixed_buckets")
    small = placed.where(F.col("size") <= LARGE_GROUP)
    crowds = small.groupBy("bucket").agg((F.count("*") > LARGE_GROUP).alias("crowded"))
    crowds = stored(crowds, "bucket_crowds")
    small = small.join(crowds.where(~F.col("crowded")), "bucket")
    apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") < F.col("y.component"))
    rest = small.alias("x").join(small.alias("y"), apart & _could_link("x", "y", percent))
    rest = rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    many = links_to_many(placed, crowds.where("crowded").select("bucket"), groups, docs, percent)
    links = links.unionByName(confirmed_links(rest, docs, percent)).unionByName(many)

    groups = connected_components(links)
    classes = sets.select("set_key", "node").join(groups, "node", "left")
    classes = stored(classes.select("set_key", F.coalesce("component", "node").alias("component")), "set_groups")
    rows = rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key"))
    component = F.coalesce("component", "doc_id")
    return rows.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
