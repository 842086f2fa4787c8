"""Near-duplicate embeddings among vectors of one label.

Identical vectors collapse first.  Each distinct one gets a signature of
random-hyperplane signs in several tables; vectors that share a signature are
compared exactly, as blocks of a matrix product in double precision.  A bucket
of any size is cut into blocks, and each pair of blocks is a task of its own, so
that only counts of links and a spanning set of them leave a task.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored
from ledgerlens.llm.components import connected_components

COSINE = 0.98
MISSED = 0.001
ROWS_PER_BUCKET = 256
ROWS_PER_BLOCK = 1024


def plan_tables(rows: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Signs per signature and number of tables.

    Signatures get longer with the number of rows, so that buckets stay small,
    and tables more, so that a pair at the threshold is still missed with a
    chance of at most ``missed``.
    """
    bits = max(2, ceil(log2(max(rows, 1) / ROWS_PER_BUCKET + 1)))
    meet = (1 - acos(cosine) / pi) ** bits
    return bits, ceil(log(missed) / log(1 - meet))


def _signatures(vectors: pd.Series, bits: int, tables: int) -> list[list[int]]:
    found: list = [None] * len(vectors)
    for size in set(map(len, vectors)):
        at = [i for i, v in enumerate(vectors) if len(v) == size]
        planes = np.random.default_rng(size).standard_normal((size, bits * tables))
        signs = np.stack(vectors.iloc[at].to_list()).astype(np.float64) @ planes > 0
        codes = signs.reshape(len(at), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
        for i, row in zip(at, codes.tolist(), strict=True):
            found[i] = row
    return found


def _link_blocks(pdf: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the vectors of one pair of blocks.

    Returns for each vector how many others it links to (``copies`` of each
    counted), and ``root``, the smallest vector that it hangs together with here.
    """
    table, left, right = (int(pdf[c].iloc[0]) for c in ("table", "left", "right"))
    vectors = np.stack(pdf["embedding"].to_list()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # no overflow or underflow of squares
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = np.stack(pdf["signatures"].to_list())
    own, copies, ids = pdf["own"].to_numpy(), pdf["copies"].to_numpy(), pdf["vec_id"].to_numpy()
    a, b = np.flatnonzero(own == left), np.flatnonzero(own == right)
    linked = vectors[a] @ vectors[b].T >= cosine
    for earlier in range(table):  # a pair counts in the first table where it meets
        linked &= codes[a, earlier][:, None] != codes[b, earlier]
    if left == right:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(pdf), dtype=np.int64)
    links[a] += linked @ copies[b]
    if left != right:
        links[b] += linked.T @ copies[a]
    root = np.arange(len(pdf))
    order = np.argsort(ids)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(ids))
    root = rank.copy()
    while True:  # spread the smallest rank along links
        new = root.copy()
        if linked.any():
            np.minimum(new[a], np.where(linked, root[b], len(ids)).min(axis=1), out=(left_new := np.empty(len(a), dtype=np.int64)))
            new[a] = left_new
            new[b] = np.minimum(new[b], np.where(linked, new[a][:, None], len(ids)).min(axis=0))
        if (new == root).all():
            break
        root = new
    found = links > 0
    return pd.DataFrame({"vec_id": ids[found], "links": links[found], "root": ids[order[root[found]]]})


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row for each vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors are compared only if their labels are equal.  Those that are null,
    empty, zero, or hold null or non-finite numbers link with nothing, and so do
    those without label or id; such rows are their own component.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    same = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(same.withColumnRenamed("first", "vec_id"), "distinct_vectors")
    largest = distinct.groupBy("label").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    bits, tables = plan_tables(largest, cosine)

    def sign(batches):
        for pdf in batches:
            yield pdf.assign(signatures=_signatures(pdf["embedding"], bits, tables))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema.fields)
    signed = stored(distinct.mapInPandas(sign, f"{fields}, signatures array<long>"), "signed_vectors")
    met = signed.select("*", F.size("embedding").alias("length"), F.posexplode("signatures").alias("table", "code"))
    bucket = ["label", "length", "table", "code"]
    # Stored, so that the join below can split a large bucket.
    sizes = stored(met.groupBy(*bucket).count().where("count > 1"), "vector_buckets")
    blocks = F.ceil(F.col("count") / ROWS_PER_BLOCK)
    met = met.join(sizes, bucket).withColumn("own", F.pmod(F.xxhash64("vec_id"), blocks))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    met = met.withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")})
    # Dealt by pair of blocks; grouping alone would keep each bucket in one task.
    compared = met.repartition(*bucket, "left", "right").groupBy(*bucket, "left", "right").applyInPandas(lambda pdf: _link_blocks(pdf, cosine), "vec_id long, links long, root long")
    compared = stored(compared, "vector_links")
    components = connected_components(compared.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(links, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    linked = rows.where(usable).join(stored(classes, "vector_classes"), ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
