"""Exact duplicates, found batch by batch against an immutable snapshot.

A snapshot keeps one row for each distinct text (its digest, the copy to keep
and the number of copies) in buckets of the digest, and a binary fuse filter for
each bucket.  A new batch is first grouped on its own.  The filters then clear
most of its digests without touching the snapshot; those that may be known join
their exact bucket, and both texts are compared byte for byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import fuse_filter
from ledgerlens.llm.common import id_and_text, stored

DIGESTS_PER_BUCKET = 50_000
WHITE_SPACE = r"[\x20\x09-\x0D]"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points), and the SHA-256 of the text without
    white space.  Null counts as empty."""
    bare = F.regexp_replace("text", WHITE_SPACE, "")
    digests = id_and_text(docs).select("doc_id", F.char_length("text").alias("n_chars"), F.unhex(F.sha2(bare, 256)).alias("digest"))
    return stored(digests.withColumn("row", F.monotonically_increasing_id()), "text_digests")


def text_classes(digests: DataFrame) -> DataFrame:
    """One row for each digest: ``best``, the copy to keep, and ``size``.

    The copy with most code points is kept, then the smallest ``doc_id`` (a null
    one last), then one of the rows that repeat it.  Copies collapse before the
    shuffle.
    """
    by_worth = F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    return digests.groupBy("digest").agg(F.min(by_worth).alias("best"), F.count("*").alias("size"))


def _key(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), dtype="<u8")


def take_snapshot(classes: DataFrame, per_bucket: int = DIGESTS_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Store distinct texts, and a filter for each bucket of them."""
    classes = stored(classes, "text_snapshot")
    buckets = max(1, -(-classes.count() // per_bucket))
    classes = classes.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(_key(pdf["digest"]))
        return pd.DataFrame({"bucket": pdf["bucket"].iloc[:1], "buckets": buckets, "filter": [fuse_filter.build(keys)]})

    filters = classes.select("bucket", "digest").groupBy("bucket").applyInPandas(build, "bucket long, buckets long, filter binary")
    return classes, stored(filters, "text_filters")


def maybe_known(classes: DataFrame, filters: DataFrame) -> DataFrame:
    """The rows of a new batch's classes whose digest passes its bucket's filter."""
    buckets = filters.agg(F.coalesce(F.max("buckets"), F.lit(1))).first()[0]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema.fields)

    def screen(new: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if new.empty or known.empty:
            return new.iloc[:0].drop(columns="bucket")
        return new[fuse_filter.may_contain(known["filter"].iloc[0], _key(new["digest"]))].drop(columns="bucket")

    new = classes.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    return new.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(screen, fields)


def same_bytes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the digests of which both documents hold the same bytes.

    ``pairs`` has ``digest``, ``old_id`` and ``new_id``: one document of the
    snapshot and one of the batch for each digest, however many copies there are.
    """
    wanted = pairs.select("digest", F.explode(F.array("old_id", "new_id")).alias("doc_id"))
    bare = id_and_text(docs).select("doc_id", F.regexp_replace("text", WHITE_SPACE, "").alias("bare"))
    texts = wanted.join(bare, "doc_id")
    texts = texts.where(F.unhex(F.sha2("bare", 256)) == F.col("digest"))  # a repeated id may have other texts
    return texts.groupBy("digest").agg(F.min("bare").alias("least"), F.max("bare").alias("most")).where("least = most").select("digest")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group the documents that are equal but for white space.

    Half of the documents, by a hash of their id, are taken as the snapshot and
    the others as a new batch.  One row for each input row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; ``kept`` is true
    for exactly one row of a group, also where rows repeat or have no id.
    """
    digests = text_digests(docs)
    is_new = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    known, filters = take_snapshot(text_classes(digests.where(~is_new)))
    batch = stored(text_classes(digests.where(is_new)), "new_texts")
    hits = maybe_known(batch, filters).alias("new").join(known.alias("old"), "digest")
    hits = hits.select("digest", F.col("old.best.doc_id").alias("old_id"), F.col("new.best.doc_id").alias("new_id"))
    proven = same_bytes(hits, docs).withColumn("same", F.lit(True))
    sides = known.select("digest", "best", "size", F.lit(False).alias("is_new")).unionByName(batch.withColumn("is_new", F.lit(True)))
    # Equal digests of different bytes stay apart.
    sides = sides.join(proven, "digest", "left").withColumn("apart", F.when(F.col("same"), False).otherwise(F.col("is_new")))
    classes = sides.groupBy("digest", "apart").agg(F.min("best").alias("best"), F.sum("size").alias("group_size"), F.collect_set("is_new").alias("sides"))
    classes = stored(classes.select("digest", F.explode("sides").alias("is_new"), "best", "group_size"), "text_groups")
    rows = digests.withColumn("is_new", is_new).join(classes, ["digest", "is_new"])
    return rows.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
