"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir).  Its result is stored and read
again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import packing
from ledgerlens.llm.common import free_name, read_table, stored
from ledgerlens.llm.exact_copies import exact_copies
from ledgerlens.llm.near_copies import near_copies
from ledgerlens.llm.secrets import without_secrets
from ledgerlens.llm.toxicity import toxicity_scores

TOXIC_FROM = 0.7
END_OF_DOCUMENT = 2


def _with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key of its own to each row, in a new column, and return the column's name.

    That is ``doc_id``, unless some are null or repeated; then all rows are numbered,
    and stored so that the numbers stay.
    """
    doc_id, key = F.col("doc_id").cast("long"), free_name(docs, "row_key")
    ids = docs.select(doc_id.alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("n"))
    if ids.where("n > 1 or doc_id is null").isEmpty():
        return docs.withColumn(key, doc_id), key
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered_documents"), key


def _by_key(keyed: DataFrame, key: str) -> DataFrame:
    """Texts with their row's key as ``doc_id``."""
    return keyed.select(F.col(key).alias("doc_id"), "text")


def _without(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """Leave out the rows whose key is a ``doc_id`` of ``dropped``."""
    dropped = stored(dropped.select(F.col("doc_id").alias(key)).distinct(), "dropped_rows")
    return keyed.join(dropped, key, "left_anti").select(*[f"`{c}`" for c in keyed.columns if c != key])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored as toxic go; null and empty texts are scored too."""
    keyed, key = _with_keys(docs)
    labels = read_table(spark, sf_dir, "labels").join(keyed.select("doc_id", key), "doc_id")
    scores = toxicity_scores(_by_key(keyed, key), labels.select(F.col(key).alias("doc_id"), "toxic"))
    return _without(keyed, key, scores.where(F.col("score") >= TOXIC_FROM))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts stays; null and empty ones are equal."""
    keyed, key = _with_keys(docs)
    return _without(keyed, key, exact_copies(_by_key(keyed, key)).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays, and all without words."""
    keyed, key = _with_keys(docs)
    return _without(keyed, key, near_copies(_by_key(keyed, key)).where(~F.col("kept")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are masked; every document stays."""
    return without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of whole training sequences, and the documents in each.  A null or
    empty text adds its end mark alone."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed_sequences(packing.token_pieces(docs, ranks, END_OF_DOCUMENT, with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
