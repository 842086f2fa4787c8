"""Jobs over the stored tables; each is a function of (spark, tables_dir)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import licenses, packing, quality, sharding, toxicity
from ledgerlens.llm.byte_pairs import shared_encoder
from ledgerlens.llm.common import id_and_text, id_remainder, map_texts, read_table
from ledgerlens.llm.exact_copies import exact_copies
from ledgerlens.llm.near_copies import near_copies
from ledgerlens.llm.near_vectors import near_vectors
from ledgerlens.llm.phrases import collocations
from ledgerlens.llm.secrets import secret_spans
from ledgerlens.llm.token_counts import token_counts
from ledgerlens.llm.vector_codes import codebook_digest, compress_vectors, with_label_errors

END_OF_DOCUMENT = 2
TOXIC_FROM, GOOD_FROM = 0.7, 0.3
MOST_TOKENS = 512


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(packing.token_pieces(docs, rank_file(), END_OF_DOCUMENT))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is kept for measuring."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = id_remainder(3) == 1
    scores = toxicity.toxicity_scores(docs, labels, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_copies(read_table(spark, tables_dir, "documents"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_scan(read_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, of near-equal bytes each."""
    shards = sharding.shard_documents(read_table(spark, tables_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is kept for measuring."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = id_remainder(5) == 0
    scores = quality.quality_scores(docs, labels, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests show that ids and bytes agree."""
    with open(rank_file(), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def setup():
        encoder = shared_encoder(ranks.value)

        def each(texts: list[str]) -> dict:
            found: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for ids in encoder.encode_batch(texts):
                found["n_tokens"].append(len(ids))
                found["ids_sha256"].append(hashlib.sha256(encoder.numbers(ids).encode()).hexdigest())
                found["decoded_sha256"].append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            return found

        return each

    docs = id_and_text(read_table(spark, tables_dir, "documents"))
    return map_texts(docs, None, "n_tokens long, ids_sha256 string, decoded_sha256 string", setup)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that nearly coincide."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word passages."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans as text."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda x: x.kind != "model")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"), F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def counted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training window."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(read_table(spark, tables_dir, "documents"), tokenizer)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short code for every embedding, with its error and that of its label."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.lit(codebook_digest(books)).alias("codebooks_sha256")
    return with_label_errors(codes).select("vec_id", "code", "error", "label_error", digest)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables_dir, "documents"))
