"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.config import run_folder

TEXTS_AT_ONCE = 256
# Long texts make large batches: Spark's own bounds (10,000 rows or 64 MB) cost an
# executor hundreds of megabytes, in the JVM and in Python, without being faster.
BATCH_BOUNDS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
PACKAGE_FOLDER = str(Path(__file__).resolve().parents[2])


def bound_batches(spark: SparkSession) -> None:
    """Keep batches sent to Python small, unless the session has its own bounds."""
    for key, value in BATCH_BOUNDS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table.  Python workers started from now on also find this package
    where the session's own Python found it, for a session in another folder."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_FOLDER not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([PACKAGE_FOLDER, *filter(None, paths)])
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` (null: empty), so that other columns of the
    input can have any name."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as tell it from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, each: Callable[[list[str]], dict[str, Any]], schema: str, setup: Callable | None = None) -> DataFrame:
    """Add to every row of ``df`` what ``each`` makes of its ``text``.

    ``each`` gets a few hundred texts and returns a list or array for each
    new column of ``schema``; ``setup``, if given, makes ``each`` once a task.
    All columns but ``text`` are passed on.  If the result has ``rows``, it holds
    the place of the text that each new row belongs to; else each text has one.
    """
    bound_batches(df.sparkSession)
    keep = [c for c in df.columns if c != "text"]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != "text")
    new = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = setup() if setup else each
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = make(part.column("text").to_pylist())
                if "rows" in found:
                    part = part.take(pa.array(found["rows"], type=pa.int64()))
                columns = [part.column(c) for c in keep] + [pa.array(found[f.name], type=f.type) for f in new]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *new.names])

    return df.mapInArrow(run, f"{kept}, {schema}" if kept else schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, use: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents to learn from: ``doc_id``, ``text``, ``label``.

    ``use`` tells by ``doc_id`` which labels may be read.  Labels other than 0
    and 1 are left out; of several labels of one document the largest holds.
    The rows are the first ones by a hash of their id, so runs agree.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(column).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & use).groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id")


def id_remainder(parts: int) -> Column:
    """The CRC-32 of ``doc_id`` as text, modulo ``parts``: a fold that never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
