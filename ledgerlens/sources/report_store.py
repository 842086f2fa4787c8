"""Store report tables as folders of parquet, JSON or CSV and read them back.

CSV has no array type, so array columns are written as JSON text and parsed
back on reading.  Surrounding spaces of text values are kept (the CSV writer
trims them unless told not to).  Reading back uses the written table's schema, so a stored
table returns with the types it was written with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

FORMATS = ("parquet", "json", "csv")


def _nested(dt) -> bool:
    return isinstance(dt, (ArrayType, MapType, StructType))


def write_table(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "parquet":
        df.write.parquet(path)
    elif fmt == "json":
        df.write.option("ignoreNullFields", "false").json(path)
    elif fmt == "csv":
        flat = df.select(
            *[F.to_json(F.col(f.name)).alias(f.name) if _nested(f.dataType) else F.col(f.name) for f in df.schema.fields]
        )
        (
            flat.write.option("header", "true")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    else:
        raise ValueError(f"unknown format {fmt}")


def read_table(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    if fmt == "csv":
        text_schema = StructType(
            [StructField(f.name, StringType() if _nested(f.dataType) else f.dataType, True) for f in schema.fields]
        )
        raw = (
            spark.read.schema(text_schema)
            .option("header", "true")
            .option("escape", '"')
            .option("multiLine", "true")
            .csv(path)
        )
        return raw.select(
            *[F.from_json(F.col(f.name), f.dataType).alias(f.name) if _nested(f.dataType) else F.col(f.name) for f in schema.fields]
        )
    raise ValueError(f"unknown format {fmt}")


def as_text(df: DataFrame) -> DataFrame:
    """One JSON text per row, for comparing tables as text."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("row"))


def same_rows(a: DataFrame, b: DataFrame, as_json: bool) -> DataFrame:
    """One-row frame with ``equal``: the tables hold the same rows with the
    same multiplicities, order ignored; and ``rows``, the number of rows of ``b``.

    Each table is read and shuffled once: rows of both are grouped together."""
    x, y = (as_text(a), as_text(b)) if as_json else (a, b)
    sides = x.select(F.struct(*x.columns).alias("row"), F.lit(False).alias("back"))
    sides = sides.union(y.select(F.struct(*y.columns).alias("row"), F.lit(True).alias("back")))
    counts = sides.groupBy("row").agg(F.count_if("back").alias("back"), F.count(F.lit(1)).alias("both"))
    return counts.agg(
        (F.count_if(F.col("both") != 2 * F.col("back")) == 0).alias("equal"), F.coalesce(F.sum("back"), F.lit(0)).alias("rows")
    )
