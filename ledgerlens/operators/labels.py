"""Names written in several ways, which split the sums of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.metrics import total

LABEL_COLUMNS = ["region", "category", "product"]


def label_variants(clean: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Every spelling of a name that has several, with the one to use.

    Spellings belong together if only case and white space differ.  The one with
    the most rows is preferred, the smallest on a tie.  Rows are summed by
    spelling first, so that only distinct spellings are compared.
    """
    labels = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in columns]))
    counts = (
        clean.select("sales", labels.alias("label"))
        .where(F.col("label.spelling").isNotNull())
        .groupBy("label.column", "label.spelling")
        .agg(F.count(F.lit(1)).alias("rows"), total("sales").alias("sales"))
    )
    one_space = F.btrim(F.regexp_replace("spelling", r"(?U)\s+", " "))
    counts = counts.withColumn("name", F.lower(one_space))
    names = counts.groupBy("column", "name").agg(
        F.min_by("spelling", F.struct((-F.col("rows")).alias("neg"), "spelling")).alias("preferred"), F.count(F.lit(1)).alias("spellings")
    )
    several = names.where(F.col("spellings") > 1).drop("spellings")
    return counts.join(several, ["column", "name"]).select(
        "column", "spelling", "preferred", "rows", F.col("sales").cast("double").alias("sales")
    )
