"""How many different customers any choice of uploads covers.

Each upload keeps one small summary of its customers' names, a HyperLogLog sketch.
Summaries merge without counting a customer twice, so a question about any set of
uploads never reads the lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.clean import dated, typed_lines

# 2^14 registers: 16 KB a summary at most, with a standard error of 0.8%.
REGISTER_BITS = 14


def customer_summaries(uploads: DataFrame, lines: DataFrame, register_bits: int = REGISTER_BITS) -> DataFrame:
    """One summary of the customers in each accepted upload.

    Accepted uploads are those with a dated line.  One without a named customer has
    an empty summary.
    """
    rows = dated(typed_lines(lines, uploads))
    found = rows.groupBy("upload_id").agg(F.hll_sketch_agg("customer_name", register_bits).alias("customers"))
    return uploads.select("upload_id", "account_id", "uploaded_at").join(found, "upload_id")


def reach_of(summaries: DataFrame, *keys: str) -> DataFrame:
    """The number of uploads in each group of ``keys``, and of different customers."""
    customers = F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double")
    return summaries.groupBy(*keys).agg(F.count(F.lit(1)).alias("uploads"), customers.alias("customers_estimate"))


def customer_reach(summaries: DataFrame) -> DataFrame:
    """The reach of each upload, each account, each month of arrival, and of all."""
    kinds = {
        "upload": F.col("upload_id").cast("string"),
        "account": F.col("account_id").cast("string"),
        "arrival_month": F.date_format("uploaded_at", "yyyy-MM"),
        "all": F.lit("all"),
    }
    sets = F.array(*[F.struct(F.lit(kind).alias("set_kind"), key.alias("set_key")) for kind, key in kinds.items()])
    return reach_of(summaries.select("customers", F.inline(sets)), "set_kind", "set_key")
