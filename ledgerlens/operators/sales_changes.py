"""What lies behind the change of an account's sales from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_small
from ledgerlens.operators.metrics import total

DIMENSIONS = ["region", "category", "product", "customer_name"]


def yearly_values(clean: DataFrame) -> DataFrame:
    """Exact sales of each account and year by every value of every dimension.

    One pass over the clean rows of all accounts; rows without a value are a group
    of their own, whose value is null.
    """
    sums = clean.groupingSets([["account_id", "year", d] for d in DIMENSIONS], "account_id", "year", *DIMENSIONS).agg(
        total("sales").alias("sales"), *[F.grouping(d).alias(f"without_{d}") for d in DIMENSIONS]
    )
    dimension = F.coalesce(*[F.when(F.col(f"without_{d}") == 0, F.lit(d)) for d in DIMENSIONS])
    return sums.select("account_id", "year", dimension.alias("dimension"), F.coalesce(*DIMENSIONS).alias("value"), "sales")


def sales_change_drivers(values: DataFrame) -> DataFrame:
    """Sales before and after, and their change, of every value in either year.

    ``values`` are the stored :func:`yearly_values`, read twice.  Years are compared
    where the account has rows in both.  Within an account and year the changes of
    each dimension add up to the same total.
    """
    years = values.select("account_id", "year").distinct()
    compared = years.join(years.select("account_id", (F.col("year") + 1).alias("year")), ["account_id", "year"])
    none = F.lit(0).cast(values.schema["sales"].dataType)
    # The sales of a year are the later ones of that year and the earlier ones of the next.
    roles = F.array(
        F.struct(F.col("year").alias("year"), none.alias("before"), F.col("sales").alias("after")),
        F.struct((F.col("year") + 1).alias("year"), F.col("sales").alias("before"), none.alias("after")),
    )
    each = join_small(values.select("account_id", "dimension", "value", F.inline(roles)), compared, ["account_id", "year"])
    sums = each.groupBy("account_id", "year", "dimension", "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return sums.select(
        "account_id",
        "year",
        "dimension",
        "value",
        F.col("before").cast("double").alias("sales_before"),
        F.col("after").cast("double").alias("sales_after"),
        (F.col("after") - F.col("before")).cast("double").alias("change"),
    )
