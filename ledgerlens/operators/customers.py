"""What the customers of an account do: coming back, and buying together.

Both start from clean rows with their ``account_id``, free of repeats within the
account.  A name or an order number means nothing outside its account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.metrics import total


def _month_number(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def customer_retention(clean: DataFrame) -> DataFrame:
    """Per account and month of first order: how many of these customers have a
    row so many months later, their share, and what they bought.

    Rows collapse to one per customer and month before anything else, so a
    customer with very many rows costs no more than the months.
    """
    active = clean.where(F.col("customer_name").isNotNull()).groupBy("account_id", "customer_name", "month").agg(total("sales").alias("sales"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("account_id", "customer_name")))
    since = (_month_number(F.col("month")) - _month_number(F.col("cohort"))).alias("months_since")
    counts = active.groupBy("account_id", "cohort", since).agg(F.count(F.lit(1)).alias("customers"), total("sales").alias("sales"))
    # Every customer of a cohort has a row in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("account_id", "cohort"))
    return counts.withColumn("cohort_size", size).select(
        "account_id",
        "cohort",
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        F.col("sales").cast("double").alias("sales"),
    )


def order_products(clean: DataFrame) -> DataFrame:
    """The different products of every order."""
    known = F.col("order_id").isNotNull() & F.col("product").isNotNull()
    return clean.where(known).select("account_id", "order_id", "product").distinct()


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Per account, every pair of products found in one order, with its lift.

    ``baskets`` are the stored :func:`order_products`, read several times; being
    plain tables, both sides of the pairing can be split at a very long order.
    """
    orders = baskets.groupBy("account_id").agg(F.count_distinct("order_id").alias("all_orders"))
    single = baskets.groupBy("account_id", "product").agg(F.count(F.lit(1)).alias("n"))
    left = baskets.withColumnRenamed("product", "product_a")
    right = baskets.withColumnRenamed("product", "product_b")
    pairs = left.join(right, ["account_id", "order_id"]).where(F.col("product_a") < F.col("product_b"))
    pairs = pairs.groupBy("account_id", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        named = single.select("account_id", F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
        pairs = pairs.join(named, ["account_id", f"product_{side}"])
    lift = F.col("orders") * F.col("all_orders") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.join(orders, "account_id").select(
        "account_id", "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")
    )
