"""Aggregates, rankings and chart tables over the clean sales table.

All sums are exact decimal sums (order-independent, so partition-independent)
that skip nulls and give 0 when every value is null; a null grouping key forms
no group.  Sums are handed out as doubles.  Every aggregation runs partial on
the map side, so a hot key (one product on a tenth of all lines) is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.values import money_round, ratio_half_up
from ledgerlens.operators.joins import with_one_row


def total(c: str) -> Column:
    """Exact sum that is 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(34,6)"))


def _as_double(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.col(c).cast("double"))
    return df


def sales_totals(clean: DataFrame) -> DataFrame:
    """Total sales and profit over all clean rows, rounded half up to 2 dp,
    and the clean row count."""
    return clean.agg(
        money_round(total("sales")).alias("total_sales"),
        money_round(total("profit")).alias("total_profit"),
        F.count(F.lit(1)).alias("clean_rows"),
    )


def _by(clean: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Exact sums of ``measures`` per non-null combination of ``keys``."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return clean.where(cond).groupBy(*keys).agg(*[total(m).alias(m) for m in measures])


def yearly_sums(clean: DataFrame) -> DataFrame:
    """Exact (decimal) sales and profit per calendar year."""
    return _by(clean, ["year"], ["sales", "profit"])


def yearly_summary(clean: DataFrame) -> DataFrame:
    return _as_double(yearly_sums(clean), "sales", "profit").select("year", "sales", "profit")


def best_year_of(yearly: DataFrame, year: str = "year", sales: str = "sales") -> Column:
    """Aggregate expression: the year of largest sales, ties to the earliest."""
    return F.max_by(F.col(year), F.struct(F.col(sales), -F.col(year)))


def best_year(clean: DataFrame) -> DataFrame:
    """The year with the highest exact sales sum; a tie goes to the earliest."""
    y = yearly_sums(clean)
    pick = F.max_by(F.struct("year", "sales"), F.struct(F.col("sales"), -F.col("year")))
    return y.agg(pick.alias("b")).where(F.col("b").isNotNull()).select(
        F.col("b.year").alias("best_year"), F.col("b.sales").cast("double").alias("sales")
    )


def monthly_sums(clean: DataFrame) -> DataFrame:
    return _by(clean, ["month"], ["sales"])


def monthly_sales(clean: DataFrame) -> DataFrame:
    return _as_double(monthly_sums(clean), "sales")


def region_sales(clean: DataFrame) -> DataFrame:
    return _as_double(_by(clean, ["region"], ["sales"]), "sales")


def category_sums(clean: DataFrame) -> DataFrame:
    return _by(clean, ["category"], ["sales"])


def category_sales(clean: DataFrame) -> DataFrame:
    return _as_double(category_sums(clean), "sales")


def whole_of(value: str) -> list[Column]:
    """Aggregates that :func:`share_of` needs: the total and the least value."""
    return [F.sum(value).alias("whole"), F.min(value).alias("least")]


def share_of(value: str) -> Column:
    """Percentage of ``whole``, 1 dp, half up; null if that is 0 or the ``least``
    value is negative (a pie cannot show it)."""
    shown = (F.col("whole") != 0) & (F.col("least") >= 0)
    return F.when(shown, ratio_half_up(F.col(value) * 100, F.col("whole"), 1)).cast("double")


def category_share(clean: DataFrame) -> DataFrame:
    """Each category's percentage of categorised sales (see :func:`share_of`)."""
    cats = category_sums(clean)
    return with_one_row(cats, cats.agg(*whole_of("sales"))).select(
        "category", F.col("sales").cast("double").alias("sales"), share_of("sales").alias("share_pct")
    )


def product_sums(clean: DataFrame) -> DataFrame:
    return _by(clean, ["product"], ["sales"])


def product_sales(clean: DataFrame) -> DataFrame:
    return _as_double(product_sums(clean), "sales")


def ranked(df: DataFrame, k: int | None, descending: bool = True, value: str = "sales", key: str = "product") -> DataFrame:
    """The first ``k`` rows by ``value`` (ties by ``key`` ascending, in code
    point order) with ``rank`` 1..k.  With a ``k`` this plans as a top-k
    (each task keeps k rows); with ``k=None`` every row is ranked by
    :func:`global_rank`."""
    order = [F.col(value).desc() if descending else F.col(value).asc(), F.col(key).asc()]
    if k is None:
        return global_rank(df, value, key, descending)
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def global_rank(df: DataFrame, value: str, key: str, descending: bool = True, buckets: int = 64) -> DataFrame:
    """Rank every row by ``value`` (ties by ``key``) without ordering the
    whole input in one task.

    Approximate quantiles of ``value`` (at most ``buckets - 1`` numbers, the
    only thing brought to the Spark driver) split the rows into value
    ranges; equal values always share a range.  Rows are ranked within their
    range in parallel, and each range's offset is the row count of the
    ranges before it (one row per range, broadcast).
    """
    probs = [i / buckets for i in range(1, buckets)]
    found = df.agg(F.percentile_approx(value, probs, 10000).alias("q")).first()["q"] or []
    edges = sorted({e for e in found if e is not None})
    v = F.col(value)
    vtype = df.schema[value].dataType
    # The bucket is the number of edges ranked ahead of the value.
    bucket = F.lit(0)
    for e in edges:
        edge = F.lit(e).cast(vtype)
        bucket = bucket + F.when((v < edge) if descending else (v > edge), 1).otherwise(0)
    tagged = df.withColumn("_bucket", bucket)
    order = [v.desc() if descending else v.asc(), F.col(key).asc()]
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked_rows = local.join(F.broadcast(offsets), "_bucket")
    return ranked_rows.withColumn("rank", (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_bucket", "_local", "_offset"
    )


def top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    return ranked(product_sums(clean), k).select(
        "rank", "product", F.col("sales").cast("double").alias("sales")
    )


def bottom_products(clean: DataFrame, k: int = 10) -> DataFrame:
    return ranked(product_sums(clean), k, descending=False).select(
        "rank", "product", F.col("sales").cast("double").alias("sales")
    )


def top_per_group(
    df: DataFrame, group: list[str], k: int, value: str = "sales", key: str = "product", descending: bool = True
) -> DataFrame:
    """Rank ``key`` within each group by ``value``, ties by key; keep
    ranks 1..k.  The rank filter lets Spark keep only k rows per group on
    the map side before the shuffle."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc() if descending else F.col(value).asc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def region_category_sales(clean: DataFrame) -> DataFrame:
    return _as_double(_by(clean, ["region", "category"], ["sales", "profit"]), "sales", "profit")


def monthly_region_sales(clean: DataFrame) -> DataFrame:
    return _as_double(_by(clean, ["month", "region"], ["sales"]), "sales")


def top_products_by_region(clean: DataFrame, k: int = 10) -> DataFrame:
    sums = _by(clean, ["region", "product"], ["sales"])
    return top_per_group(sums, ["region"], k).select(
        "region", "rank", "product", F.col("sales").cast("double").alias("sales")
    )


def product_monthly_sales(clean: DataFrame) -> DataFrame:
    return _as_double(_by(clean, ["month", "product"], ["sales"]), "sales")


def yearly_measures(clean: DataFrame) -> DataFrame:
    """Long table (year, measure, value) behind the year-versus-profit chart."""
    y = yearly_summary(clean)
    return y.unpivot("year", ["sales", "profit"], "measure", "value").select("year", "measure", "value")


def discount_profit_points(clean: DataFrame) -> DataFrame:
    """One point per clean row having both discount and profit."""
    return clean.where(F.col("discount").isNotNull() & F.col("profit").isNotNull()).select(
        F.col("discount").cast("double").alias("discount"), F.col("profit").cast("double").alias("profit")
    )


def discount_profit_bins(clean: DataFrame, discount_width: str = "0.05", profit_width: str = "1000") -> DataFrame:
    """Counts per (discount, profit) bin, lower edges computed exactly in
    decimals, so the scatter stays plottable at any size."""
    dw = F.lit(discount_width).cast("decimal(10,4)")
    pw = F.lit(profit_width).cast("decimal(10,0)")
    pts = clean.where(F.col("discount").isNotNull() & F.col("profit").isNotNull())
    return (
        pts.select(
            (F.floor(F.col("discount") / dw) * dw).cast("double").alias("discount_bin"),
            (F.floor(F.col("profit") / pw) * pw).cast("double").alias("profit_bin"),
        )
        .groupBy("discount_bin", "profit_bin")
        .agg(F.count(F.lit(1)).alias("points"))
    )


def approx_monthly_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct named customers per month, estimated with HyperLogLog++.
    The sketch merges map-side, so its cost does not grow with repeats."""
    return clean.groupBy("month").agg(
        F.approx_count_distinct("customer_name", rsd).cast("double").alias("customers_estimate")
    )


def approx_product_sales_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of line sales per product, from mergeable
    quantile sketches (rank error about 1/accuracy)."""
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return (
        clean.where(F.col("product").isNotNull() & F.col("sales").isNotNull())
        .groupBy("product")
        .agg(q.alias("q"))
        .select("product", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))
    )


# SQL twins of the aggregate jobs, each over the SQL twin of the clean load.
def _over_clean(body: str) -> str:
    from ledgerlens.operators.clean import CLEAN_SALES_SQL

    return f"WITH clean AS ({CLEAN_SALES_SQL})\n{body}"


def _sum_sql(c: str) -> str:
    return f"CAST(coalesce(sum({c}), 0) AS DOUBLE)"


SALES_TOTALS_SQL = _over_clean(
    "SELECT CAST(round(coalesce(sum(sales), 0), 2) AS DOUBLE) AS total_sales, "
    "CAST(round(coalesce(sum(profit), 0), 2) AS DOUBLE) AS total_profit, count(*) AS clean_rows FROM clean"
)
YEARLY_SUMMARY_SQL = _over_clean(f"SELECT year, {_sum_sql('sales')} AS sales, {_sum_sql('profit')} AS profit FROM clean GROUP BY year")
BEST_YEAR_SQL = _over_clean(
    "SELECT year AS best_year, CAST(s AS DOUBLE) AS sales FROM "
    "(SELECT year, coalesce(sum(sales), 0) AS s FROM clean GROUP BY year) ORDER BY s DESC, year LIMIT 1"
)
MONTHLY_SALES_SQL = _over_clean(f"SELECT month, {_sum_sql('sales')} AS sales FROM clean GROUP BY month")


def _group_sql(*keys: str, measures=("sales",)) -> str:
    k = ", ".join(keys)
    where = " AND ".join(f"{x} IS NOT NULL" for x in keys)
    ms = ", ".join(f"{_sum_sql(m)} AS {m}" for m in measures)
    return _over_clean(f"SELECT {k}, {ms} FROM clean WHERE {where} GROUP BY {k}")


REGION_SALES_SQL = _group_sql("region")
CATEGORY_SALES_SQL = _group_sql("category")
PRODUCT_SALES_SQL = _group_sql("product")
REGION_CATEGORY_SALES_SQL = _group_sql("region", "category", measures=("sales", "profit"))
MONTHLY_REGION_SALES_SQL = _group_sql("month", "region")
PRODUCT_MONTHLY_SALES_SQL = _group_sql("month", "product")
CATEGORY_SHARE_SQL = _over_clean(
    """SELECT category, CAST(s AS DOUBLE) AS sales,
       CASE WHEN sum(s) OVER () = 0 OR min(s) OVER () < 0 THEN NULL
            ELSE CAST(round(100 * s / sum(s) OVER (), 1) AS DOUBLE) END AS share_pct
FROM (SELECT category, coalesce(sum(sales), 0) AS s FROM clean WHERE category IS NOT NULL GROUP BY category)"""
)


def _ranked_sql(order: str) -> str:
    return _over_clean(
        f"""SELECT CAST(row_number() OVER (ORDER BY s {order}, product) AS INTEGER) AS rank, product, CAST(s AS DOUBLE) AS sales
FROM (SELECT product, coalesce(sum(sales), 0) AS s FROM clean WHERE product IS NOT NULL GROUP BY product)
QUALIFY rank <= 10"""
    )


TOP_PRODUCTS_SQL = _ranked_sql("DESC")
BOTTOM_PRODUCTS_SQL = _ranked_sql("ASC")
TOP_PRODUCTS_BY_REGION_SQL = _over_clean(
    """SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY s DESC, product) AS INTEGER) AS rank,
       product, CAST(s AS DOUBLE) AS sales
FROM (SELECT region, product, coalesce(sum(sales), 0) AS s FROM clean
      WHERE region IS NOT NULL AND product IS NOT NULL GROUP BY region, product)
QUALIFY rank <= 10"""
)
YEARLY_MEASURES_SQL = _over_clean(
    f"""SELECT year, 'sales' AS measure, {_sum_sql('sales')} AS value FROM clean GROUP BY year
UNION ALL SELECT year, 'profit' AS measure, {_sum_sql('profit')} AS value FROM clean GROUP BY year"""
)
DISCOUNT_PROFIT_POINTS_SQL = _over_clean(
    "SELECT CAST(discount AS DOUBLE) AS discount, CAST(profit AS DOUBLE) AS profit FROM clean "
    "WHERE discount IS NOT NULL AND profit IS NOT NULL"
)
DISCOUNT_PROFIT_BINS_SQL = _over_clean(
    """SELECT CAST(floor(discount * 20) / 20 AS DOUBLE) AS discount_bin, CAST(floor(profit * 0.001) * 1000 AS DOUBLE) AS profit_bin,
       count(*) AS points
FROM clean WHERE discount IS NOT NULL AND profit IS NOT NULL GROUP BY 1, 2"""
)
