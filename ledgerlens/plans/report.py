"""The whole sales report, stored as one folder per table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import run_folder, stored
from ledgerlens.functions.values import money_round
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import metrics as M
from ledgerlens.operators.dashboards import Dashboards
from ledgerlens.operators.joins import with_one_row
from ledgerlens.operators.scoped import scoped_clean
from ledgerlens.plans.load import NoCleanRows
from ledgerlens.operators.clean import CLEAN_COLUMNS, clean_sales
from ledgerlens.sources import report_store as RS
from ledgerlens.sources import tables as T

Tables = dict[str, Callable[[DataFrame], DataFrame]]

# Tables the report stores beside its summary, by what they are built from: sums by month,
# sums by month and product (see :func:`summed`), or the clean rows.
MONTH_TABLES: Tables = {
    "yearly_summary": M.yearly_summary,
    "monthly_sales": M.monthly_sales,
    "sales_forecast": FC.sales_forecast,
    "yearly_measures": M.yearly_measures,
    "actual_and_forecast": FC.actual_and_forecast,
}
PRODUCT_TABLES: Tables = {
    "top_products": lambda c: M.top_products(c, 10),
    "bottom_products": lambda c: M.bottom_products(c, 10),
    "product_forecasts": lambda c: FC.product_forecasts(c, 10, 5),
    "product_trends": lambda c: FC.product_trends(c, 10, 5),
}
ROW_TABLES: Tables = {
    "region_sales": M.region_sales,
    "category_share": M.category_share,
    "discount_profit_points": M.discount_profit_points,
}


def summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Add up ``clean_rows``, ``sales`` and ``profit`` for each of ``keys``; null is a value.

    The sums are exact, so a table built from them equals the one built from the rows."""
    return rows.groupBy(*keys).agg(F.sum("clean_rows").alias("clean_rows"), *[M.total(m).alias(m) for m in ("sales", "profit")])


def report_summary(sums: DataFrame) -> DataFrame:
    """Totals (2 dp), best year, distinct months and products, row count, from the sums
    by month and product."""
    base = sums.agg(
        money_round(M.total("sales")).alias("total_sales"),
        money_round(M.total("profit")).alias("total_profit"),
        F.count_distinct("month").cast("int").alias("months"),
        F.count_distinct("product").cast("long").alias("products"),
        F.sum("clean_rows").alias("clean_rows"),
    )
    best = M.best_year(sums).select("best_year")
    return with_one_row(base, best).select(
        "total_sales", "total_profit", "best_year", "months", "products", "clean_rows"
    )


def stage_clean(spark: SparkSession, tables_dir: str, stage_dir: str) -> DataFrame:
    """Write the clean rows once and read them back: every report table
    then starts from storage instead of recomputing the load."""
    clean = clean_sales(T.upload_lines(spark, tables_dir), T.uploads(spark, tables_dir))
    clean.select(*CLEAN_COLUMNS).write.parquet(stage_dir)
    stored = spark.read.parquet(stage_dir)
    if stored.isEmpty():
        raise NoCleanRows("no accepted line has a valid order date")
    return stored


def report_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The summary and all tables.  The clean rows are summed up once, and most tables
    start from the stored sums."""
    products = stored(summed(clean.withColumn("clean_rows", F.lit(1)), "year", "month", "product"), "product_sums")
    months = stored(summed(products, "year", "month"), "month_sums")
    tables = {"sales_report": report_summary(products)}
    for source, builders in ((months, MONTH_TABLES), (products, PRODUCT_TABLES), (clean, ROW_TABLES)):
        tables.update({name: build(source) for name, build in builders.items()})
    return tables


def sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the whole report: summary plus the twelve tables, each written
    as parquet to ``<out>/<table>``.  Fails before writing any table when
    there is no clean row.  Returns the summary read back."""
    out = out_dir or run_folder(spark, "sales_report")
    clean = stage_clean(spark, tables_dir, run_folder(spark, "report_clean_rows"))
    for name, df in report_tables(clean).items():
        df.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/sales_report")


def account_dashboards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every report table for every account, from its own accepted uploads alone.

    Each table is written to ``<out>/<table>`` with an ``account_id``; the trend labels
    are returned.
    """
    out = out_dir or run_folder(spark, "account_dashboards")
    clean = stored(scoped_clean(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir), "account_id"), "account_rows")
    for name, table in Dashboards(clean).tables().items():
        table.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/product_trends")


def report_write_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every report table as parquet, JSON and CSV, read each back and
    compare: exactly for parquet, as JSON text for the text formats."""
    out = out_dir or run_folder(spark, "report_write_roundtrip")
    clean = stage_clean(spark, tables_dir, run_folder(spark, "report_clean_rows"))
    results = []
    for name, df in report_tables(clean).items():
        src = f"{out}/_source/{name}"
        df.write.parquet(src)
        stored = spark.read.parquet(src)
        for fmt in RS.FORMATS:
            path = f"{out}/{fmt}/{name}"
            RS.write_table(stored, path, fmt)
            back = RS.read_table(spark, path, fmt, stored.schema)
            stats = RS.same_rows(stored, back, as_json=fmt != "parquet").first()
            results.append((name, fmt, int(stats["rows"]), bool(stats["equal"])))
    return spark.createDataFrame(results, "table string, format string, rows bigint, equal boolean")
