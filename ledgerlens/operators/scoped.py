"""Reports per upload and per account.

A per-file run of the report sees only its own file, so repeats are removed
within the file; an account's report removes repeats across its own files
but never across accounts.  Both are the clean load with a scope column in
the repeat key, followed by grouped aggregates on that scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.values import money_round
from ledgerlens.operators.clean import CLEAN_COLUMNS, REPEAT_KEY, dated, drop_repeats, typed_lines, with_calendar
from ledgerlens.operators.headers import with_layout
from ledgerlens.operators.metrics import top_per_group, total


def _best(key: str, value: str = "sales") -> Column:
    """Aggregate: the non-null ``key`` of largest ``value``; ties to the smallest key."""
    order = F.struct((-F.col(value)).alias("neg"), F.col(key).alias("k"))
    return F.min_by(F.col(key), F.when(F.col(key).isNotNull(), order))


def scope_summary(clean: DataFrame, scope: str) -> DataFrame:
    """Per scope value: clean rows, rounded totals, best year, month range,
    counts of months and products, and top product.

    One pass sums the rows by year, by month and by product at once, and each
    figure is then read from the sums that it needs.
    """
    sets = [[scope, key] for key in ("year", "month", "product")]
    sums = clean.groupingSets(sets, scope, "year", "month", "product").agg(
        F.count(F.lit(1)).alias("rows"), total("sales").alias("sales"), total("profit").alias("profit")
    )
    yearly = F.col("year").isNotNull()  # clean rows always have a year and a month
    return sums.groupBy(scope).agg(
        F.sum(F.when(yearly, F.col("rows"))).alias("clean_rows"),
        money_round(F.sum(F.when(yearly, F.col("sales")))).alias("total_sales"),
        money_round(F.sum(F.when(yearly, F.col("profit")))).alias("total_profit"),
        _best("year").alias("best_year"),
        F.count("month").cast("int").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("product").alias("products"),
        _best("product").alias("top_product"),
    )


def region_reports(clean: DataFrame) -> DataFrame:
    """Per region as written: rows, totals, best year and best-selling product."""
    return scope_summary(clean.where(F.col("region").isNotNull()), "region").select(
        "region", "clean_rows", "total_sales", "total_profit", "best_year", "months", "products", "top_product"
    )


def upload_reports(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload: status, and for accepted files the report of that file
    alone (rows, totals, best year, months, top product)."""
    return reports_of_typed(uploads, typed_lines(lines, uploads))


def reports_of_typed(uploads: DataFrame, typed: DataFrame) -> DataFrame:
    """:func:`upload_reports` from lines that are typed already."""
    summary = scope_summary(with_calendar(drop_repeats(typed, ["upload_id"])), "upload_id")
    # An upload whose header passes is accepted exactly when it yields a
    # clean row (a dated line), so the status comes from the same pass.
    lay = with_layout(uploads).select("upload_id", "account_id", "header_status")
    j = lay.join(summary, "upload_id", "left")
    status = (
        F.when(F.col("header_status") != "ok", F.col("header_status"))
        .when(F.col("clean_rows") > 0, F.lit("accepted"))
        .otherwise(F.lit("no_dated_rows"))
    )
    j = j.withColumn("status", status)
    acc = F.col("status") == "accepted"
    return j.select(
        "upload_id",
        "account_id",
        "status",
        F.when(acc, F.col("clean_rows")).cast("long").alias("clean_rows"),
        F.when(acc, F.col("total_sales")).alias("total_sales"),
        F.when(acc, F.col("total_profit")).alias("total_profit"),
        F.when(acc, F.col("best_year")).cast("int").alias("best_year"),
        F.when(acc, F.col("months")).cast("int").alias("months"),
        F.when(acc, F.col("top_product")).alias("top_product"),
    )


def scoped_clean(uploads: DataFrame, lines: DataFrame, scope: str) -> DataFrame:
    """Clean rows with repeats removed within each ``scope`` value.  Only
    accepted uploads have dated lines, so no validation pass is needed."""
    typed = dated(typed_lines(lines, uploads))
    return with_calendar(typed.dropDuplicates([scope, *REPEAT_KEY])).select(scope, *CLEAN_COLUMNS)


def account_reports(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per account with accepted uploads: the report over all of them.

    The clean rows and the count of accepted uploads branch from one typed
    projection: an upload whose header passes is accepted exactly when it
    has a dated line, and only such uploads yield clean rows.
    """
    typed = dated(typed_lines(lines, uploads))
    clean = with_calendar(typed.dropDuplicates(["account_id", *REPEAT_KEY])).select("account_id", *CLEAN_COLUMNS)
    summary = scope_summary(clean, "account_id")
    counts = typed.groupBy("account_id").agg(F.count_distinct("upload_id").alias("uploads"))
    return summary.join(counts, "account_id").select(
        "account_id",
        F.col("uploads").cast("long").alias("uploads"),
        F.col("clean_rows").cast("long").alias("clean_rows"),
        "total_sales",
        "total_profit",
        F.col("best_year").cast("int").alias("best_year"),
        "first_month",
        "last_month",
    )


def account_top_products(uploads: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Each account's k best-selling products over its own uploads."""
    clean = scoped_clean(uploads, lines, "account_id")
    sums = clean.where(F.col("product").isNotNull()).groupBy("account_id", "product").agg(total("sales").alias("sales"))
    return top_per_group(sums, ["account_id"], k).select(
        "account_id", "rank", "product", F.col("sales").cast("double").alias("sales")
    )


def upload_month_coverage(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per accepted upload: the months its rows cover and how many days
    after its last order date it arrived (negative when before)."""
    clean = scoped_clean(uploads, lines, "upload_id")
    s = clean.groupBy("upload_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").cast("int").alias("months"),
        F.max("order_date").alias("last_order_date"),
    )
    j = s.join(uploads.select("upload_id", "uploaded_at"), "upload_id")
    return j.select(
        "upload_id",
        "first_month",
        "last_month",
        "months",
        "last_order_date",
        F.datediff(F.to_date("uploaded_at"), F.to_date("last_order_date")).cast("int").alias("lag_days"),
    )


def upload_rows(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """The dated rows of each upload, without repeats inside the upload."""
    rows = with_calendar(dated(typed_lines(lines, uploads)).dropDuplicates(["upload_id", *REPEAT_KEY]))
    return rows.select("account_id", "upload_id", "year", *REPEAT_KEY)


def upload_report_history(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per account, its accepted uploads in order of arrival: each file's own
    figures, the account's figures so far, and what the file changed.

    ``rows`` are the :func:`upload_rows`, read twice.  A row counts for the first
    upload of the account that holds it.  The running sums of a year hold until
    the next upload that changes them, so each year is carried on to the uploads
    in between; the account's figures are then sums over its years.
    """
    figures = [F.count(F.lit(1)).alias("rows"), total("sales").alias("sales"), total("profit").alias("profit")]
    own = rows.groupBy("account_id", "upload_id").agg(*figures).join(uploads.select("upload_id", "uploaded_at"), "upload_id")
    account = Window.partitionBy("account_id")
    own = own.select(
        "account_id",
        "upload_id",
        *[F.col(c).alias(f"upload_{c}") for c in ("rows", "sales", "profit")],
        F.row_number().over(account.orderBy("uploaded_at", "upload_id")).alias("seq"),
        F.count(F.lit(1)).over(account).cast("int").alias("last_seq"),
    )
    held = rows.join(own.select("upload_id", "seq", "last_seq"), "upload_id")
    first = held.groupBy("account_id", "last_seq", "year", *REPEAT_KEY).agg(F.min("seq").alias("seq"))
    added = first.groupBy("account_id", "last_seq", "year", "seq").agg(*figures)
    in_year = Window.partitionBy("account_id", "year").orderBy("seq")
    running = added.select(
        "account_id",
        "year",
        *[F.sum(c).over(in_year).alias(c) for c in ("rows", "sales", "profit")],
        F.sequence("seq", F.coalesce(F.lead("seq").over(in_year) - 1, "last_seq")).alias("seqs"),
    )
    so_far = running.withColumn("seq", F.explode("seqs")).groupBy("account_id", "seq").agg(
        *[F.sum(c).alias(c) for c in ("rows", "sales", "profit")], _best("year").alias("best_year")
    )

    def change(c: str) -> Column:
        return F.col(c) - F.coalesce(F.lag(c).over(account.orderBy("seq")), F.lit(0))

    changes = so_far.select("*", *[change(c).alias(f"new_{c}") for c in ("rows", "sales", "profit")])
    return own.join(changes, ["account_id", "seq"]).select(
        "account_id",
        "seq",
        "upload_id",
        "upload_rows",
        money_round(F.col("upload_sales")).alias("upload_sales"),
        money_round(F.col("upload_profit")).alias("upload_profit"),
        "new_rows",
        money_round(F.col("new_sales")).alias("sales_change"),
        money_round(F.col("new_profit")).alias("profit_change"),
        F.col("rows").alias("account_rows"),
        money_round(F.col("sales")).alias("account_sales"),
        money_round(F.col("profit")).alias("account_profit"),
        "best_year",
    )
