"""Jobs of ``(spark, tables_dir)``: each reads the stored tables under
``tables_dir`` and returns one result DataFrame (lazy unless stated).

The sales jobs start from the same clean load (``clean_sales``): uploaded lines
resolved against their file's header, typed, dated and de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import run_folder, stored
from ledgerlens.operators import accounts as A
from ledgerlens.operators import clean as C
from ledgerlens.operators import contact_clashes as CC
from ledgerlens.operators import customer_reach as CR
from ledgerlens.operators import customers as CU
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import headers as H
from ledgerlens.operators import labels as L
from ledgerlens.operators import metrics as M
from ledgerlens.operators import quality as Q
from ledgerlens.operators import sales_changes as SC
from ledgerlens.operators import scoped as S
from ledgerlens.operators import validation as V
from ledgerlens.sources import tables as T


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales rows of all accepted uploads (lazy)."""
    return C.clean_sales(T.upload_lines(spark, tables_dir), T.uploads(spark, tables_dir))


def stored_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows written once to a new run folder and read back.

    Jobs whose plan uses the clean rows in several branches (axis, fits,
    rankings, panels) read this stored copy instead of recomputing the load
    in every branch; it also cuts the lineage a lost executor would replay.
    """
    return stored(clean_table(spark, tables_dir), "clean")


# --- header layout and validation ----------------------------------------------------


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.normalize_headers(T.uploads(spark, tables_dir))


def resolve_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.resolve_headers(T.uploads(spark, tables_dir))


def missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.missing_columns(T.uploads(spark, tables_dir))


def ordered_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.ordered_header_check(T.uploads(spark, tables_dir))


def product_column_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.product_column_pick(T.uploads(spark, tables_dir))


def header_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.header_collisions(T.uploads(spark, tables_dir))


def upload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every upload; the stored decisions are the record of refusals."""
    record = f"{run_folder(spark, 'upload_validation')}/decisions"
    V.upload_validation(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir)).write.parquet(record)
    return spark.read.parquet(record)


# --- typed lines and quality ---------------------------------------------------------


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, profit and discount of every distinct line of an accepted upload.

    An upload whose header passes is accepted exactly when it has a dated
    line, so the accepted uploads come from the same typed lines.
    """
    up, li = T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir)
    typed = C.typed_lines(C.distinct_lines(li), up)
    accepted = V.dated_uploads(typed).select("upload_id")
    kept = typed.join(accepted, "upload_id", "left_semi")
    return kept.select("upload_id", kept["line_no"].cast("int").alias("line_no"), "sales", "profit", "discount")


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order date text and parsed date of every distinct line of an upload
    whose header passes the file checks."""
    up, li = T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir)
    typed = C.typed_lines(C.distinct_lines(li), up)
    return typed.select(
        "upload_id", typed["line_no"].cast("int").alias("line_no"), typed["order_date_text"].alias("text"), "order_date"
    )


def null_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_token_counts(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir))


def undated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.undated_lines(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats among dated lines.  Only accepted uploads have dated lines,
    so no separate validation pass is needed."""
    return Q.duplicate_lines(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir))


def line_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.line_quality_summary(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir))


# --- report aggregates ---------------------------------------------------------------


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sales_totals(clean_table(spark, tables_dir))


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.yearly_summary(clean_table(spark, tables_dir))


def best_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.best_year(clean_table(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_sales(clean_table(spark, tables_dir))


def region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.region_sales(clean_table(spark, tables_dir))


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.category_sales(clean_table(spark, tables_dir))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.category_share(clean_table(spark, tables_dir))


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.product_sales(clean_table(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_products(clean_table(spark, tables_dir), 10)


def bottom_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.bottom_products(clean_table(spark, tables_dir), 10)


def region_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.region_category_sales(clean_table(spark, tables_dir))


def monthly_region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_region_sales(clean_table(spark, tables_dir))


def top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_products_by_region(clean_table(spark, tables_dir), 10)


def product_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.product_monthly_sales(clean_table(spark, tables_dir))


def yearly_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.yearly_measures(clean_table(spark, tables_dir))


def discount_profit_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.discount_profit_points(clean_table(spark, tables_dir))


def discount_profit_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.discount_profit_bins(clean_table(spark, tables_dir))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_monthly_customers(clean_table(spark, tables_dir))


def approx_product_sales_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_product_sales_quantiles(clean_table(spark, tables_dir))


# --- forecasts -----------------------------------------------------------------------


def month_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.month_axis(clean_table(spark, tables_dir)).select("month", "month_num")


def sales_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.sales_trend_fit(stored_clean_table(spark, tables_dir))


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.sales_forecast(stored_clean_table(spark, tables_dir))


def actual_and_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.actual_and_forecast(stored_clean_table(spark, tables_dir))


def product_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.product_trend_fit(stored_clean_table(spark, tables_dir))


def product_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.product_forecasts(stored_clean_table(spark, tables_dir))


def trend_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.trend_metrics(stored_clean_table(spark, tables_dir))


def product_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.product_trends(stored_clean_table(spark, tables_dir))


def product_trends_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.product_trends_all(stored_clean_table(spark, tables_dir))


def region_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.group_forecast(stored_clean_table(spark, tables_dir), "region")


def category_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.group_forecast(stored_clean_table(spark, tables_dir), "category")


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.forecast_backtest(stored_clean_table(spark, tables_dir))


def trend_label_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.trend_label_backtest(stored_clean_table(spark, tables_dir))


def dense_product_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.dense_product_panel(stored_clean_table(spark, tables_dir))


def top_product_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.top_product_panel(stored_clean_table(spark, tables_dir))


def product_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.product_month_pivot(stored_clean_table(spark, tables_dir))


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.product_history(stored_clean_table(spark, tables_dir))


def product_recent_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.product_recent_mean(stored_clean_table(spark, tables_dir))


# --- per-upload and per-account reports ----------------------------------------------


def upload_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.upload_reports(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir))


def account_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.account_reports(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir))


def account_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.account_top_products(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir))


def upload_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.upload_month_coverage(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir))


def sales_report_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report summary of each region, as written in the files."""
    return S.region_reports(clean_table(spark, tables_dir))


def upload_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each accepted upload changed its account's figures, in order of arrival."""
    uploads = T.uploads(spark, tables_dir)
    rows = stored(S.upload_rows(uploads, T.upload_lines(spark, tables_dir)), "upload_rows")
    return S.upload_report_history(rows, uploads)


# --- customers and names -------------------------------------------------------------


def account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with their account, repeats removed within the account only."""
    return S.scoped_clean(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir), "account_id")


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CU.customer_retention(account_rows(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CU.products_bought_together(stored(CU.order_products(account_rows(spark, tables_dir)), "order_products"))


def customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the summary of each accepted upload, then answer from these alone."""
    summaries = CR.customer_summaries(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir))
    return CR.customer_reach(stored(summaries, "customer_summaries"))


def sales_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.sales_change_drivers(stored(SC.yearly_values(account_rows(spark, tables_dir)), "yearly_values"))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.label_variants(stored_clean_table(spark, tables_dir))


# --- accounts and sign-ups -----------------------------------------------------------


def validate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.validate_contacts(T.signups(spark, tables_dir))


def admit_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.admit_unique(T.signups(spark, tables_dir), T.accounts(spark, tables_dir))


def signup_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.signup_reject_summary(T.signups(spark, tables_dir), T.accounts(spark, tables_dir))


def lookup_accounts_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lookup_accounts_by_email(T.signups(spark, tables_dir), T.accounts(spark, tables_dir))


def lookup_accounts_by_mobile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lookup_accounts_by_mobile(T.signups(spark, tables_dir), T.accounts(spark, tables_dir))


def account_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.account_count(T.accounts(spark, tables_dir))


def account_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.account_listing(T.accounts(spark, tables_dir))


def account_store_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and sign-ups with an email or mobile that the database holds equal."""
    contacts = stored(CC.compared_contacts(T.accounts(spark, tables_dir), T.signups(spark, tables_dir)), "compared_contacts")
    return CC.clashes(contacts, stored(CC.clash_groups(contacts), "clash_groups"))
