"""Jobs against their SQL twins run by DuckDB on the same stored tables."""

import duckdb
import pytest

from ledgerlens.operators import accounts as A
from ledgerlens.operators import headers as H
from ledgerlens.plans import jobs

CASES = [
    ("account_count", A.ACCOUNT_COUNT_SQL),
    ("account_listing", A.ACCOUNT_LISTING_SQL),
    ("validate_contacts", A.VALIDATE_CONTACTS_SQL),
    ("lookup_accounts_by_mobile", A.LOOKUP_BY_MOBILE_SQL),
    ("lookup_accounts_by_email", A.LOOKUP_BY_EMAIL_SQL),
    ("admit_unique", A.ADMIT_UNIQUE_SQL),
    ("signup_reject_summary", A.SIGNUP_REJECT_SUMMARY_SQL),
    ("normalize_headers", H.NORMALIZE_HEADERS_SQL),
    ("product_column_pick", H.PRODUCT_COLUMN_PICK_SQL),
    ("header_collisions", H.HEADER_COLLISIONS_SQL),
]


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in ("accounts", "signups", "uploads", "upload_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    d = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, d)
    cols, rows = _duck(d, sql)
    assert cols == df.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
    assert got == exp


from ledgerlens.operators import forecast as FC
from ledgerlens.operators import metrics as M

CLEAN_CASES = [
    ("sales_totals", M.SALES_TOTALS_SQL),
    ("yearly_summary", M.YEARLY_SUMMARY_SQL),
    ("best_year", M.BEST_YEAR_SQL),
    ("monthly_sales", M.MONTHLY_SALES_SQL),
    ("region_sales", M.REGION_SALES_SQL),
    ("category_sales", M.CATEGORY_SALES_SQL),
    ("category_share", M.CATEGORY_SHARE_SQL),
    ("product_sales", M.PRODUCT_SALES_SQL),
    ("top_products", M.TOP_PRODUCTS_SQL),
    ("bottom_products", M.BOTTOM_PRODUCTS_SQL),
    ("region_category_sales", M.REGION_CATEGORY_SALES_SQL),
    ("monthly_region_sales", M.MONTHLY_REGION_SALES_SQL),
    ("top_products_by_region", M.TOP_PRODUCTS_BY_REGION_SQL),
    ("product_monthly_sales", M.PRODUCT_MONTHLY_SALES_SQL),
    ("yearly_measures", M.YEARLY_MEASURES_SQL),
    ("discount_profit_points", M.DISCOUNT_PROFIT_POINTS_SQL),
    ("discount_profit_bins", M.DISCOUNT_PROFIT_BINS_SQL),
    ("month_axis", FC.MONTH_AXIS_SQL),
    ("sales_trend_fit", FC.SALES_TREND_FIT_SQL),
    ("sales_forecast", FC.SALES_FORECAST_SQL),
    ("region_forecast", FC.REGION_FORECAST_SQL),
    ("category_forecast", FC.CATEGORY_FORECAST_SQL),
    ("product_trend_fit", FC.PRODUCT_TREND_FIT_SQL),
    ("actual_and_forecast", FC.ACTUAL_AND_FORECAST_SQL),
    ("dense_product_panel", FC.DENSE_PRODUCT_PANEL_SQL),
    ("product_recent_mean", FC.PRODUCT_RECENT_MEAN_SQL),
    ("product_trends", FC.PRODUCT_TRENDS_SQL),
    ("product_trends_all", FC.PRODUCT_TRENDS_ALL_SQL),
    ("trend_metrics", FC.TREND_METRICS_SQL),
    ("top_product_panel", FC.TOP_PRODUCT_PANEL_SQL),
    ("product_month_pivot", FC.PRODUCT_MONTH_PIVOT_SQL),
    ("forecast_backtest", FC.FORECAST_BACKTEST_SQL),
]


def _loose(t):
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in t))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CLEAN_CASES, ids=[c[0] for c in CLEAN_CASES])
def test_report_job_matches_sql(spark, data_root, folder, name, sql):
    d = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, d)
    cols, rows = _duck(d, sql)
    assert cols == df.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_loose)
    exp = sorted((tuple(_norm(x) for x in r) for r in rows), key=_loose)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert all(_close(x, y) for x, y in zip(g, e)), (g, e)


from ledgerlens.operators import clean as C

LINE_CASES = [
    ("coerce_dates", C.COERCE_DATES_SQL),
    ("coerce_measures", C.COERCE_MEASURES_SQL),
    ("undated_lines", C.UNDATED_LINES_SQL),
    ("null_token_counts", C.NULL_TOKEN_COUNTS_SQL),
    ("missing_columns", C.MISSING_COLUMNS_SQL),
    ("ordered_header_check", C.ORDERED_HEADER_CHECK_SQL),
    ("resolve_headers", C.RESOLVE_HEADERS_SQL),
    ("duplicate_lines", C.DUPLICATE_LINES_SQL),
    ("account_reports", C.ACCOUNT_REPORTS_SQL),
    ("account_top_products", C.ACCOUNT_TOP_PRODUCTS_SQL),
    ("upload_month_coverage", C.UPLOAD_MONTH_COVERAGE_SQL),
    ("upload_reports", C.UPLOAD_REPORTS_SQL),
    ("line_quality_summary", C.LINE_QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", LINE_CASES, ids=[c[0] for c in LINE_CASES])
def test_line_job_matches_sql(spark, data_root, folder, name, sql):
    d = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, d)
    cols, rows = _duck(d, sql)
    assert cols == df.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
    assert got == exp
