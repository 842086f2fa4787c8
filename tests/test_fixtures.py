"""Golden cases on small hand-built uploads (all rows made up for the test)."""

import datetime

import pytest

from ledgerlens.operators import clean as C
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import metrics as M

UPLOADS = "upload_id bigint, account_id bigint, file_name string, uploaded_at timestamp, header array<string>"
LINES = "upload_id bigint, line_no int, cells array<string>"


def build(spark, header, rows, file_name="sales.csv"):
    ups = spark.createDataFrame([(1, 7, file_name, datetime.datetime(2024, 1, 1), header)], UPLOADS)
    lines = spark.createDataFrame([(1, i + 1, r) for i, r in enumerate(rows)], LINES)
    return C.clean_sales(lines, ups)


DIRTY_HEADER = ["Order_Date", "REGION", "Category", "Product Name", "Sales", "Profit", "Discount", "Order #", "Customer"]
DIRTY_ROWS = [
    ["2022-01-10", "North", "Tools", "Saw", "150", "10", "0.1", "A1", "Ann"],
    ["2022-01-10", "North", "Tools", "Saw", "150.0", "10", "0.10", "A1", "Ann"],
    ["2022-01-10", "North", "Tools", "Saw", "150", "10", "0.1", "A2", "Ann"],
    ["not a date", "South", "Tools", "Saw", "999", "99", "0.1", "A3", "Bo"],
    ["", "South", "Tools", "Saw", "999", "99", "0.1", "A4", "Bo"],
    ["2022-02-05", "South", "Paint", "Brush", "oops", "5", "10%", "A5", "Cy"],
    ["2022-02-05", "South", "Paint", "Brush", "1,200", "5", "", "A5", "Cy"],
    ["2023-03-01", "NA", "Tools", "", "240", "-20", "0", "A6", "Di"],
    ["2023-03-09", "East", "Paint", "Roller", "60", "", "0.2", "A7", "Ed"],
]


@pytest.fixture(scope="module")
def dirty(spark):
    return build(spark, DIRTY_HEADER, DIRTY_ROWS).cache()


def test_dirty_rows_clean_and_total(dirty):
    t = M.sales_totals(dirty).first()
    assert (t["clean_rows"], t["total_sales"], t["total_profit"]) == (5, 600.0, 5.0)


def test_dirty_rows_groupings(dirty):
    assert {r["year"]: (r["sales"], r["profit"]) for r in M.yearly_summary(dirty).collect()} == {
        2023: (300.0, -20.0),
        2022: (300.0, 25.0),
    }
    assert M.best_year(dirty).first()["best_year"] == 2022
    assert {r["region"]: r["sales"] for r in M.region_sales(dirty).collect()} == {"East": 60.0, "North": 300.0, "South": 0.0}
    assert {r["category"]: r["share_pct"] for r in M.category_share(dirty).collect()} == {"Paint": 10.0, "Tools": 90.0}
    axis = {r["month"]: r["month_num"] for r in FC.month_axis(dirty).collect()}
    assert axis == {"2022-01": 0, "2022-02": 1, "2023-03": 2}
    assert M.discount_profit_points(dirty).count() == 3


def test_dirty_rows_forecasts_and_trends(dirty):
    assert [r["forecast"] for r in FC.sales_forecast(dirty).orderBy("step").collect()] == [200.0, 200.0, 200.0]
    top = [(r["product"], r["sales"]) for r in M.top_products(dirty).orderBy("rank").collect()]
    assert top == [("Saw", 300.0), ("Roller", 60.0), ("Brush", 0.0)]
    fc = {r["product"]: list(r["forecast"]) for r in FC.product_forecasts(dirty).collect()}
    assert fc == {"Saw": [-200.0, -350.0, -500.0], "Roller": [80.0, 110.0, 140.0], "Brush": [0.0, 0.0, 0.0]}
    trends = {r["product"]: (r["trend"], r["pct_change"]) for r in FC.product_trends(dirty).collect()}
    assert trends == {"Saw": ("decreasing", -450.0), "Roller": ("increasing", 450.0), "Brush": ("flat", 0.0)}


# Monthly histories on an axis with April missing; 0 means no row.
MONTHS = ["2023-01-15", "2023-02-15", "2023-03-15", "2023-05-15", "2023-06-15", "2023-07-15"]
HISTORIES = {
    "up": [100, 200, 300, 400, 500, 600],
    "down": [600, 500, 400, 300, 200, 100],
    "level": [250] * 6,
    "gone": [900, 600, 300, 0, 0, 0],
    "refund": [-300, -200, -100, 0, 0, 0],
    "sinking": [-100, -200, -300, -400, -500, -600],
    "edge_up": [260, 270, 280, 290, 300, 310],
    "edge_down": [640, 630, 620, 610, 600, 590],
}
EXPECTED = {
    "up": ("increasing", 500.0, 800.0, 60.0),
    "down": ("decreasing", 200.0, -100.0, -150.0),
    "level": ("flat", 250.0, 250.0, 0.0),
    "gone": ("flat", 0.0, -548.57, 0.0),
    "refund": ("increasing", 0.0, 182.86, 999.0),
    "sinking": ("increasing", -500.0, -800.0, 60.0),
    "edge_up": ("increasing", 300.0, 330.0, 10.0),
    "edge_down": ("decreasing", 600.0, 570.0, -5.0),
}


@pytest.fixture(scope="module")
def branches(spark):
    header = ["Order Date", "Region", "Category", "Product", "Sales", "Profit", "Discount", "Order ID", "Customer Name"]
    rows = []
    for p, hist in HISTORIES.items():
        for m, v in zip(MONTHS, hist):
            if v:
                rows.append([m, "R", "C", p, str(v), "0", "0", f"{p}-{m}", "X"])
    return build(spark, header, rows).cache()


def test_trend_branches(branches):
    got = {r["product"]: r for r in FC.product_trends(branches, top_k=8, forecast_k=8).collect()}
    assert set(got) == set(EXPECTED)
    for p, (trend, recent, fmean, pct) in EXPECTED.items():
        r = got[p]
        assert (r["trend"], r["recent_mean"], r["forecast_mean"], r["pct_change"]) == (trend, recent, fmean, pct), p


def test_trend_branch_forecast_values(branches):
    fc = {r["product"]: list(r["forecast"]) for r in FC.product_forecasts(branches, top_k=8, forecast_k=8).collect()}
    assert fc["gone"] == [-360.0, -548.57, -737.14]
    assert fc["refund"] == [120.0, 182.86, 245.71]
    ranks = {r["product"]: r["rank"] for r in FC.product_forecasts(branches, top_k=8, forecast_k=8).collect()}
    assert ranks["down"] < ranks["up"]
    overall = [r["forecast"] for r in FC.sales_forecast(branches).orderBy("step").collect()]
    assert overall == [910.0, 684.29, 458.57]


def test_one_month_is_insufficient(spark):
    header = ["Order Date", "Region", "Category", "Product", "Sales", "Profit", "Discount", "Order ID", "Customer Name"]
    clean = build(spark, header, [["2023-01-05", "R", "C", "a", "10", "1", "0", "o1", "x"]])
    assert FC.sales_forecast(clean).count() == 0
    t = FC.product_trends(clean).first()
    assert (t["trend"], t["reason"], t["recent_mean"], t["pct_change"]) == ("flat", "insufficient data", None, None)


def test_headers_aliases_and_dates(spark):
    header = [" Order_Date ", "State", "Region", "Product Category", "Amount", "Net Profit", "Discount (%)", "Order #", "Customer ID/Name"]
    rows = [
        ["04/05/2023", "S1", "North", "Tools", " 1.5e2 ", "1", "15", "o1", "Ann"],
        ["23/04/2024", "S1", "North", "Tools", "5", "1", "15", "o2", "Ann"],
        ["2023-02-30", "S1", "North", "Tools", "5", "1", "15", "o3", "Ann"],
        ["2023-06-01T10:11:12", "S1", "North", "Tools", "$5", "1", "15", "o4", "Ann"],
    ]
    got = build(spark, header, rows).orderBy("order_date").collect()
    assert [r["order_date"] for r in got] == [datetime.datetime(2023, 4, 5), datetime.datetime(2023, 6, 1, 10, 11, 12)]
    assert [r["region"] for r in got] == ["North", "North"]
    assert [r["product"] for r in got] == ["Tools", "Tools"]
    assert [str(r["sales"]) if r["sales"] is not None else None for r in got] == ["150.000000", None]
    assert str(got[0]["discount"]) == "15.000000"
