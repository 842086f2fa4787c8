"""Aggregates, rankings and forecasts against the row-by-row model."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from ledgerlens.operators import clean as C
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import metrics as M
from ledgerlens.sources import tables as T

from . import model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root, spark):
    d = f"{data_root}/{request.param}"
    _, typed = model.typed(d)
    rows = model.clean(typed)
    clean = C.clean_sales(T.upload_lines(spark, d), T.uploads(spark, d)).cache()
    yield clean, rows
    clean.unpersist()


def _map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_group_sums(case):
    clean, rows = case
    for key, fn in [("region", M.region_sales), ("category", M.category_sales), ("product", M.product_sales),
                    ("month", M.monthly_sales)]:
        exp = {k[0]: float(v) for k, v in model.sums(rows, [key]).items()}
        assert _map(fn(clean), key, "sales") == pytest.approx(exp)


def test_years_add_up_to_total(case):
    clean, rows = case
    y = M.yearly_summary(clean).collect()
    t = M.sales_totals(clean).first()
    exact = sum((r["sales"] for r in rows if r["sales"] is not None), Decimal(0))
    assert t["clean_rows"] == len(rows)
    assert t["total_sales"] == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert sum(r["sales"] for r in y) == pytest.approx(float(exact))


def test_top_and_bottom_products(case):
    clean, rows = case
    sums = model.sums(rows, ["product"])
    order = sorted(sums.items(), key=lambda kv: (-kv[1], kv[0][0]))
    top = [(r["rank"], r["product"]) for r in M.top_products(clean, 10).orderBy("rank").collect()]
    assert top == [(i + 1, k[0]) for i, (k, _) in enumerate(order[:10])]
    low = sorted(sums.items(), key=lambda kv: (kv[1], kv[0][0]))
    bottom = [(r["rank"], r["product"]) for r in M.bottom_products(clean, 10).orderBy("rank").collect()]
    assert bottom == [(i + 1, k[0]) for i, (k, _) in enumerate(low[:10])]


def _dense_series(rows, key=None):
    months = sorted({r["month"] for r in rows})
    idx = {m: i for i, m in enumerate(months)}
    series = {}
    for r in rows:
        k = r[key] if key else "all"
        if k is None:
            continue
        series.setdefault(k, [Decimal(0)] * len(months))
        series[k][idx[r["month"]]] += r["sales"] or Decimal(0)
    return months, series


def test_trend_fit_agrees_with_polyfit(case):
    clean, rows = case
    months, series = _dense_series(rows)
    y = [float(v) for v in series["all"]]
    fit = FC.sales_trend_fit(clean).first()
    assert fit["n"] == len(months)
    slope, intercept = np.polyfit(np.arange(len(y)), y, 1)
    assert fit["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-4)
    assert fit["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-4)


def test_product_fits_use_zero_filled_series(case):
    clean, rows = case
    months, series = _dense_series(rows, "product")
    got = {r["product"]: r for r in FC.product_trend_fit(clean).collect()}
    assert set(got) == set(series)
    for p, ys in list(series.items())[:40]:
        slope, intercept = np.polyfit(np.arange(len(ys)), [float(v) for v in ys], 1)
        assert got[p]["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-4)
        assert got[p]["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-4)


def test_dense_panel_has_n_rows_per_product(case):
    clean, rows = case
    months, series = _dense_series(rows, "product")
    panel = FC.dense_product_panel(clean).collect()
    assert len(panel) == len(months) * len(series)
    got = {(r["product"], r["month_num"]): r["sales"] for r in panel}
    for p, ys in list(series.items())[:40]:
        for i, v in enumerate(ys):
            assert got[(p, i)] == pytest.approx(float(v))


def test_backtest_matches_refits(case):
    clean, rows = case
    _, series = _dense_series(rows)
    y = [float(v) for v in series["all"]]
    got = {(r["cut"], r["step"]): r["forecast"] for r in FC.forecast_backtest(clean).collect()}
    n = len(y)
    exp = {}
    for c in range(2, n):
        slope, intercept = np.polyfit(np.arange(c), y[:c], 1)
        for s in (1, 2, 3):
            x = c + s - 1
            if x <= n - 1:
                exp[(c, s)] = intercept + slope * x
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-3)


def test_approximations_within_bounds(case):
    clean, rows = case
    est = _map(M.approx_monthly_customers(clean), "month", "customers_estimate")
    exact = {}
    for r in rows:
        exact.setdefault(r["month"], set())
        if r["customer_name"] is not None:
            exact[r["month"]].add(r["customer_name"])
    for m, names in exact.items():
        assert abs(est[m] - len(names)) <= 0.05 * len(names)
    q = {r["product"]: r for r in M.approx_product_sales_quantiles(clean).collect()}
    vals = {}
    for r in rows:
        if r["product"] is not None and r["sales"] is not None:
            vals.setdefault(r["product"], []).append(r["sales"])
    assert set(q) == set(vals)
    for p, vs in vals.items():
        vs.sort()
        m = len(vs)
        for col, frac in (("p50", 0.5), ("p90", 0.9)):
            target = -(-int(frac * m * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(vs) if float(v) == q[p][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * m)
