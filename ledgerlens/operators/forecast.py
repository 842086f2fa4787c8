"""Month axis, straight-line trends, forecasts and trend labels.

The month axis numbers the months that occur in the clean table 0..n-1; gaps
in the calendar collapse.  A trend is the least-squares line with intercept
through (x, y_x), y_x being the exact sales sum of month x and 0 where a
series has no row.  With ``Sy = sum(y)`` and ``Sxy = sum(x*y)``::

    slope = (12*Sxy - 6*(n-1)*Sy) / (n*(n^2-1))
    value(x) = Sy/n + slope*(x - (n-1)/2)

Months without sales add nothing to either sum, so a fit needs only the sparse
(series, month) sums and the global n: no zero-filled panel, one grouped
aggregate for any number of series.  The axis has at most one row per
calendar month, a bound independent of the data size, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.values import ratio_half_up, round_half_up
from ledgerlens.operators.joins import with_one_row
from ledgerlens.operators.metrics import ranked, total

HORIZON = 3
RECENT = 3
MONEY2 = "decimal(30,2)"


def month_sums(clean: DataFrame, key: str | None = None) -> DataFrame:
    """Exact sales per (key, month), the null key included as its own
    series.  Every forecast branches from this one aggregate, so its shuffle
    is computed once and reused by the month axis, the fits and the panels."""
    keys = [key, "month"] if key else ["month"]
    return clean.groupBy(*keys).agg(total("sales").alias("sales"))


def month_axis(clean: DataFrame) -> DataFrame:
    """(month, month_num, n): the distinct months numbered 0..n-1 in order,
    with the month count n on every row.  The unpartitioned window runs over
    the distinct months only.  ``clean`` may be any table with a month
    column covering every clean row (such as :func:`month_sums`)."""
    months = clean.select("month").distinct()
    return months.select(
        "month",
        (F.row_number().over(Window.orderBy("month")) - 1).cast("int").alias("month_num"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("n"),
    )


def on_axis(sums: DataFrame, axis: DataFrame) -> DataFrame:
    """Attach month_num and n to (…, month, sales) rows."""
    return sums.join(F.broadcast(axis), "month")


def slope_of(sy: Column, sxy: Column, n: Column) -> Column:
    num = (F.lit(12) * sxy - F.lit(6) * (n - 1) * sy).cast("double")
    den = (n.cast("double") * (n.cast("double") * n.cast("double") - 1.0))
    return F.when(n >= 2, num / den)


def line_at(sy: Column, sxy: Column, n: Column, x: Column) -> Column:
    return F.when(n >= 2, sy.cast("double") / n + slope_of(sy, sxy, n) * (x - (n - 1) / 2.0))


def line_sums() -> list[Column]:
    """Aggregates of a series' monthly sales that fix its trend line."""
    weighted = F.coalesce(F.sum(F.col("sales") * F.col("month_num")), F.lit(0))
    return [total("sales").alias("sy"), weighted.alias("sxy")]


def fit_series(sums: DataFrame, axis: DataFrame, keys: list[str]) -> DataFrame:
    """Per series key: n, Sy, Sxy, slope and intercept of the trend line.

    ``sums`` holds exact sales sums per (keys…, month), sparse.  Series keys
    are those having at least one row in ``sums``.
    """
    j = on_axis(sums, axis)
    agg = j.groupBy(*keys).agg(
        F.max("n").alias("n"),
        *line_sums(),
    )
    return agg.select(
        *keys,
        "n",
        "sy",
        "sxy",
        slope_of(F.col("sy"), F.col("sxy"), F.col("n")).alias("slope"),
        line_at(F.col("sy"), F.col("sxy"), F.col("n"), F.lit(0)).alias("intercept"),
    )


def forecast_steps(fits: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """One row per series and step 1..horizon with the rounded forecast at
    month_num = n + step - 1; no rows when n < 2."""
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    return (
        fits.where(F.col("n") >= 2)
        .select(*keys, "n", "sy", "sxy", steps)
        .select(
            *keys,
            F.col("step").cast("int").alias("step"),
            (F.col("n") + F.col("step") - 1).cast("int").alias("month_num"),
            round_half_up(line_at(F.col("sy"), F.col("sxy"), F.col("n"), F.col("n") + F.col("step") - 1)).alias(
                "forecast"
            ),
        )
    )


def _overall(monthly: DataFrame, axis: DataFrame) -> DataFrame:
    return fit_series(monthly.withColumn("series", F.lit("all")), axis, ["series"])


def sales_trend_fit(clean: DataFrame) -> DataFrame:
    """n, slope and intercept of total monthly sales; nulls when n < 2."""
    monthly = month_sums(clean)
    axis = month_axis(monthly)
    return _overall(monthly, axis).select(
        F.col("n").cast("int").alias("n"), F.col("slope").alias("slope"), F.col("intercept").alias("intercept")
    )


def sales_forecast(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast of total sales for the next ``horizon`` months."""
    monthly = month_sums(clean)
    axis = month_axis(monthly)
    return forecast_steps(_overall(monthly, axis), ["series"], horizon).select("step", "month_num", "forecast")


def actual_and_forecast(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Actual monthly sales on the axis, then the forecast months; empty
    when n < 2."""
    monthly = month_sums(clean)
    axis = month_axis(monthly)
    actual = on_axis(monthly, axis).where(F.col("n") >= 2).select(
        "month_num", F.lit("actual").alias("kind"), F.col("sales").cast("double").alias("sales")
    )
    fc = forecast_steps(_overall(monthly, axis), ["series"], horizon).select(
        "month_num", F.lit("forecast").alias("kind"), F.col("forecast").alias("sales")
    )
    return actual.unionByName(fc)


def group_forecast(clean: DataFrame, key: str, horizon: int = HORIZON) -> DataFrame:
    """Per non-null ``key`` value: the forecast steps on the common axis."""
    sums = month_sums(clean, key)
    axis = month_axis(sums)
    fits = fit_series(sums.where(F.col(key).isNotNull()), axis, [key])
    return forecast_steps(fits, [key], horizon).select(key, "step", "month_num", "forecast")


def _products(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sparse product-month sums without the null product, month axis),
    both from one shared aggregate of the clean rows."""
    sums = month_sums(clean, "product")
    return sums.where(F.col("product").isNotNull()), month_axis(sums)


def product_trend_fit(clean: DataFrame) -> DataFrame:
    sparse, axis = _products(clean)
    fits = fit_series(sparse, axis, ["product"])
    return fits.select("product", F.col("n").cast("int").alias("n"), "slope", "intercept")


# --- products chosen for forecasting -------------------------------------------------


def chosen_products(clean: DataFrame, top_k: int = 10, forecast_k: int = 5) -> DataFrame:
    """(rank, product): the first min(top_k, forecast_k) best sellers."""
    return _chosen(_products(clean)[0], top_k, forecast_k)


def _chosen(sparse: DataFrame, top_k: int, forecast_k: int) -> DataFrame:
    totals = sparse.groupBy("product").agg(total("sales").alias("sales"))
    return ranked(totals, top_k).where(F.col("rank") <= forecast_k).select("rank", "product")


def dense_panel(sparse: DataFrame, axis: DataFrame, series: DataFrame, keys: list[str]) -> DataFrame:
    """Zero-filled monthly panel: every series of ``series`` on every axis
    month.  Each series row is expanded by ``sequence(0, n-1)`` and matched
    to its sparse sums; no all-pairs join is formed."""
    one = axis.agg(F.max("n").alias("n"))
    grid = with_one_row(series, one).select(
        *series.columns, F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("month_num")
    ).where(F.col("month_num") >= 0)
    sp = on_axis(sparse, axis).select(*keys, "month_num", F.col("sales").alias("_s"))
    return (
        grid.join(sp, [*keys, "month_num"], "left")
        .join(F.broadcast(axis.select("month", "month_num")), "month_num")
        .select(*series.columns, "month", "month_num", F.coalesce("_s", F.lit(0).cast("decimal(34,6)")).alias("sales"))
    )


def dense_product_panel(clean: DataFrame) -> DataFrame:
    sparse, axis = _products(clean)
    products = sparse.select("product").distinct()
    return dense_panel(sparse, axis, products, ["product"]).select(
        "product", "month", "month_num", F.col("sales").cast("double").alias("sales")
    )


def _top_panel(clean: DataFrame, top_k: int, forecast_k: int) -> DataFrame:
    sparse, axis = _products(clean)
    return _panel_of(sparse, axis, _chosen(sparse, top_k, forecast_k))


def _panel_of(sparse: DataFrame, axis: DataFrame, chosen: DataFrame) -> DataFrame:
    picked = sparse.join(F.broadcast(chosen.select("product")), "product", "left_semi")
    return dense_panel(picked, axis, chosen, ["product"])


def top_product_panel(clean: DataFrame, top_k: int = 10, forecast_k: int = 5) -> DataFrame:
    return _top_panel(clean, top_k, forecast_k).select(
        "rank", "product", "month", "month_num", F.col("sales").cast("double").alias("sales")
    )


def product_month_pivot(clean: DataFrame, top_k: int = 10, forecast_k: int = 5) -> DataFrame:
    """Month rows by a column sales_<rank> for each chosen rank, zero-filled; a rank
    without a product is null throughout.  Pivoting on rank fixes the output
    columns without reading the product names first."""
    sparse, axis = _products(clean)
    panel = _panel_of(sparse, axis, _chosen(sparse, top_k, forecast_k))
    ranks = list(range(1, min(top_k, forecast_k) + 1))
    wide = panel.groupBy("month_num").pivot("rank", ranks).agg(F.first("sales"))
    out = axis.select("month", "month_num").join(wide, "month_num", "left")
    return out.select(
        "month", "month_num", *[F.col(str(r)).cast("double").alias(f"sales_{r}") for r in ranks]
    )


def _history(panel: DataFrame) -> DataFrame:
    """Per (rank, product): the panel's sales in month order, 2 dp."""
    items = F.array_sort(F.collect_list(F.struct("month_num", F.round("sales", 2).cast(MONEY2).alias("v"))))
    return panel.groupBy("rank", "product").agg(items.alias("items")).select(
        "rank", "product", F.transform("items", lambda e: e["v"]).alias("history_dec")
    )


def product_history(clean: DataFrame, top_k: int = 10, forecast_k: int = 5) -> DataFrame:
    h = _history(_top_panel(clean, top_k, forecast_k))
    return h.select("rank", "product", F.transform("history_dec", lambda v: v.cast("double")).alias("history"))


def recent_sums(last: int = RECENT) -> list[Column]:
    """Aggregates of a series: the sum of its 2-dp monthly sales over the last
    min(last, n) months (zeros count as 0) and that month count."""
    recent = F.when(F.col("month_num") >= F.col("n") - last, F.round("sales", 2))
    return [F.coalesce(F.sum(recent), F.lit(0)).cast(MONEY2).alias("recent_sum"), F.least(F.max("n"), F.lit(last)).alias("recent_len")]


def recent_stats(sparse: DataFrame, axis: DataFrame, keys: list[str], last: int = RECENT) -> DataFrame:
    return on_axis(sparse, axis).groupBy(*keys).agg(*recent_sums(last))


def product_recent_mean(clean: DataFrame, last: int = RECENT) -> DataFrame:
    sparse, axis = _products(clean)
    stats = recent_stats(sparse, axis, ["product"], last)
    return stats.select("product", ratio_half_up(F.col("recent_sum"), F.col("recent_len"), 2).cast("double").alias("recent_mean"))


def forecast_values(horizon: int) -> Column:
    """Array of the rounded forecast values at x = n..n+horizon-1 as 2-dp
    decimals; empty when n < 2."""
    xs = F.sequence(F.col("n"), F.col("n") + horizon - 1)
    vals = F.transform(xs, lambda x: round_half_up(line_at(F.col("sy"), F.col("sxy"), F.col("n"), x)).cast(MONEY2))
    return F.when(F.col("n") >= 2, vals).otherwise(F.array().cast(f"array<{MONEY2}>"))


def classify(series: DataFrame, up: float = 10.0, down: float = -5.0) -> DataFrame:
    """Trend labels from ``recent_sum``/``recent_len`` (r) and the forecast
    array ``fc`` (f = its mean); p = (f - r) / r * 100.

    First match wins: an empty forecast is flat with reason 'insufficient
    data'; r = 0 and f > 0 is increasing with the sentinel 999.0; r = 0 is
    flat with 0.0; p >= up increasing; p <= down decreasing; else flat.  The
    comparisons are exact: p is a ratio of exact decimals and is compared by
    cross-multiplying.  A negative r flips the sign of p, so deepening losses
    can read as increasing.
    """
    sr = F.col("recent_sum")
    lr = F.col("recent_len")
    fl = F.size("fc")
    sf = F.aggregate("fc", F.lit(0).cast(MONEY2), lambda a, v: (a + v).cast(MONEY2))
    num = (sf * lr - sr * fl) * 100
    den = sr * fl
    up_d = F.lit(str(up)).cast("decimal(12,4)")
    down_d = F.lit(str(down)).cast("decimal(12,4)")
    p_ge = F.when(den > 0, num >= up_d * den).otherwise(num <= up_d * den)
    p_le = F.when(den > 0, num <= down_d * den).otherwise(num >= down_d * den)
    empty = fl == 0
    trend = (
        F.when(empty, "flat")
        .when((sr == 0) & (sf > 0), "increasing")
        .when(sr == 0, "flat")
        .when(p_ge, "increasing")
        .when(p_le, "decreasing")
        .otherwise("flat")
    )
    pct = (
        F.when(empty, F.lit(None))
        .when((sr == 0) & (sf > 0), F.lit(999.0))
        .when(sr == 0, F.lit(0.0))
        .otherwise(ratio_half_up(num, den, 2).cast("double"))
    )
    return series.select(
        "*",
        trend.alias("trend"),
        F.when(~empty, ratio_half_up(sr, lr, 2).cast("double")).alias("recent_mean"),
        F.when(~empty, ratio_half_up(sf, fl, 2).cast("double")).alias("forecast_mean"),
        pct.cast("double").alias("pct_change"),
        F.when(empty, F.lit("insufficient data")).alias("reason"),
    )


def _product_series(sparse: DataFrame, axis: DataFrame, products: DataFrame | None, horizon: int) -> DataFrame:
    if products is not None:
        sparse = sparse.join(F.broadcast(products.select("product")), "product", "left_semi")
    fits = fit_series(sparse, axis, ["product"])
    stats = recent_stats(sparse, axis, ["product"])
    return fits.join(stats, "product").withColumn("fc", forecast_values(horizon))


def product_forecasts(clean: DataFrame, top_k: int = 10, forecast_k: int = 5, horizon: int = HORIZON) -> DataFrame:
    sparse, axis = _products(clean)
    chosen = _chosen(sparse, top_k, forecast_k)
    series = _product_series(sparse, axis, chosen, horizon)
    hist = _history(_panel_of(sparse, axis, chosen)).select("product", "history_dec")
    return (
        chosen.join(series, "product")
        .join(hist, "product")
        .select(
            "rank",
            "product",
            F.transform("history_dec", lambda v: v.cast("double")).alias("history"),
            F.transform("fc", lambda v: v.cast("double")).alias("forecast"),
        )
    )


def trend_metrics(clean: DataFrame, top_k: int = 10, forecast_k: int = 5, horizon: int = HORIZON) -> DataFrame:
    """Recent mean, forecast mean and percent change of the chosen products;
    the change is null when the recent mean is 0."""
    t = _labelled_top(clean, top_k, forecast_k, horizon)
    pct = F.when(F.col("recent_mean_exact") != 0, F.col("pct_change"))
    return t.select("rank", "product", "recent_mean", "forecast_mean", pct.alias("pct_change"))


def product_trends(clean: DataFrame, top_k: int = 10, forecast_k: int = 5, horizon: int = HORIZON) -> DataFrame:
    """Trend label of each chosen product (see :func:`classify`)."""
    return _labelled_top(clean, top_k, forecast_k, horizon).drop("recent_mean_exact")


def _labelled_top(clean: DataFrame, top_k: int, forecast_k: int, horizon: int) -> DataFrame:
    sparse, axis = _products(clean)
    chosen = _chosen(sparse, top_k, forecast_k)
    series = chosen.join(_product_series(sparse, axis, chosen, horizon), "product")
    out = classify(series)
    return out.select(
        "rank",
        "product",
        "trend",
        "recent_mean",
        "forecast_mean",
        "pct_change",
        "reason",
        F.col("recent_sum").alias("recent_mean_exact"),
    )


def product_trends_all(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Trend labels for every product, ranked by sales over the aggregated
    product table."""
    sparse, axis = _products(clean)
    totals = sparse.groupBy("product").agg(total("sales").alias("sales"))
    ranks = ranked(totals, None).select("product", "rank")
    series = ranks.join(_product_series(sparse, axis, None, horizon), "product")
    return classify(series).select(
        "rank", "product", "trend", "recent_mean", "forecast_mean", "pct_change", "reason"
    )


def forecast_backtest(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """For every cut c in 2..n-1: the line fitted to months 0..c-1, scored
    on the following months up to the last one.  Prefix sums run over the
    month series (one row per month), never over the fact table."""
    monthly = month_sums(clean)
    axis = month_axis(monthly)
    series = on_axis(monthly, axis).select("month_num", "n", F.col("sales").alias("y"))
    upto = Window.orderBy("month_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = series.select(
        (F.col("month_num") + 1).alias("cut"),
        "n",
        F.sum("y").over(upto).alias("sy"),
        F.sum(F.col("y") * F.col("month_num")).over(upto).alias("sxy"),
    ).where((F.col("cut") >= 2) & (F.col("cut") <= F.col("n") - 1))
    steps = cum.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).withColumn(
        "month_num", F.col("cut") + F.col("step") - 1
    ).where(F.col("month_num") <= F.col("n") - 1)
    fc = line_at(F.col("sy"), F.col("sxy"), F.col("cut"), F.col("month_num"))
    j = steps.join(series.select("month_num", "y"), "month_num")
    return j.select(
        F.col("cut").cast("int").alias("cut"),
        F.col("step").cast("int").alias("step"),
        F.col("month_num").cast("int").alias("month_num"),
        F.col("y").cast("double").alias("actual"),
        fc.alias("forecast"),
        F.abs(fc - F.col("y").cast("double")).alias("abs_error"),
    )


def trend_label_backtest(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per product, how often its trend label of a past month came true.

    At every month from the third on that has ``horizon`` months of sales from there
    on, each product sold before gets two labels: the one that it had then, and the
    one that its true sales deserve.  Running sums over a product's months give the
    fits of all its past months at once.
    """
    sparse, axis = _products(clean)
    products = on_axis(sparse, axis).groupBy("product").agg(F.min("month_num").alias("first_month"))
    panel = dense_panel(sparse, axis, products, ["product"])
    months = Window.partitionBy("product").orderBy("month_num")
    before = months.rowsBetween(Window.unboundedPreceding, -1)
    rounded = F.round("sales", 2).cast(MONEY2)
    then = panel.select(
        "product",
        "first_month",
        F.col("month_num").alias("n"),
        F.sum("sales").over(before).alias("sy"),
        F.sum(F.col("sales") * F.col("month_num")).over(before).alias("sxy"),
        F.sum(rounded).over(months.rowsBetween(-RECENT, -1)).cast(MONEY2).alias("recent_sum"),
        F.least("month_num", F.lit(RECENT)).alias("recent_len"),
        F.array(*[F.lead(rounded, k).over(months) for k in range(horizon)]).alias("sold"),
    ).where((F.col("n") >= 2) & (F.col("first_month") < F.col("n")) & F.get("sold", F.lit(horizon - 1)).isNotNull())
    predicted = classify(then.withColumn("fc", forecast_values(horizon)))
    both = classify(predicted.select("product", "recent_sum", "recent_len", F.col("trend").alias("predicted"), F.col("sold").alias("fc")))
    right = F.col("predicted") == F.col("trend")
    opposite = ~right & (F.col("predicted") != "flat") & (F.col("trend") != "flat")
    counts = both.groupBy("product").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if(right).alias("came_true"), F.count_if(opposite).alias("reversed")
    )
    return counts.withColumn("accuracy", F.col("came_true") / F.col("labels"))


# SQL twins of the forecast jobs, each over the SQL twin of the clean load.
def _over_clean(body: str) -> str:
    from ledgerlens.operators.clean import CLEAN_SALES_SQL

    return f"WITH clean AS ({CLEAN_SALES_SQL}),\n{body}"


_AXIS_SQL = """axis AS (
  SELECT month, CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS month_num, CAST(count(*) OVER () AS INTEGER) AS n
  FROM (SELECT DISTINCT month FROM clean)
)"""


def _fits_sql(key: str | None) -> str:
    k = f"{key}, " if key else ""
    where = f"WHERE {key} IS NOT NULL" if key else ""
    return f"""sums AS (SELECT {k}month, coalesce(sum(sales), 0) AS sales FROM clean {where} GROUP BY {k}month),
fits AS (
  SELECT {k}max(n) AS n, sum(s.sales) AS sy, sum(s.sales * a.month_num) AS sxy
  FROM sums s JOIN axis a USING (month) GROUP BY {k.rstrip(', ') if key else 'ALL'}
),
lines AS (
  SELECT *, CASE WHEN n >= 2 THEN CAST(12 * sxy - 6 * (n - 1) * sy AS DOUBLE) / (CAST(n AS DOUBLE) * (CAST(n AS DOUBLE) * CAST(n AS DOUBLE) - 1.0)) END AS slope
  FROM fits
)"""


def _line_sql(x: str) -> str:
    return f"(CAST(sy AS DOUBLE) / n + slope * ({x} - (n - 1) / 2.0))"


def _round_sql(v: str) -> str:
    return f"(sign({v}) * floor(abs({v}) * 100.0 + 0.5) / 100.0)"


MONTH_AXIS_SQL = _over_clean(_AXIS_SQL + "\nSELECT month, month_num FROM axis")
SALES_TREND_FIT_SQL = _over_clean(
    f"{_AXIS_SQL},\n{_fits_sql(None)}\nSELECT CAST(n AS INTEGER) AS n, slope, CASE WHEN n >= 2 THEN {_line_sql('0')} END AS intercept FROM lines"
)


def _forecast_sql(key: str | None) -> str:
    k = f"{key}, " if key else ""
    return _over_clean(
        f"""{_AXIS_SQL},
{_fits_sql(key)}
SELECT {k}CAST(step AS INTEGER) AS step, CAST(n + step - 1 AS INTEGER) AS month_num,
       {_round_sql(_line_sql('(n + step - 1)'))} AS forecast
FROM lines, range(1, 4) t(step) WHERE n >= 2"""
    )


SALES_FORECAST_SQL = _forecast_sql(None)
REGION_FORECAST_SQL = _forecast_sql("region")
CATEGORY_FORECAST_SQL = _forecast_sql("category")
PRODUCT_TREND_FIT_SQL = _over_clean(
    f"""{_AXIS_SQL},
{_fits_sql('product')}
SELECT product, CAST(n AS INTEGER) AS n, slope, CASE WHEN n >= 2 THEN {_line_sql('0')} END AS intercept FROM lines"""
)
ACTUAL_AND_FORECAST_SQL = _over_clean(
    f"""{_AXIS_SQL},
{_fits_sql(None)}
SELECT a.month_num, 'actual' AS kind, CAST(s.sales AS DOUBLE) AS sales FROM sums s JOIN axis a USING (month) WHERE a.n >= 2
UNION ALL
SELECT CAST(n + step - 1 AS INTEGER), 'forecast', {_round_sql(_line_sql('(n + step - 1)'))}
FROM lines, range(1, 4) t(step) WHERE n >= 2"""
)
DENSE_PRODUCT_PANEL_SQL = _over_clean(
    f"""{_AXIS_SQL},
sums AS (SELECT product, month, coalesce(sum(sales), 0) AS sales FROM clean WHERE product IS NOT NULL GROUP BY product, month)
SELECT p.product, a.month, a.month_num, CAST(coalesce(s.sales, 0) AS DOUBLE) AS sales
FROM (SELECT DISTINCT product FROM sums) p CROSS JOIN axis a
LEFT JOIN sums s ON s.product = p.product AND s.month = a.month"""
)
PRODUCT_RECENT_MEAN_SQL = _over_clean(
    f"""{_AXIS_SQL},
sums AS (SELECT product, month, coalesce(sum(sales), 0) AS sales FROM clean WHERE product IS NOT NULL GROUP BY product, month)
SELECT product, CAST(round(coalesce(sum(CASE WHEN a.month_num >= a.n - 3 THEN round(s.sales, 2) END), 0) / least(max(a.n), 3), 2) AS DOUBLE) AS recent_mean
FROM sums s JOIN axis a USING (month) GROUP BY product"""
)


def _trends_sql(limit: int | None, metrics_only: bool = False) -> str:
    where = f"WHERE rank <= {limit}" if limit else ""
    if metrics_only:
        cols = """rank, product, recent_mean, forecast_mean,
       CASE WHEN sr = 0 THEN NULL ELSE pct_change END AS pct_change"""
    else:
        cols = "rank, product, trend, recent_mean, forecast_mean, pct_change, reason"
    return _over_clean(
        f"""{_AXIS_SQL},
sums AS (SELECT product, month, coalesce(sum(sales), 0) AS sales FROM clean WHERE product IS NOT NULL GROUP BY product, month),
fits AS (
  SELECT product, max(a.n) AS n, sum(s.sales) AS sy, sum(s.sales * a.month_num) AS sxy,
         CAST(coalesce(sum(CASE WHEN a.month_num >= a.n - 3 THEN round(s.sales, 2) END), 0) AS DECIMAL(30,2)) AS sr,
         least(max(a.n), 3) AS lr
  FROM sums s JOIN axis a USING (month) GROUP BY product
),
lines AS (
  SELECT *, CASE WHEN n >= 2 THEN CAST(12 * sxy - 6 * (n - 1) * sy AS DOUBLE) / (CAST(n AS DOUBLE) * (CAST(n AS DOUBLE) * CAST(n AS DOUBLE) - 1.0)) END AS slope
  FROM fits
),
fc AS (
  SELECT product, sum(CAST({_round_sql(_line_sql('(n + step)'))} AS DECIMAL(30,2))) AS sf, count(*) AS fl
  FROM lines, range(0, 3) t(step) WHERE n >= 2 GROUP BY product
),
ranked AS (
  SELECT product, CAST(row_number() OVER (ORDER BY sy DESC, product) AS INTEGER) AS rank FROM fits
),
parts AS (
  SELECT r.rank, l.product, l.sr, l.lr, f.sf, coalesce(f.fl, 0) AS fl,
         (f.sf * l.lr - l.sr * f.fl) * 100 AS num, l.sr * f.fl AS den
  FROM ranked r JOIN lines l USING (product) LEFT JOIN fc f USING (product)
),
labelled AS (
  SELECT rank, product, sr,
    CASE WHEN fl = 0 THEN 'flat'
         WHEN sr = 0 AND sf > 0 THEN 'increasing'
         WHEN sr = 0 THEN 'flat'
         WHEN (den > 0 AND num >= 10 * den) OR (den < 0 AND num <= 10 * den) THEN 'increasing'
         WHEN (den > 0 AND num <= -5 * den) OR (den < 0 AND num >= -5 * den) THEN 'decreasing'
         ELSE 'flat' END AS trend,
    CASE WHEN fl > 0 THEN CAST(round(sr / lr, 2) AS DOUBLE) END AS recent_mean,
    CASE WHEN fl > 0 THEN CAST(round(sf / fl, 2) AS DOUBLE) END AS forecast_mean,
    CASE WHEN fl = 0 THEN NULL WHEN sr = 0 AND sf > 0 THEN 999.0 WHEN sr = 0 THEN 0.0
         ELSE CAST(round(num / den, 2) AS DOUBLE) END AS pct_change,
    CASE WHEN fl = 0 THEN 'insufficient data' END AS reason
  FROM parts
)
SELECT {cols} FROM labelled {where}"""
    )


PRODUCT_TRENDS_SQL = _trends_sql(5)
PRODUCT_TRENDS_ALL_SQL = _trends_sql(None)
TREND_METRICS_SQL = _trends_sql(5, metrics_only=True)


def _top_panel_sql() -> str:
    return f"""{_AXIS_SQL},
sums AS (SELECT product, month, coalesce(sum(sales), 0) AS sales FROM clean WHERE product IS NOT NULL GROUP BY product, month),
chosen AS (
  SELECT product, CAST(row_number() OVER (ORDER BY t DESC, product) AS INTEGER) AS rank
  FROM (SELECT product, sum(sales) AS t FROM sums GROUP BY product) QUALIFY rank <= 5
),
panel AS (
  SELECT c.rank, c.product, a.month, a.month_num, CAST(coalesce(s.sales, 0) AS DOUBLE) AS sales
  FROM chosen c CROSS JOIN axis a LEFT JOIN sums s ON s.product = c.product AND s.month = a.month
)"""


TOP_PRODUCT_PANEL_SQL = _over_clean(_top_panel_sql() + "\nSELECT rank, product, month, month_num, sales FROM panel")
PRODUCT_MONTH_PIVOT_SQL = _over_clean(
    _top_panel_sql()
    + """
SELECT a.month, a.month_num,
       max(p.sales) FILTER (WHERE p.rank = 1) AS sales_1, max(p.sales) FILTER (WHERE p.rank = 2) AS sales_2,
       max(p.sales) FILTER (WHERE p.rank = 3) AS sales_3, max(p.sales) FILTER (WHERE p.rank = 4) AS sales_4,
       max(p.sales) FILTER (WHERE p.rank = 5) AS sales_5
FROM axis a LEFT JOIN panel p USING (month, month_num) GROUP BY a.month, a.month_num"""
)
FORECAST_BACKTEST_SQL = _over_clean(
    f"""{_AXIS_SQL},
series AS (
  SELECT a.month_num AS x, a.n, coalesce(sum(c.sales), 0) AS y FROM clean c JOIN axis a USING (month) GROUP BY a.month_num, a.n
),
cuts AS (
  SELECT x + 1 AS cut, n, sum(y) OVER w AS sy, sum(y * x) OVER w AS sxy
  FROM series WINDOW w AS (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
fits AS (
  SELECT cut, n, sy, sxy,
         CAST(12 * sxy - 6 * (cut - 1) * sy AS DOUBLE) / (CAST(cut AS DOUBLE) * (CAST(cut AS DOUBLE) * CAST(cut AS DOUBLE) - 1.0)) AS slope
  FROM cuts WHERE cut >= 2 AND cut <= n - 1
),
steps AS (
  SELECT f.*, step, cut + step - 1 AS x FROM fits f, range(1, 4) t(step) WHERE cut + step - 1 <= n - 1
)
SELECT CAST(cut AS INTEGER) AS cut, CAST(step AS INTEGER) AS step, CAST(s.x AS INTEGER) AS month_num,
       CAST(y AS DOUBLE) AS actual,
       CAST(sy AS DOUBLE) / cut + slope * (s.x - (cut - 1) / 2.0) AS forecast,
       abs(CAST(sy AS DOUBLE) / cut + slope * (s.x - (cut - 1) / 2.0) - CAST(y AS DOUBLE)) AS abs_error
FROM steps s JOIN series USING (x)"""
)
