"""Every report table for each account (or other scope) at once.

``clean`` holds rows of all accounts with their scope column; repeats have been
removed within each.  One aggregate by calendar and labels feeds all tables but the
scatter points.  Each account has a month axis of its own, numbered over its own
months, so that no account's rows change another's figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import stored
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import metrics as M
from ledgerlens.operators.scoped import scope_summary

LABELS = ["year", "month", "region", "category", "product"]


class Dashboards:
    """The tables of all accounts, built from their clean rows.

    The aggregates that several tables share are stored when the object is made.
    """

    def __init__(self, clean: DataFrame, scope: str = "account_id", top_k: int = 10, forecast_k: int = 5, horizon: int = FC.HORIZON):
        self.clean, self.scope, self.top_k, self.forecast_k, self.horizon = clean, scope, top_k, forecast_k, horizon
        sums = clean.groupBy(scope, *LABELS).agg(M.total("sales").alias("sales"), M.total("profit").alias("profit"))
        self.sums = stored(sums, "dashboard_sums")
        self.series = stored(self._series(), "dashboard_series")
        self.fits = stored(self._fits(), "dashboard_fits")

    def _by(self, key: str, *measures: str) -> DataFrame:
        """Exact sums for each account and non-null ``key``."""
        return self.sums.where(F.col(key).isNotNull()).groupBy(self.scope, key).agg(*[M.total(m).alias(m) for m in measures])

    def _series(self) -> DataFrame:
        """Monthly sales of each account's products, and of the account (``overall`` is 1),
        with the month's number on the account's own axis of ``n`` months."""
        months = self.sums.select(self.scope, "month").distinct()
        account = Window.partitionBy(self.scope)  # a row for each calendar month at most
        number = (F.row_number().over(account.orderBy("month")) - 1).cast("int")
        axis = months.select(self.scope, "month", number.alias("month_num"), F.count("*").over(account).cast("int").alias("n"))
        sets = [[self.scope, "month", "product"], [self.scope, "month"]]
        sums = self.sums.groupingSets(sets, self.scope, "month", "product").agg(F.grouping("product").alias("overall"), M.total("sales").alias("sales"))
        return sums.where("overall = 1 or product is not null").join(axis, [self.scope, "month"])

    def _fits(self) -> DataFrame:
        """What the trend line and the label of each series need, in one aggregate."""
        return self.series.groupBy(self.scope, "overall", "product").agg(
            F.max("n").alias("n"), *FC.line_sums(), *FC.recent_sums()
        )

    def summary(self) -> DataFrame:
        columns = ("total_sales", "total_profit", "best_year", "months", "products", "clean_rows")
        return scope_summary(self.clean, self.scope).select(self.scope, *columns)

    def yearly_summary(self) -> DataFrame:
        return self._doubles(self._by("year", "sales", "profit"), "sales", "profit")

    def yearly_measures(self) -> DataFrame:
        return self.yearly_summary().unpivot([self.scope, "year"], ["sales", "profit"], "measure", "value")

    def sales_by(self, key: str) -> DataFrame:
        return self._doubles(self._by(key, "sales"), "sales")

    def category_share(self) -> DataFrame:
        categories = self._by("category", "sales")
        whole = categories.groupBy(self.scope).agg(*M.whole_of("sales"))
        return categories.join(whole, self.scope).select(self.scope, "category", F.col("sales").cast("double").alias("sales"), M.share_of("sales").alias("share_pct"))

    def _ranked(self, descending: bool = True) -> DataFrame:
        return M.top_per_group(self._by("product", "sales"), [self.scope], self.top_k, descending=descending).select(self.scope, "rank", "product", "sales")

    def ranking(self, descending: bool = True) -> DataFrame:
        return self._doubles(self._ranked(descending), "sales")

    def sales_forecast(self) -> DataFrame:
        return FC.forecast_steps(self.fits.where("overall = 1"), [self.scope], self.horizon)

    def actual_and_forecast(self) -> DataFrame:
        def rows(df: DataFrame, kind: str, sales: Column) -> DataFrame:
            return df.select(self.scope, "month_num", F.lit(kind).alias("kind"), sales.cast("double").alias("sales"))

        actual = rows(self.series.where("overall = 1 and n >= 2"), "actual", F.col("sales"))
        return actual.unionByName(rows(self.sales_forecast(), "forecast", F.col("forecast")))

    def _chosen(self) -> DataFrame:
        """The products to forecast, with their fit and the forecast values ``fc``."""
        chosen = self._ranked().where(F.col("rank") <= self.forecast_k).drop("sales")
        fits = self.fits.where("overall = 0").drop("overall")
        return chosen.join(fits, [self.scope, "product"]).withColumn("fc", FC.forecast_values(self.horizon))

    def product_forecasts(self) -> DataFrame:
        """History and forecast of the chosen products; months without sales are 0."""
        chosen = self._chosen()
        monthly = self.series.where("overall = 0").drop("n").join(chosen, [self.scope, "product"])
        sold = F.map_from_entries(F.collect_list(F.struct("month_num", F.round("sales", 2).cast("double"))))
        found = monthly.groupBy(self.scope, "rank", "product", "fc", "n").agg(sold.alias("sold"))
        history = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0)))
        return found.select(self.scope, "rank", "product", history.alias("history"), F.col("fc").cast("array<double>").alias("forecast"))

    def product_trends(self) -> DataFrame:
        return FC.classify(self._chosen()).select(self.scope, "rank", "product", "trend", "recent_mean", "forecast_mean", "pct_change", "reason")

    def discount_profit_points(self) -> DataFrame:
        points = self.clean.where("discount is not null and profit is not null").select(self.scope, "discount", "profit")
        return self._doubles(points, "discount", "profit")

    def _doubles(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns({c: F.col(c).cast("double") for c in columns})

    def tables(self) -> dict[str, DataFrame]:
        """All tables by the names that the report over all accounts gives them."""
        return {
            "sales_report": self.summary(),
            "yearly_summary": self.yearly_summary(),
            "top_products": self.ranking(),
            "bottom_products": self.ranking(descending=False),
            "monthly_sales": self.sales_by("month"),
            "region_sales": self.sales_by("region"),
            "category_share": self.category_share(),
            "sales_forecast": self.sales_forecast(),
            "product_forecasts": self.product_forecasts(),
            "product_trends": self.product_trends(),
            "discount_profit_points": self.discount_profit_points(),
            "yearly_measures": self.yearly_measures(),
            "actual_and_forecast": self.actual_and_forecast(),
        }
