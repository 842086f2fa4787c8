"""Sums behind the report, kept current while files are loaded and withdrawn.

A row of the clean table counts once, however many uploads hold it.  The store
therefore remembers how many uploads hold each row, as a digest under the month of its
order date.  A change reads the digests of its own months only, finds the rows that
appear or go, and adds their signed sums to the stored ones.

Folders under ``state``: ``holdings`` (digests), ``sums/<batch>`` (one version of the
sums for each change) and ``commits``.  A change counts once its uploads are in
``commits``; what a stopped run left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import run_folder, stored
from ledgerlens.operators.clean import dated, loadable_lines, repeat_digest, with_calendar
from ledgerlens.operators.metrics import total
from ledgerlens.operators.validation import validate_typed
from ledgerlens.plans.load import latest_of_accounts
from ledgerlens.sources import tables as T

GROUP = ["month", "region", "category", "product"]
SUMS_SCHEMA = (
    "month string, region string, category string, product string, "
    "clean_rows bigint, sales decimal(34,6), profit decimal(34,6)"
)
HOLDINGS_SCHEMA = "digest binary, change bigint, batch string, month string"


def _last_batch(commits: DataFrame | None) -> tuple[int, str | None]:
    if commits is None:
        return 0, None
    return tuple(commits.agg(F.max(F.struct("version", "batch")).alias("last")).select("last.*").first())


def _sums_of(spark: SparkSession, state: str, batch: str | None) -> DataFrame:
    if batch is None:
        return spark.createDataFrame([], SUMS_SCHEMA)
    return spark.read.schema(SUMS_SCHEMA).parquet(f"{state}/sums/{batch}")


def current_sums(spark: SparkSession, state: str) -> DataFrame:
    """Rows, sales and profit of each month, region, category and product."""
    return _sums_of(spark, state, _last_batch(T.read_if_stored(spark, f"{state}/commits"))[1])


def _summed(rows: DataFrame) -> DataFrame:
    """Add up ``clean_rows``, ``sales`` and ``profit`` of each group; null is a value."""
    money = [total(m).cast("decimal(34,6)").alias(m) for m in ("sales", "profit")]
    return rows.groupBy(*GROUP).agg(F.sum("clean_rows").alias("clean_rows"), *money)


def _held(typed: DataFrame) -> DataFrame:
    """The distinct rows of each upload, with what the sums need.

    The digest fixes all other columns but the upload.  They are keys too, since Spark sorts
    all lines to remove repeats if texts aren't keys."""
    rows = with_calendar(dated(typed)).select("upload_id", repeat_digest().alias("digest"), *GROUP, "sales", "profit")
    return rows.distinct()


def _change(state: str, typed: DataFrame, change: int) -> DataFrame:
    spark = typed.sparkSession
    commits = T.read_if_stored(spark, f"{state}/commits")
    version, last = _last_batch(commits)
    if commits is not None:
        loaded = commits.groupBy("upload_id").agg(F.sum("change").alias("loaded")).where("loaded > 0")
        typed = typed.join(loaded, "upload_id", "left_anti" if change > 0 else "left_semi")
    elif change < 0:
        return _sums_of(spark, state, last)
    held = stored(_held(typed), "held_rows")
    covered = stored(held.select("upload_id", "month").distinct(), "covered_months")
    months = [row["month"] for row in covered.select("month").distinct().collect()]  # calendar months
    if not months:
        return _sums_of(spark, state, last)

    values = [F.any_value(c).alias(c) for c in [*GROUP[1:], "sales", "profit"]]
    rows = held.groupBy("month", "digest").agg((F.count("*") * change).alias("change"), *values)
    if commits is None:
        rows = rows.withColumn("before", F.lit(0))
    else:
        before = spark.read.schema(HOLDINGS_SCHEMA).parquet(f"{state}/holdings").where(F.col("month").isin(months))
        before = before.join(F.broadcast(commits.select("batch").distinct()), "batch", "left_semi")  # one row a change
        before = before.groupBy("month", "digest").agg(F.sum("change").alias("before"))
        rows = rows.join(before, ["month", "digest"], "left").withColumn("before", F.coalesce("before", F.lit(0)))
    appears = (F.col("before") == 0) & (F.col("change") > 0)
    goes = (F.col("before") > 0) & (F.col("before") + F.col("change") == 0)
    signed = rows.where(appears | goes).select(
        *GROUP,
        F.when(appears, 1).otherwise(-1).cast("bigint").alias("clean_rows"),
        *[F.when(appears, F.col(m)).otherwise(-F.col(m)).alias(m) for m in ("sales", "profit")],
    )
    sums = _summed(_sums_of(spark, state, last).unionByName(_summed(signed))).where("clean_rows > 0")

    batch = f"batch-{uuid.uuid4().hex}"
    sums.write.parquet(f"{state}/sums/{batch}")
    holdings = held.groupBy("month", "digest").agg((F.count("*") * change).alias("change"))
    # Each month goes to few tasks, so that the number of files doesn't grow with the tasks.
    holdings.withColumn("batch", F.lit(batch)).hint("rebalance", "month").write.mode("append").partitionBy("batch", "month").parquet(f"{state}/holdings")
    uploads = covered.select("upload_id").distinct().withColumns(
        {"change": F.lit(change), "version": F.lit(version + 1), "batch": F.lit(batch)}
    )
    uploads.coalesce(1).write.mode("append").parquet(f"{state}/commits")  # one file: all or nothing
    return _sums_of(spark, state, batch)


def load_sums(state: str, typed: DataFrame) -> DataFrame:
    """Add the typed lines of whole uploads; uploads that are loaded already are skipped."""
    return _change(state, typed, 1)


def withdraw_sums(state: str, typed: DataFrame) -> DataFrame:
    """Take out the uploads whose typed lines are given; others' copies of a row stay.
    Uploads that aren't loaded are skipped."""
    return _change(state, typed, -1)


def maintained_report_sums(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load the accepted uploads year by year of arrival, then withdraw the latest of
    each account."""
    state = state_dir or run_folder(spark, "maintained_report_sums")
    uploads = T.uploads(spark, tables_dir)
    typed = stored(loadable_lines(T.upload_lines(spark, tables_dir), uploads), "typed_lines")
    accepted = validate_typed(uploads, typed).where("status = 'accepted'").select("upload_id")
    accepted = stored(uploads.join(accepted, "upload_id", "left_semi").withColumn("year", F.year("uploaded_at")), "accepted")
    for row in accepted.select("year").distinct().orderBy("year").collect():
        arrived = accepted.where(F.col("year").eqNullSafe(row["year"])).select("upload_id")
        load_sums(state, typed.join(arrived, "upload_id", "left_semi"))
    return withdraw_sums(state, typed.join(latest_of_accounts(accepted), "upload_id", "left_semi"))
