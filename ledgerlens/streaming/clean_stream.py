"""Clean upload lines continuously as they land.

Lines are read as a stream and typed exactly like the batch load (the static
upload layouts are joined to each micro-batch).  Repeats are removed by a
stateful ``dropDuplicates`` on the repeat key: the keys seen so far live in
the state store, so a repeat arriving in any later micro-batch is dropped,
and nothing is dropped for lateness.  The file sink and the checkpoint make
the output exactly-once across restarts.

Monthly totals are a streaming aggregation over the de-duplicated rows, kept
in the state store and emitted in full after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import run_folder
from ledgerlens.operators.clean import CLEAN_COLUMNS, REPEAT_KEY, dated, typed_lines, with_calendar
from ledgerlens.operators.metrics import total
from ledgerlens.sources import tables as T

# Running totals keep one type across versions, wide enough for any sum of
# the clean table's money values.
TOTAL_TYPE = "decimal(38,6)"


def clean_rows_stream(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Streaming clean rows: typed, dated, repeats removed with state."""
    rows = dated(typed_lines(lines, uploads)).dropDuplicates(REPEAT_KEY)
    return with_calendar(rows).select(*CLEAN_COLUMNS)


def run_clean_stream(
    spark: SparkSession,
    lines_source: str,
    uploads: DataFrame,
    state: str,
    keep_totals: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Process every line file available under ``lines_source`` and stop.

    Clean rows go to ``<state>/rows`` (parquet file sink, checkpoint in
    ``<state>/checkpoint``).  With ``keep_totals`` the monthly totals go to
    ``<state>/totals`` instead (checkpoint ``<state>/totals_checkpoint``),
    one complete version per micro-batch.  Calling again with the same
    ``state`` resumes after the last committed micro-batch.
    """
    rows = clean_rows_stream(T.read_stream(spark, lines_source, files_per_batch), uploads)
    if keep_totals:
        totals = rows.groupBy("month").agg(total("sales").cast(TOTAL_TYPE).alias("sales"))
        query = (
            totals.writeStream.outputMode("complete")
            .foreachBatch(lambda df, bid: _write_version(df, bid, f"{state}/totals"))
            .option("checkpointLocation", f"{state}/totals_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    else:
        query = (
            rows.writeStream.format("parquet")
            .option("path", f"{state}/rows")
            .option("checkpointLocation", f"{state}/checkpoint")
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def _write_version(df: DataFrame, batch_id: int, path: str) -> None:
    """Store one complete version of a small result as partition
    ``batch_id``; a re-run of the same micro-batch replaces it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def stored_clean(spark: SparkSession, state: str) -> DataFrame:
    rows = T.read_if_stored(spark, f"{state}/rows")
    if rows is None:
        return spark.createDataFrame(
            [],
            "order_date timestamp_ntz, region string, category string, product string, sales decimal(24,6), "
            "profit decimal(24,6), discount decimal(24,6), order_id string, customer_name string, year int, month string",
        )
    return rows.select(*CLEAN_COLUMNS)


def latest_totals(spark: SparkSession, state: str) -> DataFrame:
    totals = T.read_if_stored(spark, f"{state}/totals")
    if totals is None:
        return spark.createDataFrame([], "month string, sales double")
    last = totals.agg(F.max("batch_id")).first()[0]
    return totals.where(F.col("batch_id") == last).select("month", F.col("sales").cast("double").alias("sales"))


def streaming_clean_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or run_folder(spark, "streaming_clean_load")
    run_clean_stream(spark, T.table_path(tables_dir, "upload_lines"), T.uploads(spark, tables_dir), state)
    return stored_clean(spark, state)


def streaming_monthly_sales(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or run_folder(spark, "streaming_monthly_sales")
    run_clean_stream(
        spark, T.table_path(tables_dir, "upload_lines"), T.uploads(spark, tables_dir), state, keep_totals=True
    )
    return latest_totals(spark, state)
