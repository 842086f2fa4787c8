"""The clean load as a stored table, and its incremental form."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import run_folder, stored
from ledgerlens.operators.clean import CLEAN_COLUMNS, REPEAT_KEY, drop_repeats, loadable_lines, typed_lines, with_calendar, with_date_order
from ledgerlens.operators.validation import validate_typed
from ledgerlens.sources import tables as T


class NoCleanRows(RuntimeError):
    """Raised when no accepted line has a valid order date."""


def load_clean(uploads: DataFrame, lines: DataFrame, out: str, product_name: str | None = None) -> DataFrame:
    """Load every accepted upload into one clean table (see :func:`load_typed`)."""
    return load_typed(uploads, stored(loadable_lines(lines, uploads, product_name), "typed_lines"), out)


def load_typed(uploads: DataFrame, typed: DataFrame, out: str) -> DataFrame:
    """Load the stored, typed and dated lines of all uploads into one clean table.

    Writes ``uploads`` (the ids of all uploads), ``rejected`` (the validation record
    of every refused one) and ``clean`` under ``out``, checks the stored table is not
    empty, and returns it read back, so later steps start from storage rather than
    from the lineage.
    """
    uploads.select("upload_id").write.parquet(f"{out}/uploads")
    validate_typed(uploads, typed).where(F.col("status") != "accepted").write.parquet(f"{out}/rejected")
    with_calendar(drop_repeats(typed)).select(*CLEAN_COLUMNS).write.parquet(f"{out}/clean")
    loaded = uploads.sparkSession.read.parquet(f"{out}/clean")
    if loaded.isEmpty():
        raise NoCleanRows("no accepted line has a valid order date")
    return loaded


def clean_sales_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean table of all uploads, stored under ``out_dir`` or a new run folder."""
    out = out_dir or run_folder(spark, "clean_sales_load")
    return load_clean(T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir), out)


def clean_load_with_options(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, product_name: str = "product name"
) -> DataFrame:
    """The clean table with slash dates read in each file's own order, and the
    product taken from the column of the given name where a file has one."""
    out = out_dir or run_folder(spark, "clean_load_with_options")
    uploads, lines = T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir)
    return load_clean(stored(with_date_order(uploads, lines), "date_order"), lines, out, product_name)


def withdraw(load_dir: str, uploads: DataFrame, lines: DataFrame, chosen: DataFrame, product_name: str | None = None) -> DataFrame:
    """Take uploads out of a stored clean table (see :func:`withdraw_typed`).

    ``product_name``, and ``day_first`` of the uploads, must be as they were for the load."""
    return withdraw_typed(load_dir, uploads, loadable_lines(lines, uploads, product_name), chosen)


def withdraw_typed(load_dir: str, uploads: DataFrame, typed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Take the uploads whose ``upload_id`` is in ``chosen`` out of a stored clean table.

    ``load_dir`` is where :func:`load_clean` stored it.  A row goes if no other
    upload still in the table holds it, so the rest is what the uploads that stay
    hold.  It is written as a new version, and ``withdrawn`` then records the uploads
    with the version's folder: a stop in between changes nothing, and uploads
    withdrawn before are skipped.  ``typed`` are the typed and dated lines of all
    ``uploads``, typed as for the load; uploads that came after the load stay out.
    """
    spark = uploads.sparkSession
    table, version = f"{load_dir}/clean", 0
    record, known = (T.read_if_stored(spark, f"{load_dir}/{name}") for name in ("withdrawn", "uploads"))
    # Tables stored by earlier versions have no list of their uploads.
    absent = uploads.join(uploads if known is None else known, "upload_id", "left_anti").select("upload_id")
    if record is not None:
        version, table = record.agg(F.max(F.struct("version", "table")).alias("last")).select("last.*").first()
        absent = absent.union(record.select("upload_id"))
    loaded = spark.read.parquet(table)
    chosen = chosen.join(uploads, "upload_id", "left_semi").join(absent, "upload_id", "left_anti")
    chosen = stored(chosen.select("upload_id").distinct(), "withdrawn")
    if chosen.isEmpty():
        return loaded
    rest = drop_repeats(typed.join(absent.union(chosen), "upload_id", "left_anti"))
    table = f"{load_dir}/versions/{uuid.uuid4().hex}"
    with_calendar(rest).select(*CLEAN_COLUMNS).write.parquet(table)
    chosen.select("upload_id", F.lit(version + 1).alias("version"), F.lit(table).alias("table")).write.mode("append").parquet(f"{load_dir}/withdrawn")
    return spark.read.schema(loaded.schema).parquet(table)


def latest_of_accounts(uploads: DataFrame) -> DataFrame:
    """The id of the upload that arrived last in each account."""
    latest = F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("upload_id")
    return uploads.groupBy("account_id").agg(latest).select("upload_id")


def withdraw_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all uploads, then withdraw the latest accepted one of each account.

    Every line is typed once, for the load and the withdrawal."""
    out = out_dir or run_folder(spark, "withdraw_uploads")
    uploads = T.uploads(spark, tables_dir)
    typed = stored(loadable_lines(T.upload_lines(spark, tables_dir), uploads), "typed_lines")
    load_typed(uploads, typed, out)
    accepted = uploads.join(spark.read.parquet(f"{out}/rejected"), "upload_id", "left_anti")
    return withdraw_typed(out, uploads, typed, latest_of_accounts(accepted))


def record_batches(batches: DataFrame, state: str) -> None:
    batches.write.mode("append").parquet(f"{state}/done")


def incremental_clean_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Add the uploads that arrived since the last run to the stored clean table.

    One pass reads the lines of all new uploads, whatever days they came on, drops
    rows that repeat each other or a stored row, and appends the rest under a
    name of its own.  Only then are the uploads recorded under that name, by day
    of arrival.  Rows whose name isn't recorded come from a run that was stopped
    and are never read, so stops neither lose nor double rows, and a late upload
    is loaded even if its day is on record.
    """
    state = state_dir or run_folder(spark, "incremental_clean_load")
    uploads, lines = T.uploads(spark, tables_dir), T.upload_lines(spark, tables_dir)

    def finished() -> tuple[DataFrame | None, DataFrame | None]:
        done, rows = T.read_if_stored(spark, f"{state}/done"), T.read_if_stored(spark, f"{state}/rows")
        if done is None or rows is None:
            return done, None
        return done, rows.join(F.broadcast(done.select("load").distinct()), "load", "left_semi")  # one row a run

    done, before = finished()
    new = uploads if done is None else uploads.join(done, "upload_id", "left_anti")
    if not new.isEmpty():
        load = F.lit(f"run-{uuid.uuid4().hex}").alias("load")
        rows = with_calendar(drop_repeats(typed_lines(lines, new))).select(*CLEAN_COLUMNS, F.struct(*REPEAT_KEY).alias("rk"))
        if before is not None:
            rows = rows.join(before.select("rk"), "rk", "left_anti")
        rows.select("*", load).write.mode("append").partitionBy("load").parquet(f"{state}/rows")
        # ``new`` is defined by what was recorded before this run, so it is stored first.
        record_batches(stored(new.select("upload_id", F.to_date("uploaded_at").alias("day"), load), "new_uploads"), state)
        before = finished()[1]
    if before is None:
        raise NoCleanRows("no accepted line has a valid order date")
    return before.select(*CLEAN_COLUMNS)
