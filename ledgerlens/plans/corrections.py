"""The clean table of accounts that send corrected files.

An order that a newer upload of the same account holds again replaces its earlier
version as a whole, so lines taken out of the order disappear and changed amounts
don't count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.clean import CLEAN_COLUMNS, REPEAT_KEY, dated, typed_lines, with_calendar
from ledgerlens.operators.joins import join_small


def replaced_orders(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Orders that several uploads of an account hold: the newest of these uploads
    and the older ones.  Lines without an order number belong to no order."""
    held = rows.where(F.col("order_id").isNotNull()).select("account_id", "order_id", "upload_id").distinct()
    arrivals = join_small(held, uploads.select("upload_id", "uploaded_at"), "upload_id")
    orders = arrivals.groupBy("account_id", "order_id").agg(
        F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("newest_upload"), F.collect_list("upload_id").alias("held_by")
    )
    older = F.array_sort(F.array_remove("held_by", F.col("newest_upload")))
    return orders.where(F.size("held_by") > 1).select("account_id", "order_id", "newest_upload", older.alias("older_uploads"))


def load_corrected_orders(uploads: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Write under ``folder`` the typed ``lines``, the record ``replaced_orders`` and
    the table ``clean``; return that table, which has the account of each row.

    Repeats are removed within each account.  The rows and the record are joined as
    stored tables, which adaptive execution can split at a very long order.
    """
    spark = uploads.sparkSession
    dated(typed_lines(lines, uploads)).select("account_id", "upload_id", *REPEAT_KEY).write.parquet(f"{folder}/lines")
    rows = spark.read.parquet(f"{folder}/lines")
    replaced_orders(rows, uploads).write.parquet(f"{folder}/replaced_orders")
    newest = spark.read.parquet(f"{folder}/replaced_orders").select("account_id", "order_id", "newest_upload")
    current = rows.join(newest, ["account_id", "order_id"], "left").where("newest_upload is null or upload_id = newest_upload")
    clean = with_calendar(current.dropDuplicates(["account_id", *REPEAT_KEY])).select("account_id", *CLEAN_COLUMNS)
    clean.write.parquet(f"{folder}/clean")
    return spark.read.parquet(f"{folder}/clean")
