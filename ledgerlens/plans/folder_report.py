"""From a folder of spreadsheets to the stored sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import run_folder, stored
from ledgerlens.operators.clean import loadable_lines
from ledgerlens.operators.scoped import reports_of_typed
from ledgerlens.plans.load import load_typed
from ledgerlens.plans.report import report_tables
from ledgerlens.sources.uploaded_files import uploads_from_folder

FILE_COLUMNS = ["upload_id", "status", "clean_rows", "total_sales", "total_profit", "best_year", "months", "top_product"]


def folder_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Report on all CSV and Excel files of ``folder``, and on each of them.

    Every file is decoded once and every line typed once.  Under ``out_dir`` (or a new
    run folder) this writes ``rejected``, the reason for each refused file; ``clean``,
    the table of all accepted ones; ``report/<table>``, every table of the sales report;
    and ``files``, which is returned: each file's own figures, or its status.  That is
    'unreadable' for a damaged file or a binary workbook, else as in the upload
    validation.  Without any clean row it fails before it writes a report.
    """
    out = out_dir or run_folder(spark, "folder_report")
    uploads, lines = uploads_from_folder(spark, folder)
    uploads = stored(uploads, "folder_files")
    typed = stored(loadable_lines(lines, uploads), "typed_lines")
    clean = load_typed(uploads, typed, out)
    for name, table in report_tables(clean).items():
        table.write.parquet(f"{out}/report/{name}")
    files = reports_of_typed(uploads, typed).join(uploads.select("upload_id", "file_name", "problem"), "upload_id")
    files = files.withColumn("status", F.when(F.col("problem").isNotNull(), "unreadable").otherwise(F.col("status")))
    files.select(*FILE_COLUMNS, "file_name", "problem").write.parquet(f"{out}/files")
    return spark.read.parquet(f"{out}/files").select(*FILE_COLUMNS)
