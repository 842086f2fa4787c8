"""Read a folder of uploads in mixed formats, choosing the decoder by the
file's extension (any case): ``csv`` and ``xlsx`` are read, ``xls`` needs a
binary-workbook decoder that is not bundled, anything else is refused.
"""

from __future__ import annotations

import re
import sys
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import stored
from ledgerlens.sources.csv_files import binary_files, csv_rows, decoded_rows, upload_id_of
from ledgerlens.sources.excel_files import numbered_lines

READABLE = ("csv", "xlsx")

# Ship the decoders by value, as the modules that they come from do.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _format() -> Column:
    return F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))


def _file_id() -> Column:
    """The number that names a file, else a hash of its path."""
    return F.coalesce(upload_id_of(F.col("path")), F.xxhash64("path"))


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``uploaded_at`` of every file.

    Spark's readers pass over empty files, so the names come from the list that the
    reader makes of the folder; only names go that way.
    """
    files = binary_files(spark, folder)
    names = [(re.sub("^file:/+", "file:/", unquote(path)),) for path in files.inputFiles()]
    times = files.select(F.regexp_replace("path", "^file:/+", "file:/").alias("path"), F.col("modificationTime").alias("uploaded_at"))
    return spark.createDataFrame(names, "path string").join(times, "path", "left")


def _decoded(spark: SparkSession, folder: str, detect_encoding: bool) -> DataFrame:
    """The rows of every readable file, each decoded once and then stored.

    The readers choose files by name: a condition on ``path`` would be checked only after
    the contents of all files are read."""
    texts = csv_rows(binary_files(spark, folder, "*.[cC][sS][vV]"), detect_encoding)
    books = binary_files(spark, folder, "*.[xX][lL][sS][xX]")
    rows = texts.unionByName(decoded_rows(books, lambda _, data: numbered_lines(data)))
    return stored(rows.withColumn("path", F.regexp_replace("path", "^file:/+", "file:/")), "decoded_files")


def read_upload_folder(spark: SparkSession, folder: str, detect_encoding: bool = True) -> DataFrame:
    """``(upload_id, format, status, line_no, cells)``: a row with status 'read'
    for each line, and one row for each file not read, with its status
    ('damaged', 'unsupported_format' or 'refused_extension') and null line fields."""
    rows = _decoded(spark, folder, detect_encoding).where("line_no > 0 or problem is not null")
    status = F.when(F.col("problem").isNull(), "read").otherwise("damaged")
    read = rows.select(_file_id().alias("upload_id"), _format().alias("format"), status.alias("status"), "line_no", "cells")
    refused = _listed(spark, folder).where(~_format().isin(*READABLE)).select(
        _file_id().alias("upload_id"),
        _format().alias("format"),
        F.when(_format() == "xls", "unsupported_format").otherwise("refused_extension").alias("status"),
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("array<string>").alias("cells"),
    )
    return read.unionByName(refused)


def uploads_from_folder(spark: SparkSession, folder: str, detect_encoding: bool = True) -> tuple[DataFrame, DataFrame]:
    """The tables ``uploads`` and ``upload_lines`` of a folder of files.

    ``clean_sales(lines, uploads)`` and every report on it then work on the files.
    Every file has a row in ``uploads``.  Its id is the number that names it, else a
    hash of its path; its upload time is that of its last change (null for an empty
    file), and the account is unknown.  A file without a header row has an empty header.  ``problem`` tells why a
    file with an allowed extension couldn't be read; its header is empty too, so that no
    job uses its lines.
    """
    rows = _decoded(spark, folder, detect_encoding)
    heads = rows.where("line_no = 0 or problem is not null").groupBy("path").agg(F.max("problem").alias("problem"), F.max("cells").alias("header"))
    files = _listed(spark, folder).join(heads, "path", "left")
    unsupported = F.when(_format() == "xls", F.lit("binary workbooks are not read"))
    uploads = files.select(
        _file_id().alias("upload_id"),
        F.lit(None).cast("bigint").alias("account_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        "uploaded_at",
        F.when(F.col("problem").isNull() & F.col("header").isNotNull(), F.transform("header", lambda h: F.coalesce(h, F.lit(""))))
        .otherwise(F.array().cast("array<string>"))
        .alias("header"),
        F.coalesce("problem", unsupported).alias("problem"),
    )
    return uploads, rows.where("line_no > 0").select(_file_id().alias("upload_id"), "line_no", "cells")
