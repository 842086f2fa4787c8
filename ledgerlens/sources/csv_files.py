"""Read many uploaded CSV files at once, each with its own header row.

A file is decoded by the task that reads it, so headers can have any width and
no list of files passes through the Spark driver.  The first record of a file is
its header; the others are its lines, numbered from 1 in file order, blank ones
included.  Fields are fitted to the header's width: missing fields are null,
extra fields are dropped, empty fields are null.

Encodings are decided per file: a file that is not valid UTF-8 is read as
ISO-8859-1, and a leading byte-order mark is dropped.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.large_csv import read_large_csv

# Files up to this size are decoded by one task each; larger ones are cut into splits.
WHOLE_BYTES = 256 * 1024 * 1024
LATIN1 = "ISO-8859-1"
ROWS_AT_ONCE = 10_000
ROWS_SCHEMA = "path string, line_no int, cells array<string>, problem string"
# What the decoders raise for a file that is damaged or not of its kind.
DAMAGED = (csv.Error, zipfile.BadZipFile, zlib.error, SyntaxError, LookupError, ValueError, EOFError)

# Code in this module runs inside Python workers; ship it by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ID_FROM_NAME = r"([0-9]+)\.[A-Za-z]+$"


def upload_id_of(path: Column) -> Column:
    """The upload id written as the file's base name (``<id>.csv``)."""
    return F.regexp_extract(path, _ID_FROM_NAME, 1).try_cast("bigint")


def decode_csv(data: bytes, detect_encoding: bool = False) -> Iterator[tuple[int, list[str | None]]]:
    """(line number, fields) of each record; the header is line 0."""
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = data.decode(LATIN1) if detect_encoding else data.decode("utf-8-sig", errors="replace")
    csv.field_size_limit(sys.maxsize)
    return enumerate(csv.reader(io.StringIO(text, newline="")))


def fitted(records: Iterable[tuple[int, list[str | None]]]) -> Iterator[tuple[int, list[str | None]]]:
    """The header as it is, and each line cut or filled up to its width."""
    width = None
    for line_no, cells in records:
        if line_no == 0:
            width = len(cells)
            yield line_no, cells
        elif width is not None:
            yield line_no, [c or None for c in cells[:width]] + [None] * (width - len(cells))


def decoded_rows(files: DataFrame, decode: Callable[[str, bytes], Iterable[tuple[int, list[str | None]]]]) -> DataFrame:
    """(path, line_no, cells, problem) of files with ``path`` and ``content``.

    A file that can't be read to its end has a row with its ``problem`` and no number.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"], strict=True):
                try:
                    rows = fitted(decode(path, bytes(content)))
                    while part := list(islice(rows, ROWS_AT_ONCE)):
                        yield pd.DataFrame({"path": path, "line_no": [n for n, _ in part], "cells": [c for _, c in part], "problem": None})
                except DAMAGED as error:
                    yield pd.DataFrame({"path": [path], "line_no": [None], "cells": [None], "problem": [f"{type(error).__name__}: {error}"]})

    return files.select("path", "content").mapInPandas(read, ROWS_SCHEMA)


def binary_files(spark: SparkSession, paths: list[str] | str, names: str = "*") -> DataFrame:
    """The files of ``paths`` whose name matches the glob ``names``, with their contents."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", names)
    return reader.load([paths] if isinstance(paths, str) else list(paths))


def csv_rows(files: DataFrame, detect_encoding: bool = False, whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """The rows that :func:`decoded_rows` gives for CSV files, whatever their size."""
    rows = decoded_rows(files.where(F.col("length") <= whole_bytes), lambda _, data: decode_csv(data, detect_encoding))
    large = [row["path"] for row in files.where(F.col("length") > whole_bytes).select("path").collect()]
    if not large:
        return rows
    records = read_large_csv(files.sparkSession, large, detect_encoding)
    widths = records.where("record = 0").select("path", F.size("cells").alias("width"))  # one row a large file
    places = F.when(F.col("width") > 0, F.sequence(F.lit(0), F.col("width") - 1)).otherwise(F.array().cast("array<int>"))
    fit = F.transform(places, lambda i: F.nullif(F.get("cells", i), F.lit("")))
    split = records.join(F.broadcast(widths), "path").select(
        "path",
        F.col("record").cast("int").alias("line_no"),
        F.when(F.col("record") == 0, F.col("cells")).otherwise(fit).alias("cells"),
        F.lit(None).cast("string").alias("problem"),
    )
    return rows.unionByName(split)


def upload_lines_of(rows: DataFrame) -> DataFrame:
    """The lines; a damaged file is an error."""
    sound = F.when(F.col("problem").isNull(), F.col("line_no")).otherwise(F.raise_error(F.concat("path", F.lit(": "), "problem")).cast("int"))
    lines = rows.select("path", sound.alias("line_no"), "cells").where("line_no > 0")
    return lines.select(upload_id_of(F.col("path")).alias("upload_id"), "line_no", "cells")


def read_csv_uploads(spark: SparkSession, paths: list[str] | str, detect_encoding: bool = False) -> DataFrame:
    """Read CSV uploads into ``(upload_id, line_no, cells)``.

    ``paths`` is a folder, a glob or a list of files named ``<id>.csv``.  With
    ``detect_encoding`` files that aren't valid UTF-8 are read as ISO-8859-1.
    """
    return upload_lines_of(csv_rows(binary_files(spark, paths), detect_encoding))
