"""The stored tables of the service, one parquet folder or file each.

``uploads`` has one row per uploaded file with its header row;
``upload_lines`` the data lines of those files as positional text cells;
``accounts`` the registered account holders; ``signups`` the sign-up posts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("uploads", "upload_lines", "accounts", "signups")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; columns and filters prune at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without files
            raise
        return None


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uploads")


def upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_lines")


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts")


def signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signups")


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for a streaming file source.

    A table stored as a folder streams that folder; a table stored as one
    file streams its parent folder restricted to that file name.
    """
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    clean = path.rstrip("/")
    if len(listed) == 1 and listed[0]["path"].rstrip("/").endswith(clean.split("/")[-1]):
        parent, name = clean.rsplit("/", 1)
        return parent, name
    return clean, None


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A streaming reader of the parquet table at ``path``."""
    schema = spark.read.parquet(path).schema
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
