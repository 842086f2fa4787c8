"""Data-quality profiles of the uploaded lines.

Copies of a line (rows equal in upload_id and line_no) count once.  Counting
distinct lines is an aggregation that collapses copies on the map side, so a
line delivered very many times costs no more than its number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import stored
from ledgerlens.functions.values import is_missing
from ledgerlens.operators.clean import REPEAT_KEY, dated, distinct_lines, repeat_digest, typed_lines
from ledgerlens.operators.headers import with_layout
from ledgerlens.operators.joins import join_small


def null_token_counts(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload with lines and per header position: distinct lines and
    how many of them hold a missing value there (null, token, or a cell the
    short line does not have).  Each line becomes one flag per header
    position; the counts are summed map-side before the shuffle."""
    widths = uploads.select("upload_id", F.size("header").alias("width"))
    d = join_small(distinct_lines(lines), widths, "upload_id")
    flags = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda i: F.struct((i + 1).alias("position"), is_missing(F.get(F.col("cells"), i)).cast("long").alias("m")),
    )
    exploded = d.where(F.col("width") > 0).select("upload_id", F.explode(flags).alias("f"))
    return exploded.groupBy("upload_id", F.col("f.position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("f.m").alias("missing")
    )


def _per_upload_lines(typed: DataFrame) -> DataFrame:
    return typed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("order_date").isNull().cast("long")).alias("undated"),
    )


def undated_lines(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload whose header passes the file checks (files without lines
    included): distinct lines, undated lines and dated lines."""
    ok = with_layout(uploads).where(F.col("header_status") == "ok").select("upload_id")
    counts = _per_upload_lines(typed_lines(distinct_lines(lines), uploads))
    j = ok.join(counts, "upload_id", "left")
    lines_c = F.coalesce("lines", F.lit(0)).cast("long")
    und = F.coalesce("undated", F.lit(0)).cast("long")
    return j.select("upload_id", lines_c.alias("lines"), und.alias("undated"), (lines_c - und).alias("dated"))


def duplicate_lines(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Every dated line of an accepted upload that repeats an earlier one
    (by upload_id, then line_no), with the line it repeats.

    Lines are compared by a digest of the repeat key, so that their texts are never
    shuffled.  The first line of each group is found with a min aggregate (map-side
    combined).  Groups of several lines are stored, and lines are matched back to
    them: a join of two plain tables, which adaptive execution splits when one group
    holds a large share of the rows.  Copies of a line are removed at the end, among
    the repeats alone.
    """
    typed = dated(typed_lines(lines, uploads))
    marked = stored(typed.select("upload_id", "line_no", repeat_digest().alias("digest")), "line_digests")
    place = F.struct("upload_id", "line_no")
    groups = marked.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last")
    j = marked.join(stored(groups.drop("last"), "repeated_lines"), "digest")
    repeats = j.where((F.col("upload_id") != F.col("kept.upload_id")) | (F.col("line_no") != F.col("kept.line_no")))
    return distinct_lines(repeats).select(
        "upload_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("kept.upload_id").alias("kept_upload_id"),
        F.col("kept.line_no").cast("int").alias("kept_line_no"),
    )


def line_quality_summary(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload with at least one row: rows, distinct lines, redelivered
    copies; for accepted uploads also undated lines, unreadable sales,
    repeats within the upload and lines kept.

    Everything branches from one de-duplicated line set and one typed
    projection of it; an upload whose header passes is accepted exactly when
    it has a dated line, so no separate validation pass is needed.
    """
    raw = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"))
    distinct = distinct_lines(lines)
    counts = distinct.groupBy("upload_id").agg(F.count(F.lit(1)).alias("lines"))
    typed = typed_lines(distinct, uploads)
    bad_sales = F.col("order_date").isNotNull() & F.col("sales_text").isNotNull() & F.col("sales").isNull()
    per = typed.groupBy("upload_id").agg(
        F.sum(F.col("order_date").isNull().cast("long")).alias("undated"),
        F.sum(F.col("order_date").isNotNull().cast("long")).alias("dated"),
        F.sum(bad_sales.cast("long")).alias("bad_sales"),
    )
    uniq = dated(typed).select("upload_id", *REPEAT_KEY).distinct().groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("unique_dated")
    )
    j = raw.join(counts, "upload_id").join(per, "upload_id", "left").join(uniq, "upload_id", "left")
    acc = F.coalesce(F.col("dated"), F.lit(0)) > 0
    repeats = F.col("dated") - F.coalesce("unique_dated", F.lit(0))
    return j.select(
        "upload_id",
        F.col("rows").cast("long").alias("rows"),
        F.col("lines").cast("long").alias("lines"),
        (F.col("rows") - F.col("lines")).cast("long").alias("redelivered"),
        F.when(acc, F.col("undated")).cast("long").alias("undated"),
        F.when(acc, F.col("bad_sales")).cast("long").alias("bad_sales"),
        F.when(acc, repeats).cast("long").alias("repeats"),
        F.when(acc, F.col("lines") - F.col("undated") - repeats).cast("long").alias("kept"),
    )
