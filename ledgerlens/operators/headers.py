"""Header layout of each upload.

Every step here reads only the ``uploads`` table, one row per file, and works
on the header array of that row with array functions: no shuffle, no explode
until a query asks for one row per header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.headers import ALIASES, PRODUCT_MARK, REQUIRED, column_name, normalize_header

ALLOWED_EXTENSIONS = ["csv", "xls", "xlsx"]


def _normalized() -> Column:
    return F.transform(F.col("header"), normalize_header)


def _first_position(norm: Column, test) -> Column:
    """1-based position of the first normalised header passing ``test``."""
    return F.array_min(F.transform(norm, lambda x, i: F.when(test(x), i + 1)))


def _resolved_position(norm: Column, required: str) -> Column:
    own = F.array_position(norm, required)
    alias = _first_position(norm, lambda x: x.isin(ALIASES[required]))
    return F.coalesce(F.when(own > 0, own.cast("int")), alias)


def with_layout(uploads: DataFrame, product_name: str | None = None) -> DataFrame:
    """Add the resolved layout of each upload's header.

    Columns added: ``normalized`` (array), ``pos_<column>`` for the eight
    required columns and ``pos_product`` (1-based, null when absent),
    ``extras`` (the other headers as sorted ``(name, pos)`` structs),
    ``missing`` (unresolved required columns in canonical order),
    ``collision`` (two headers normalise alike), ``bad_extension`` and
    ``header_status`` (the first failing check of the header, else 'ok').
    With ``product_name``, a header that normalises to it is the product column,
    wherever it stands; without such a header the leftmost product header is.
    Built in two projections: normalise once, then derive everything else.
    """
    df = uploads.select("*", _normalized().alias("normalized"))
    norm = F.col("normalized")
    pos = {r: _resolved_position(norm, r) for r in REQUIRED}
    product = _first_position(norm, lambda x: x.contains(PRODUCT_MARK))
    if product_name:
        product = F.coalesce(_first_position(norm, lambda x: x == product_name), product)
    df = df.select(
        "*",
        *[pos[r].alias(f"pos_{column_name(r)}") for r in REQUIRED],
        product.alias("pos_product"),
    )
    used = F.filter(
        F.array(*[F.col(f"pos_{column_name(r)}") for r in REQUIRED], F.col("pos_product")),
        lambda p: p.isNotNull(),
    )
    extras = F.filter(
        F.transform(norm, lambda x, i: F.struct(x.alias("name"), (i + 1).alias("pos"))),
        lambda e: ~F.array_contains(used, e["pos"]),
    )
    missing = F.filter(
        F.array(*[F.when(F.col(f"pos_{column_name(r)}").isNull(), F.lit(r)) for r in REQUIRED]),
        lambda m: m.isNotNull(),
    )
    ext = F.lower(F.substring_index(F.col("file_name"), ".", -1))
    bad_ext = (F.instr(F.col("file_name"), ".") == 0) | ~ext.isin(ALLOWED_EXTENSIONS)
    collision = F.size(F.array_distinct(norm)) < F.size(norm)
    status = (
        F.when(bad_ext, "bad_extension")
        .when(collision, "header_collision")
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return df.select(
        "*",
        F.array_sort(extras).alias("extras"),
        missing.alias("missing"),
        collision.alias("collision"),
        bad_ext.alias("bad_extension"),
        status.alias("header_status"),
    )


def normalize_headers(uploads: DataFrame) -> DataFrame:
    """One row per upload and header position: the raw and normalised text."""
    return uploads.select(
        "upload_id", F.posexplode("header").alias("p", "raw")
    ).select(
        "upload_id",
        (F.col("p") + 1).cast("int").alias("position"),
        "raw",
        normalize_header(F.col("raw")).alias("normalized"),
    )


def resolve_headers(uploads: DataFrame) -> DataFrame:
    """One row per required column that resolves, for uploads whose
    normalised headers are all distinct: its 1-based position and raw text."""
    lay = with_layout(uploads).where(~F.col("collision"))
    entries = F.array(
        *[
            F.struct(F.lit(column_name(r)).alias("column"), F.col(f"pos_{column_name(r)}").alias("position"))
            for r in REQUIRED
        ]
    )
    return (
        lay.select("upload_id", "header", F.explode(entries).alias("e"))
        .where(F.col("e.position").isNotNull())
        .select(
            "upload_id",
            F.col("e.column").alias("column"),
            F.col("e.position").cast("int").alias("position"),
            F.get(F.col("header"), F.col("e.position") - 1).alias("raw"),
        )
    )


def missing_columns(uploads: DataFrame) -> DataFrame:
    """Uploads lacking at least one required column, with the missing
    columns in canonical order and the whole normalised header."""
    return (
        with_layout(uploads)
        .where(F.size("missing") > 0)
        .select("upload_id", "missing", F.col("normalized").alias("normalized_headers"))
    )


def ordered_header_check(uploads: DataFrame) -> DataFrame:
    """Strict check that the required columns appear in canonical order.

    Walks the required columns in order with one ``aggregate`` over them; each
    must be found to the right of the previous match.  ``first_failure``
    names the first one not found.
    """
    norm = _normalized()
    steps = F.array(
        *[
            F.struct(F.lit(r).alias("name"), F.array(*[F.lit(a) for a in ALIASES[r]]).alias("aliases"))
            for r in REQUIRED
        ]
    )
    start = F.struct(F.lit(0).alias("prev"), F.lit(None).cast("string").alias("failure"))

    def step(acc: Column, req: Column) -> Column:
        pos = F.array_min(
            F.transform(norm, lambda x, i: F.when((i + 1 > acc["prev"]) & F.array_contains(req["aliases"], x), i + 1))
        )
        failed = acc["failure"].isNotNull() | pos.isNull()
        return F.struct(
            F.when(failed, F.lit(0)).otherwise(pos).alias("prev"),
            F.coalesce(acc["failure"], F.when(pos.isNull(), req["name"])).alias("failure"),
        )

    walked = F.aggregate(steps, start, step)
    return uploads.select(
        "upload_id",
        walked["failure"].isNull().alias("in_order"),
        walked["failure"].alias("first_failure"),
    )


def product_column_pick(uploads: DataFrame) -> DataFrame:
    """The product column of each upload: the leftmost header whose
    normalised form contains 'product', or nulls when there is none."""
    pos = _first_position(_normalized(), lambda x: x.contains(PRODUCT_MARK))
    return uploads.select(
        "upload_id",
        pos.cast("int").alias("position"),
        F.get(F.col("header"), pos - 1).alias("raw"),
    )


def header_collisions(uploads: DataFrame) -> DataFrame:
    """One row per upload and normalised text shared by two or more of its
    headers, with their positions and raw headers in ascending order."""
    norm = _normalized()
    indexed = F.transform(norm, lambda x, i: F.struct(x.alias("n"), (i + 1).alias("p")))
    groups = F.transform(
        F.array_distinct(norm),
        lambda v: F.struct(
            v.alias("normalized"),
            F.transform(F.filter(indexed, lambda e: e["n"] == v), lambda e: e["p"]).alias("positions"),
        ),
    )
    return (
        uploads.select("upload_id", "header", F.explode(groups).alias("g"))
        .where(F.size("g.positions") > 1)
        .select(
            "upload_id",
            F.col("g.normalized").alias("normalized"),
            F.col("g.positions").cast("array<int>").alias("positions"),
            F.transform(F.col("g.positions"), lambda p: F.get(F.col("header"), p - 1)).alias("raw"),
        )
    )


# SQL twins of the header jobs, over a table named uploads.
_NORMALIZE_SQL = "trim(regexp_replace(replace(lower({x}), '%', ' percent '), '[^a-z0-9]+', ' ', 'g'))"

NORMALIZE_HEADERS_SQL = f"""
SELECT upload_id, CAST(position AS INTEGER) AS position, raw, {_NORMALIZE_SQL.format(x='raw')} AS normalized
FROM (SELECT upload_id, unnest(header) AS raw, unnest(generate_series(1, len(header))) AS position FROM uploads)
"""

PRODUCT_COLUMN_PICK_SQL = f"""
WITH h AS ({NORMALIZE_HEADERS_SQL}),
pick AS (SELECT upload_id, min(position) AS position FROM h WHERE contains(normalized, 'product') GROUP BY upload_id)
SELECT u.upload_id, CAST(p.position AS INTEGER) AS position, u.header[p.position] AS raw
FROM uploads u LEFT JOIN pick p USING (upload_id)
"""

HEADER_COLLISIONS_SQL = f"""
WITH h AS ({NORMALIZE_HEADERS_SQL})
SELECT upload_id, normalized,
       list(position ORDER BY position) AS positions,
       list(raw ORDER BY position) AS raw
FROM h GROUP BY upload_id, normalized HAVING count(*) > 1
"""
