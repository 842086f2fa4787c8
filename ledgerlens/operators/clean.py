"""From raw upload lines to the typed, de-duplicated sales table.

The load runs in three narrow steps and one shuffle:

1. ``with_layout`` resolves each upload's header (per upload row, no shuffle);
2. ``typed_lines`` joins every line to its upload's layout, picks the cells of
   the canonical columns, nulls missing-value tokens and parses measures and
   dates (the layout side is broadcast when its size allows);
3. ``clean_sales`` drops undated lines and removes repeats with one
   aggregation whose map side already collapses copies, so a line repeated
   millions of times never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.headers import REQUIRED, column_name
from ledgerlens.functions.values import null_if_token, parse_trimmed_money, parse_trimmed_order_date, strip_space
from ledgerlens.operators.headers import with_layout
from ledgerlens.operators.joins import join_small, spread

TEXT_COLUMNS = ["region", "category", "product", "order_id", "customer_name"]
MEASURES = ["sales", "profit", "discount"]

# Columns that decide whether two dated lines repeat each other.
REPEAT_KEY = [
    "order_date",
    "region",
    "category",
    "product",
    "sales",
    "profit",
    "discount",
    "order_id",
    "customer_name",
    "extras",
]

# Columns of the clean sales table, in order.
CLEAN_COLUMNS = [
    "order_date",
    "region",
    "category",
    "product",
    "sales",
    "profit",
    "discount",
    "order_id",
    "customer_name",
    "year",
    "month",
]

# Optional column of the uploads: true where slash dates read 'd/M/yyyy'.
DAY_FIRST = "day_first"

_POSITIONS = [f"pos_{column_name(r)}" for r in REQUIRED] + ["pos_product"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no); rows sharing both are copies."""
    return lines.dropDuplicates(["upload_id", "line_no"])


def loadable_layouts(uploads: DataFrame, product_name: str | None = None) -> DataFrame:
    """Layouts of uploads whose extension and header pass the file-level
    checks; only these are read line by line."""
    return (
        with_layout(uploads, product_name)
        .where(F.col("header_status") == "ok")
        .select("upload_id", "account_id", *_POSITIONS, "extras", *[c for c in [DAY_FIRST] if c in uploads.columns])
    )


def _cell(pos: Column) -> Column:
    return null_if_token(F.get(F.col("cells"), pos - 1))


def typed_lines(lines: DataFrame, uploads: DataFrame, product_name: str | None = None) -> DataFrame:
    """Resolve and type the cells of every line of a loadable upload.

    Keeps ``upload_id``, ``account_id`` and ``line_no``; adds the raw texts
    (``*_text``) next to the parsed values, the canonical text columns, and
    ``extras``: the non-null cells of the other headers as sorted
    ``(name, value)`` structs, matched across uploads by normalised header.
    ``product_name`` names the product column (see ``with_layout``); uploads may
    have a column ``day_first`` (see :func:`with_date_order`).

    Built in three projections (cells, trimmed text, parsed values) so that
    each cell is picked and token-checked once, however many parsing steps
    read it.
    """
    joined = join_small(spread(lines), loadable_layouts(uploads, product_name), "upload_id")
    order = [c for c in [DAY_FIRST] if c in uploads.columns]
    extras = F.filter(
        F.transform(F.col("extras"), lambda e: F.struct(e["name"].alias("name"), _cell(e["pos"]).alias("value"))),
        lambda e: e["value"].isNotNull(),
    )
    cells = joined.select(
        "upload_id",
        "account_id",
        "line_no",
        _cell(F.col("pos_order_date")).alias("order_date_text"),
        *[_cell(F.col(f"pos_{c}")).alias(c) for c in TEXT_COLUMNS],
        *[_cell(F.col(f"pos_{m}")).alias(f"{m}_text") for m in MEASURES],
        extras.alias("extras"),
        *order,
    )
    trimmed = cells.select(
        "*",
        strip_space(F.col("order_date_text")).alias("_date"),
        *[strip_space(F.col(f"{m}_text")).alias(f"_{m}") for m in MEASURES],
    )
    return trimmed.select(
        "upload_id",
        "account_id",
        "line_no",
        "order_date_text",
        parse_trimmed_order_date(F.col("_date"), F.col(DAY_FIRST) if order else None).alias("order_date"),
        *TEXT_COLUMNS,
        *[x for m in MEASURES for x in (F.col(f"{m}_text"), parse_trimmed_money(F.col(f"_{m}")).alias(m))],
        "extras",
    )


def with_date_order(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``day_first`` to the uploads: true where more of the distinct lines
    have an order date that is valid only as 'd/M/yyyy' than only as 'M/d/yyyy'."""
    texts = typed_lines(distinct_lines(lines), uploads.drop(DAY_FIRST)).select("upload_id", strip_space(F.col("order_date_text")).alias("date"))
    as_month_first = parse_trimmed_order_date(F.col("date")).isNotNull()
    as_day_first = parse_trimmed_order_date(F.col("date"), F.lit(True)).isNotNull()
    votes = F.count_if(as_day_first & ~as_month_first) > F.count_if(as_month_first & ~as_day_first)
    orders = texts.groupBy("upload_id").agg(votes.alias(DAY_FIRST))
    known = uploads.drop(DAY_FIRST).join(orders, "upload_id", "left")
    return known.withColumn(DAY_FIRST, F.coalesce(DAY_FIRST, F.lit(False)))


def dated(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("order_date").isNotNull())


def loadable_lines(lines: DataFrame, uploads: DataFrame, product_name: str | None = None) -> DataFrame:
    """The dated lines with the columns that a load needs, without the texts behind
    the parsed values."""
    return dated(typed_lines(lines, uploads, product_name)).select("upload_id", "account_id", *REPEAT_KEY)


def repeat_digest() -> Column:
    """SHA-256 of the repeat key: lines repeat each other exactly when it is equal.

    Names and nulls of the key are part of the JSON text, so equal texts are equal keys.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*REPEAT_KEY), {"ignoreNullFields": "false"}), 256))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``year`` (calendar year) and ``month`` ('yyyy-MM') of order_date."""
    return df.withColumn("year", F.year("order_date").cast("int")).withColumn(
        "month", F.date_format("order_date", "yyyy-MM")
    )


def drop_repeats(typed: DataFrame, scope: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Dated lines with repeats removed.  ``scope`` names columns that
    separate de-duplication domains (an upload, an account)."""
    return dated(typed).dropDuplicates([*scope, *REPEAT_KEY])


def clean_sales(lines: DataFrame, uploads: DataFrame, scope: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The clean sales table: typed, dated, de-duplicated rows with canonical
    columns plus ``year`` and ``month``.  With ``scope`` (for example
    ``['upload_id']``) repeats are removed within each scope value only and
    the scope columns are kept."""
    rows = drop_repeats(typed_lines(lines, uploads), scope)
    return with_calendar(rows).select(*scope, *CLEAN_COLUMNS)


# SQL twin of the clean load, over tables named uploads and upload_lines.
_TOKENS_SQL = "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _pos_sql(required: str) -> str:
    from ledgerlens.functions.headers import ALIASES

    aliases = ", ".join(f"'{a}'" for a in ALIASES[required])
    return (
        f"coalesce(list_position(norm, '{required}'), "
        f"list_min(list_filter(generate_series(1, len(norm)), lambda i: list_contains([{aliases}], norm[i]))))"
    )


def _cell_sql(pos: str) -> str:
    return f"CASE WHEN {pos} IS NULL OR {pos} > len(cells) OR cells[{pos}] IN ({_TOKENS_SQL}) THEN NULL ELSE cells[{pos}] END"


def _money_sql(text: str) -> str:
    s = f"trim({text}, {_SPACE_SQL})"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DECIMAL(24,6)) END"
    )


def _date_sql(text: str) -> str:
    s = f"trim({text}, {_SPACE_SQL})"
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({s}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime(replace({s}, 'T', ' '), '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({s}, '%m/%d/%Y') "
        f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({s}, '%m/%d/%Y %H:%M:%S') END"
    )


def _clean_sql() -> str:
    from ledgerlens.functions.headers import REQUIRED

    norm = "list_transform(header, lambda h: trim(regexp_replace(replace(lower(h), '%', ' percent '), '[^a-z0-9]+', ' ', 'g')))"
    pos_cols = ",\n    ".join(f"{_pos_sql(r)} AS pos_{column_name(r)}" for r in REQUIRED)
    used = ", ".join([f"pos_{column_name(r)}" for r in REQUIRED] + ["pos_product"])
    text_cols = ",\n    ".join(
        [f"{_cell_sql('pos_' + c)} AS {c}" for c in ["region", "category", "product", "order_id", "customer_name"]]
        + [f"{_cell_sql('pos_sales')} AS sales_text"]
    )
    money_cols = ",\n    ".join(f"{_money_sql(_cell_sql('pos_' + m))} AS {m}" for m in MEASURES)
    missing = " OR ".join(f"pos_{column_name(r)} IS NULL" for r in REQUIRED)
    return _TYPED_CTES.format(norm=norm, pos_cols=pos_cols, used=used, text_cols=text_cols, money_cols=money_cols,
                              missing=missing, date=_date_sql(_cell_sql('pos_order_date')), extra_cell=_cell_sql('e.pos'),
                              date_cell=_cell_sql('pos_order_date')) + """
,deduped AS (
  SELECT DISTINCT order_date, region, category, product, sales, profit, discount, order_id, customer_name, extras
  FROM typed WHERE order_date IS NOT NULL
)
SELECT order_date, region, category, product, sales, profit, discount, order_id, customer_name,
       CAST(year(order_date) AS INTEGER) AS year, strftime(order_date, '%Y-%m') AS month
FROM deduped
"""


_TYPED_CTES = """
WITH normed AS (
  SELECT upload_id, account_id, file_name, header, {norm} AS norm FROM uploads
),
positioned AS (
  SELECT *,
    {pos_cols},
    list_min(list_filter(generate_series(1, len(norm)), lambda i: contains(norm[i], 'product'))) AS pos_product
  FROM normed
),
layout AS (
  SELECT *,
    list_sort(list_filter(
      list_transform(generate_series(1, len(norm)), lambda i: {{'name': norm[i], 'pos': i}}),
      lambda e: NOT list_contains(list_filter([{used}], lambda p: p IS NOT NULL), e.pos))) AS extra_pos
  FROM positioned
  WHERE file_name LIKE '%.%'
    AND lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) IN ('csv', 'xls', 'xlsx')
    AND len(list_distinct(norm)) = len(norm)
    AND NOT ({missing})
),
lines AS (SELECT DISTINCT upload_id, line_no, cells FROM upload_lines),
typed AS (
  SELECT l.upload_id, l.line_no, u.account_id,
    {date_cell} AS date_text,
    {date} AS order_date,
    {text_cols},
    {money_cols},
    list_filter(list_transform(extra_pos, lambda e: {{'name': e.name, 'value': {extra_cell}}}),
                lambda e: e.value IS NOT NULL) AS extras
  FROM lines l JOIN layout u USING (upload_id)
)
"""


CLEAN_SALES_SQL = _clean_sql()

# The typed lines of every upload whose header passes, as the CTE ``typed``
# followed by a query over it.
_TYPED_PREFIX = CLEAN_SALES_SQL[: CLEAN_SALES_SQL.index(",deduped AS (")]

COERCE_DATES_SQL = _TYPED_PREFIX + """
SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, date_text AS text, order_date FROM typed
"""

COERCE_MEASURES_SQL = _TYPED_PREFIX + """
SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, sales, profit, discount FROM typed
WHERE upload_id IN (SELECT upload_id FROM typed WHERE order_date IS NOT NULL)
"""

UNDATED_LINES_SQL = _TYPED_PREFIX + """
SELECT u.upload_id, coalesce(c.lines, 0) AS lines, coalesce(c.undated, 0) AS undated,
       coalesce(c.lines, 0) - coalesce(c.undated, 0) AS dated
FROM layout u LEFT JOIN (
  SELECT upload_id, count(*) AS lines, count(*) FILTER (WHERE order_date IS NULL) AS undated FROM typed GROUP BY upload_id
) c USING (upload_id)
"""

NULL_TOKEN_COUNTS_SQL = f"""
WITH lines AS (SELECT DISTINCT upload_id, line_no, cells FROM upload_lines),
cells AS (
  SELECT l.upload_id, l.cells, unnest(generate_series(1, len(u.header))) AS position
  FROM lines l JOIN uploads u USING (upload_id)
)
SELECT upload_id, CAST(position AS INTEGER) AS position, count(*) AS lines,
       count(*) FILTER (WHERE position > len(cells) OR cells[position] IS NULL OR cells[position] IN ({_TOKENS_SQL})) AS missing
FROM cells GROUP BY upload_id, position
"""

# Header positions of every upload (no file-level filter), as CTEs ``normed``
# and ``positioned`` followed by a query over them.
_POSITIONED_PREFIX = CLEAN_SALES_SQL[: CLEAN_SALES_SQL.index(",\nlayout AS (")]


def _missing_list_sql() -> str:
    from ledgerlens.functions.headers import REQUIRED

    items = ", ".join(f"CASE WHEN pos_{column_name(r)} IS NULL THEN '{r}' END" for r in REQUIRED)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


MISSING_COLUMNS_SQL = _POSITIONED_PREFIX + f"""
SELECT upload_id, {_missing_list_sql()} AS missing, norm AS normalized_headers
FROM positioned WHERE len({_missing_list_sql()}) > 0
"""


def _resolve_sql() -> str:
    from ledgerlens.functions.headers import REQUIRED

    parts = " UNION ALL ".join(
        f"SELECT upload_id, '{column_name(r)}' AS column, CAST(pos_{column_name(r)} AS INTEGER) AS position, "
        f"header[pos_{column_name(r)}] AS raw FROM positioned WHERE len(list_distinct(norm)) = len(norm) "
        f"AND pos_{column_name(r)} IS NOT NULL"
        for r in REQUIRED
    )
    return _POSITIONED_PREFIX + "\n" + parts


RESOLVE_HEADERS_SQL = _resolve_sql()

DUPLICATE_LINES_SQL = _TYPED_PREFIX + """
, firsts AS (
  SELECT upload_id, line_no,
         first_value(upload_id) OVER w AS kept_upload_id, first_value(line_no) OVER w AS kept_line_no
  FROM typed WHERE order_date IS NOT NULL
  WINDOW w AS (PARTITION BY order_date, region, category, product, sales, profit, discount, order_id, customer_name, extras
               ORDER BY upload_id, line_no)
)
SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, kept_upload_id, CAST(kept_line_no AS INTEGER) AS kept_line_no
FROM firsts WHERE upload_id <> kept_upload_id OR line_no <> kept_line_no
"""


def _scoped_sql(scope: str) -> str:
    return f"""
, scoped AS (
  SELECT DISTINCT {scope}, order_date, region, category, product, sales, profit, discount, order_id, customer_name, extras
  FROM typed WHERE order_date IS NOT NULL
),
rows AS (SELECT *, CAST(year(order_date) AS INTEGER) AS year, strftime(order_date, '%Y-%m') AS month FROM scoped),
years AS (
  SELECT {scope}, arg_min(year, (-s, year)) AS best_year
  FROM (SELECT {scope}, year, coalesce(sum(sales), 0) AS s FROM rows GROUP BY ALL) GROUP BY {scope}
),
prods AS (
  SELECT {scope}, arg_min(product, (-s, product)) AS top_product
  FROM (SELECT {scope}, product, coalesce(sum(sales), 0) AS s FROM rows WHERE product IS NOT NULL GROUP BY ALL) GROUP BY {scope}
),
summary AS (
  SELECT {scope}, count(*) AS clean_rows,
         CAST(round(coalesce(sum(sales), 0), 2) AS DOUBLE) AS total_sales,
         CAST(round(coalesce(sum(profit), 0), 2) AS DOUBLE) AS total_profit,
         CAST(count(DISTINCT month) AS INTEGER) AS months, min(month) AS first_month, max(month) AS last_month,
         max(order_date) AS last_order_date
  FROM rows GROUP BY {scope}
)
"""


ACCOUNT_REPORTS_SQL = _TYPED_PREFIX + _scoped_sql("account_id") + """
SELECT s.account_id, u.uploads, s.clean_rows, s.total_sales, s.total_profit, CAST(y.best_year AS INTEGER) AS best_year,
       s.first_month, s.last_month
FROM summary s JOIN years y USING (account_id)
JOIN (SELECT account_id, count(DISTINCT upload_id) AS uploads FROM typed WHERE order_date IS NOT NULL GROUP BY account_id) u
  USING (account_id)
"""

ACCOUNT_TOP_PRODUCTS_SQL = _TYPED_PREFIX + _scoped_sql("account_id") + """
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY s DESC, product) AS INTEGER) AS rank,
       product, CAST(s AS DOUBLE) AS sales
FROM (SELECT account_id, product, coalesce(sum(sales), 0) AS s FROM rows WHERE product IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
"""

UPLOAD_MONTH_COVERAGE_SQL = _TYPED_PREFIX + _scoped_sql("upload_id") + """
SELECT s.upload_id, s.first_month, s.last_month, s.months, s.last_order_date,
       CAST(date_diff('day', CAST(s.last_order_date AS DATE), CAST(up.uploaded_at AS DATE)) AS INTEGER) AS lag_days
FROM summary s JOIN uploads up USING (upload_id)
"""

_STATUS_SQL = f"""
, statuses AS (
  SELECT p.upload_id, p.account_id,
    CASE WHEN NOT (p.file_name LIKE '%.%' AND lower(regexp_extract(p.file_name, '\\.([^.]*)$', 1)) IN ('csv', 'xls', 'xlsx'))
           THEN 'bad_extension'
         WHEN len(list_distinct(p.norm)) < len(p.norm) THEN 'header_collision'
         WHEN len({_missing_list_sql()}) > 0 THEN 'missing_columns'
         WHEN p.upload_id IN (SELECT upload_id FROM typed WHERE order_date IS NOT NULL) THEN 'accepted'
         ELSE 'no_dated_rows' END AS status
  FROM positioned p
)
"""

UPLOAD_REPORTS_SQL = _TYPED_PREFIX + _STATUS_SQL + _scoped_sql("upload_id") + """
SELECT st.upload_id, st.account_id, st.status,
       CASE WHEN st.status = 'accepted' THEN s.clean_rows END AS clean_rows,
       CASE WHEN st.status = 'accepted' THEN s.total_sales END AS total_sales,
       CASE WHEN st.status = 'accepted' THEN s.total_profit END AS total_profit,
       CASE WHEN st.status = 'accepted' THEN CAST(y.best_year AS INTEGER) END AS best_year,
       CASE WHEN st.status = 'accepted' THEN s.months END AS months,
       CASE WHEN st.status = 'accepted' THEN pr.top_product END AS top_product
FROM statuses st LEFT JOIN summary s USING (upload_id) LEFT JOIN years y USING (upload_id) LEFT JOIN prods pr USING (upload_id)
"""

LINE_QUALITY_SUMMARY_SQL = _TYPED_PREFIX + _STATUS_SQL + """
, raw AS (SELECT upload_id, count(*) AS rows, count(DISTINCT line_no) AS lines FROM upload_lines GROUP BY upload_id),
per AS (
  SELECT upload_id, count(*) FILTER (WHERE order_date IS NULL) AS undated,
         count(*) FILTER (WHERE order_date IS NOT NULL AND sales_text IS NOT NULL AND sales IS NULL) AS bad_sales,
         count(*) FILTER (WHERE order_date IS NOT NULL) AS dated
  FROM typed GROUP BY upload_id
),
uniq AS (
  SELECT upload_id, count(*) AS unique_dated FROM (
    SELECT DISTINCT upload_id, order_date, region, category, product, sales, profit, discount, order_id, customer_name, extras
    FROM typed WHERE order_date IS NOT NULL) GROUP BY upload_id
)
SELECT r.upload_id, r.rows, r.lines, r.rows - r.lines AS redelivered,
       CASE WHEN st.status = 'accepted' THEN p.undated END AS undated,
       CASE WHEN st.status = 'accepted' THEN p.bad_sales END AS bad_sales,
       CASE WHEN st.status = 'accepted' THEN p.dated - q.unique_dated END AS repeats,
       CASE WHEN st.status = 'accepted' THEN r.lines - p.undated - (p.dated - q.unique_dated) END AS kept
FROM raw r LEFT JOIN statuses st USING (upload_id) LEFT JOIN per p USING (upload_id) LEFT JOIN uniq q USING (upload_id)
"""


def _ordered_check_sql() -> str:
    from ledgerlens.functions.headers import ALIASES, REQUIRED

    names = "[" + ", ".join(f"'{r}'" for r in REQUIRED) + "]"
    aliases = "[" + ", ".join("[" + ", ".join(f"'{a}'" for a in ALIASES[r]) + "]" for r in REQUIRED) + "]"
    return _POSITIONED_PREFIX.replace("WITH normed AS (", "WITH RECURSIVE normed AS (", 1) + f"""
, walk(upload_id, step, prev, failure) AS (
  SELECT upload_id, 0, 0, CAST(NULL AS VARCHAR) FROM normed
  UNION ALL
  SELECT w.upload_id, w.step + 1,
         coalesce(nxt, 0),
         CASE WHEN nxt IS NULL THEN ({names})[w.step + 1] END
  FROM (
    SELECT w.*, list_min(list_filter(generate_series(1, len(n.norm)),
             lambda i: i > w.prev AND list_contains(({aliases})[w.step + 1], n.norm[i]))) AS nxt
    FROM walk w JOIN normed n USING (upload_id)
    WHERE w.step < {len(REQUIRED)} AND w.failure IS NULL
  ) w
)
SELECT upload_id, max(failure) IS NULL AS in_order, max(failure) AS first_failure FROM walk GROUP BY upload_id
"""


ORDERED_HEADER_CHECK_SQL = _ordered_check_sql()
