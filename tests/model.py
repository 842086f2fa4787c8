"""A plain-Python model of the sales load, row by row, used as the
brute-force twin of the Spark jobs in the tests.  It reads the stored
tables with pyarrow and follows the written rules literally."""

from __future__ import annotations

import datetime
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

REQUIRED = ["order date", "region", "category", "sales", "profit", "discount", "order id", "customer name"]
ALIASES = {
    "order date": ["order date", "orderdate", "date", "order date order date", "order date date"],
    "region": ["region", "state", "territory", "region state"],
    "category": ["category", "product category", "category name", "category type"],
    "sales": ["sales", "sale", "amount", "total sales", "sales amount"],
    "profit": ["profit", "profit amount", "net profit"],
    "discount": ["discount", "discounts", "discount percent", "discount rate"],
    "order id": ["order id", "orderid", "order number", "order no", "order"],
    "customer name": ["customer name", "customer", "customer id name", "customer id"],
}
TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
          "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
SPACE = " \t\n\r\f\v"


def read(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def norm(h: str) -> str:
    return re.sub("[^a-z0-9]+", " ", h.lower().replace("%", " percent ")).strip()


def layout(u: dict) -> dict:
    n = [norm(h) for h in u["header"]]
    pos = {}
    for r in REQUIRED:
        if r in n:
            pos[r] = n.index(r) + 1
        else:
            hits = [i + 1 for i, x in enumerate(n) if x in ALIASES[r]]
            pos[r] = hits[0] if hits else None
    prod = [i + 1 for i, x in enumerate(n) if "product" in x]
    product = prod[0] if prod else None
    used = {p for p in pos.values() if p} | ({product} if product else set())
    extras = sorted((x, i + 1) for i, x in enumerate(n) if i + 1 not in used)
    name = u["file_name"]
    ext = name.rsplit(".", 1)[1].lower() if "." in name else None
    if ext not in ("csv", "xls", "xlsx"):
        status = "bad_extension"
    elif len(set(n)) < len(n):
        status = "header_collision"
    elif any(pos[r] is None for r in REQUIRED):
        status = "missing_columns"
    else:
        status = "ok"
    return {"norm": n, "pos": pos, "product": product, "extras": extras, "status": status,
            "missing": [r for r in REQUIRED if pos[r] is None]}


def cell(cells, pos):
    if pos is None or pos - 1 >= len(cells):
        return None
    v = cells[pos - 1]
    return None if v is None or v in TOKENS else v


def money(text):
    if text is None:
        return None
    s = text.strip(SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s):
        return None
    try:
        d = Decimal(s).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 18 else None


def date(text):
    if text is None:
        return None
    s = text.strip(SPACE)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?", s)
    if m:
        y, mo, d, h, mi, se = m.groups()
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?", s)
        if not m:
            return None
        mo, d, y, h, mi, se = m.groups()
    try:
        return datetime.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0))
    except ValueError:
        return None


def distinct_lines(lines):
    seen = {}
    for r in lines:
        seen.setdefault((r["upload_id"], r["line_no"]), r)
    return [seen[k] for k in sorted(seen)]


def typed(tables_dir: str):
    """(uploads by id with layout, typed distinct lines of header-ok uploads)."""
    ups = {u["upload_id"]: {**u, **layout(u)} for u in read(tables_dir, "uploads")}
    out = []
    for r in distinct_lines(read(tables_dir, "upload_lines")):
        u = ups.get(r["upload_id"])
        if u is None or u["status"] != "ok":
            continue
        c = r["cells"]
        p = u["pos"]
        t = {
            "upload_id": r["upload_id"], "line_no": r["line_no"], "account_id": u["account_id"],
            "date_text": cell(c, p["order date"]),
            "region": cell(c, p["region"]), "category": cell(c, p["category"]),
            "product": cell(c, u["product"]), "order_id": cell(c, p["order id"]),
            "customer_name": cell(c, p["customer name"]),
            "sales_text": cell(c, p["sales"]),
            "sales": money(cell(c, p["sales"])), "profit": money(cell(c, p["profit"])),
            "discount": money(cell(c, p["discount"])),
            "extras": tuple((name, cell(c, pos)) for name, pos in u["extras"] if cell(c, pos) is not None),
        }
        t["order_date"] = date(t["date_text"])
        out.append(t)
    return ups, out


KEY = ["order_date", "region", "category", "product", "sales", "profit", "discount", "order_id", "customer_name", "extras"]


def clean(typed_rows, scope=None):
    seen = set()
    rows = []
    for t in typed_rows:
        if t["order_date"] is None:
            continue
        k = (t[scope] if scope else None,) + tuple(t[c] for c in KEY)
        if k in seen:
            continue
        seen.add(k)
        rows.append({**t, "year": t["order_date"].year, "month": t["order_date"].strftime("%Y-%m")})
    return rows


def validation(ups, typed_rows):
    dated = {t["upload_id"] for t in typed_rows if t["order_date"] is not None}
    out = {}
    for uid, u in ups.items():
        s = u["status"]
        if s == "ok":
            s = "accepted" if uid in dated else "no_dated_rows"
        out[uid] = s
    return out


def sums(rows, keys, measure="sales"):
    acc = defaultdict(lambda: Decimal(0))
    for r in rows:
        k = tuple(r[x] for x in keys)
        if any(v is None for v in k):
            continue
        acc[k] += r[measure] if r[measure] is not None else Decimal(0)
    return dict(acc)
