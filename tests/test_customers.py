"""Customers, names, upload history and changes of the load, against the row-by-row model."""

import datetime
import re
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from ledgerlens.operators import clean as C
from ledgerlens.plans import jobs, load
from ledgerlens.sources import tables as T

from . import model

COLUMNS = [*C.CLEAN_COLUMNS]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    ups, typed = model.typed(d)
    return d, ups, typed


def _sales(rows, measure="sales"):
    return sum((r[measure] or Decimal(0) for r in rows), Decimal(0))


def _money(x):
    return float(x.quantize(Decimal("0.01"), ROUND_HALF_UP))


def _groups(rows, *keys):
    found = defaultdict(list)
    for r in rows:
        if all(r[k] is not None for k in keys):
            found[tuple(r[k] for k in keys)].append(r)
    return found


def _best(rows, key):
    sums = {k[0]: _sales(g) for k, g in _groups(rows, key).items()}
    return min(sums, key=lambda k: (-sums[k], k)) if sums else None


def _figures(rows):
    return len(rows), _money(_sales(rows)), _money(_sales(rows, "profit"))


def _tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_region_reports(spark, case):
    d, _, typed = case
    want = [
        (k[0], *_figures(g), _best(g, "year"), len({r["month"] for r in g}), len(_groups(g, "product")), _best(g, "product"))
        for k, g in _groups(model.clean(typed), "region").items()
    ]
    assert _tuples(jobs.sales_report_by_region(spark, d)) == sorted(want, key=repr)


def test_upload_history(spark, case):
    d, ups, typed = case
    want = []
    accepted = {t["upload_id"] for t in typed if t["order_date"]}
    for account in {ups[u]["account_id"] for u in accepted}:
        files = sorted((u for u in accepted if ups[u]["account_id"] == account), key=lambda u: (ups[u]["uploaded_at"], u))
        before = []
        for seq, file in enumerate(files, start=1):
            own = model.clean([t for t in typed if t["upload_id"] == file])
            rows = model.clean([t for t in typed if t["upload_id"] in files[:seq]])
            changes = [_money(_sales(rows, m) - _sales(before, m)) for m in ("sales", "profit")]
            want.append((account, seq, file, *_figures(own), len(rows) - len(before), *changes, *_figures(rows), _best(rows, "year")))
            before = rows
    assert _tuples(jobs.upload_report_history(spark, d)) == sorted(want, key=repr)


def test_customer_retention(spark, case):
    d, _, typed = case
    number = lambda r: r["year"] * 12 + r["order_date"].month
    cohorts, found = defaultdict(set), defaultdict(list)
    for key, rows in _groups(model.clean(typed, "account_id"), "account_id", "customer_name").items():
        first = min(rows, key=number)
        cohorts[key[0], first["month"]].add(key)
        for r in rows:
            found[key[0], first["month"], number(r) - number(first)].append(r)
    want = []
    for (account, month, since), rows in found.items():
        n, size = len({r["customer_name"] for r in rows}), len(cohorts[account, month])
        want.append((account, month, since, n, size, n / size, float(_sales(rows))))
    assert _tuples(jobs.customer_retention(spark, d)) == sorted(want, key=repr)


def test_products_bought_together(spark, case):
    d, _, typed = case
    baskets = {k: {r["product"] for r in g if r["product"] is not None} for k, g in _groups(model.clean(typed, "account_id"), "account_id", "order_id").items()}
    orders = Counter(k[0] for k, products in baskets.items() if products)
    single = Counter((k[0], p) for k, products in baskets.items() for p in products)
    pairs = Counter((k[0], a, b) for k, products in baskets.items() for a, b in combinations(sorted(products), 2))
    want = [
        (a, x, y, n, single[a, x], single[a, y], n * orders[a] / (single[a, x] * single[a, y])) for (a, x, y), n in pairs.items()
    ]
    assert _tuples(jobs.products_bought_together(spark, d)) == sorted(want, key=repr)


def test_label_variants(spark, case):
    d, _, typed = case
    rows, want = model.clean(typed), []
    for column in ("region", "category", "product"):
        names = defaultdict(dict)
        for (text,), g in _groups(rows, column).items():
            names[re.sub(r"\s+", " ", text).strip().lower()][text] = g
        for spellings in names.values():
            best = min(spellings, key=lambda t: (-len(spellings[t]), t))
            want += [(column, t, best, len(g), float(_sales(g))) for t, g in spellings.items() if len(spellings) > 1]
    assert _tuples(jobs.label_variants(spark, d)) == sorted(want, key=repr)


def _clean_tuples(typed):
    return sorted((tuple(r[c] for c in COLUMNS) for r in model.clean(typed)), key=repr)


def test_withdrawn_uploads_leave_the_table_as_if_never_loaded(spark, case):
    d, ups, typed = case
    out = tempfile.mkdtemp(prefix="ledgerlens-withdraw-") + "/load"
    accepted = {t["upload_id"] for t in typed if t["order_date"]}
    latest = {}
    for u in sorted(accepted, key=lambda u: (ups[u]["uploaded_at"], u)):
        latest[ups[u]["account_id"]] = u
    rest = [t for t in typed if t["upload_id"] not in latest.values()]
    assert _tuples(load.withdraw_uploads(spark, d, out)) == _clean_tuples(rest)
    uploads, lines = T.uploads(spark, d), T.upload_lines(spark, d)
    again = load.withdraw(out, uploads, lines, uploads.where(uploads.upload_id.isin(list(latest.values()))))
    assert _tuples(again) == _clean_tuples(rest)
    more = sorted(accepted - set(latest.values()))[:1]
    rest = [t for t in rest if t["upload_id"] not in more]
    assert _tuples(load.withdraw(out, uploads, lines, uploads.where(uploads.upload_id.isin(more)))) == _clean_tuples(rest)


def test_day_first_dates_and_named_product(spark):
    """Two small files made up for this test."""
    head = ["Order Date", "Region", "Category", "Sales", "Profit", "Discount", "Order ID", "Customer Name", "Product ID", "Product Name"]
    uploads = spark.createDataFrame([(1, 1, "a.csv", head), (2, 1, "b.csv", head[:9])], "upload_id long, account_id long, file_name string, header array<string>")
    cells = ["West", "Tools", "1.5", "1", "0", "7", "Ann", "P1", "Saw"]
    dates = {1: ["23/04/2023", "24/04/2023", "04/05/2023", "04/23/2023", "2023-01-02"], 2: ["04/23/2023", "04/05/2023", "23/04/2023"]}
    lines = [(u, i, [text, *cells]) for u, texts in dates.items() for i, text in enumerate(texts)]
    lines = spark.createDataFrame(lines, "upload_id long, line_no int, cells array<string>")
    out = tempfile.mkdtemp(prefix="ledgerlens-options-") + "/load"
    rows = load.load_clean(C.with_date_order(uploads, lines), lines, out, "product name").collect()
    day = lambda m, d: datetime.datetime(2023, m, d)
    want = [(day(4, 23), "Saw"), (day(4, 24), "Saw"), (day(5, 4), "Saw"), (day(1, 2), "Saw"), (day(4, 23), "P1"), (day(4, 5), "P1")]
    assert sorted((r["order_date"], r["product"]) for r in rows) == sorted(want)


def test_options_change_nothing_for_files_without_need(spark, case):
    d, ups, typed = case
    plain = all("product name" not in u["norm"] or u["norm"].index("product name") + 1 == u["product"] for u in ups.values())
    rows = load.clean_load_with_options(spark, d)
    assert rows.columns == COLUMNS
    if plain and not any(re.match(r"\s*(1[3-9]|[23][0-9])/", t["date_text"] or "") for t in typed):
        assert _tuples(rows) == _clean_tuples(typed)


def test_customer_reach(spark, case):
    d, ups, typed = case
    names, uploads = defaultdict(set), defaultdict(set)
    for t in typed:
        if t["order_date"]:
            u = ups[t["upload_id"]]
            sets = {"upload": t["upload_id"], "account": u["account_id"], "arrival_month": u["uploaded_at"].strftime("%Y-%m"), "all": "all"}
            for kind, key in sets.items():
                uploads[kind, str(key)].add(t["upload_id"])
                names[kind, str(key)] |= {t["customer_name"]} - {None}
    found = {(r.set_kind, r.set_key): r for r in jobs.customer_reach(spark, d).collect()}
    assert {k: r.uploads for k, r in found.items()} == {k: len(u) for k, u in uploads.items()}
    for key, r in found.items():
        assert abs(r.customers_estimate - len(names[key])) <= 0.05 * len(names[key])


def test_sales_change_drivers(spark, case):
    d, _, typed = case
    clean = model.clean(typed, "account_id")
    years = {(r["account_id"], r["year"]) for r in clean}
    want = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in clean:
        for dimension in ("region", "category", "product", "customer_name"):
            for later, year in enumerate((r["year"] + 1, r["year"])):
                if {(r["account_id"], year), (r["account_id"], year - 1)} <= years:
                    want[r["account_id"], year, dimension, r[dimension]][later] += r["sales"] or 0
    rows = [(*k, float(before), float(after), float(after - before)) for k, (before, after) in want.items()]
    assert _tuples(jobs.sales_change_drivers(spark, d)) == sorted(rows, key=repr)
