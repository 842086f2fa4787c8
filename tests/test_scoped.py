"""Per-upload and per-account reports against the row-by-row model."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlens.operators import scoped as S
from ledgerlens.sources import tables as T

from . import model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    ups, typed = model.typed(d)
    return d, ups, typed


def _best(sums):
    return min(sums, key=lambda k: (-sums[k], k)) if sums else None


def test_upload_reports(spark, case):
    d, ups, typed = case
    status = model.validation(ups, typed)
    got = {r["upload_id"]: r for r in S.upload_reports(T.uploads(spark, d), T.upload_lines(spark, d)).collect()}
    assert {k: r["status"] for k, r in got.items()} == status
    for uid, st in status.items():
        r = got[uid]
        if st != "accepted":
            assert r["clean_rows"] is None and r["top_product"] is None
            continue
        rows = model.clean([t for t in typed if t["upload_id"] == uid])
        assert r["clean_rows"] == len(rows)
        total = sum((x["sales"] or Decimal(0) for x in rows), Decimal(0))
        assert r["total_sales"] == float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))
        years = model.sums(rows, ["year"])
        assert r["best_year"] == _best({k[0]: v for k, v in years.items()})
        prods = model.sums(rows, ["product"])
        assert r["top_product"] == _best({k[0]: v for k, v in prods.items()})
        assert r["months"] == len({x["month"] for x in rows})


def test_account_reports_and_top_products(spark, case):
    d, ups, typed = case
    status = model.validation(ups, typed)
    acc_typed = [t for t in typed if status[t["upload_id"]] == "accepted"]
    rows = model.clean(acc_typed, scope="account_id")
    by_acc = defaultdict(list)
    for r in rows:
        by_acc[r["account_id"]].append(r)
    got = {r["account_id"]: r for r in S.account_reports(T.uploads(spark, d), T.upload_lines(spark, d)).collect()}
    assert set(got) == set(by_acc)
    for a, rs in by_acc.items():
        assert got[a]["clean_rows"] == len(rs)
        assert got[a]["uploads"] == len({u for u, s in status.items() if s == "accepted" and ups[u]["account_id"] == a})
        assert got[a]["first_month"] == min(x["month"] for x in rs)
    top = S.account_top_products(T.uploads(spark, d), T.upload_lines(spark, d)).collect()
    got_top = defaultdict(list)
    for r in top:
        got_top[r["account_id"]].append((r["rank"], r["product"]))
    for a, rs in by_acc.items():
        sums = {k[0]: v for k, v in model.sums(rs, ["product"]).items()}
        order = sorted(sums, key=lambda p: (-sums[p], p))[:10]
        assert sorted(got_top.get(a, [])) == [(i + 1, p) for i, p in enumerate(order)]
