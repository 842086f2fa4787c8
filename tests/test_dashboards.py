"""The report of every account against a plain model and against single reports."""

from fractions import Fraction

import pytest

from ledgerlens.config import stored
from ledgerlens.operators.dashboards import Dashboards
from ledgerlens.operators.scoped import scoped_clean
from ledgerlens.plans.report import account_dashboards, report_tables
from ledgerlens.sources import tables as T

from . import model


@pytest.fixture(scope="module")
def rows(spark, odd):
    return stored(scoped_clean(T.uploads(spark, odd), T.upload_lines(spark, odd), "account_id"), "test_account_rows")


def half_up(x: Fraction) -> float:
    return float((abs(x) * 100 + Fraction(1, 2)).__floor__() * (-1 if x < 0 else 1)) / 100


def trends_of(rows: list[dict]) -> list[tuple]:
    """Rank, product, label, means and change of an account's best sellers."""
    months = sorted({r["month"] for r in rows})
    n = len(months)
    best = sorted(model.sums(rows, ["product"]).items(), key=lambda x: (-x[1], x[0][0]))[:5]
    monthly = model.sums(rows, ["product", "month"])
    found = []
    for rank, ((product,), _) in enumerate(best, 1):
        y = [Fraction(monthly.get((product, m), 0)) for m in months]
        if n < 2:
            found.append((rank, product, "flat", None, None, None, "insufficient data"))
            continue
        mean_x, mean_y = Fraction(n - 1, 2), sum(y) / n
        slope = sum((x - mean_x) * v for x, v in enumerate(y)) / sum((x - mean_x) ** 2 for x in range(n))
        f = sum(Fraction(str(half_up(mean_y + slope * (n + k - mean_x)))) for k in range(3)) / 3
        last = [Fraction(str(half_up(v))) for v in y[-3:]]
        r = sum(last) / len(last)
        if r == 0:
            label, change = ("increasing", 999.0) if f > 0 else ("flat", 0.0)
        else:
            p = (f - r) / r * 100
            label, change = "increasing" if p >= 10 else "decreasing" if p <= -5 else "flat", half_up(p)
        found.append((rank, product, label, half_up(r), half_up(f), change, None))
    return found


def test_trends_equal_the_model(spark, odd):
    _, typed = model.typed(odd)
    by_account: dict = {}
    for r in model.clean(typed, "account_id"):
        by_account.setdefault(r["account_id"], []).append(r)
    expected = {(account, *t) for account, own in by_account.items() for t in trends_of(own)}
    found = {tuple(r) for r in account_dashboards(spark, odd).collect()}
    assert found == expected and len(by_account) > 2


def test_tables_equal_single_reports(spark, rows):
    """Each table, cut to one account, is the report over that account's rows alone."""
    accounts = [r["account_id"] for r in rows.groupBy("account_id").count().orderBy("count").collect()]
    tables = {name: table.collect() for name, table in Dashboards(rows).tables().items()}
    for account in {accounts[0], accounts[-1]}:
        single = report_tables(rows.where(rows.account_id == account).drop("account_id"))
        for name, table in single.items():
            own = sorted(str([r[c] for c in table.columns]) for r in tables[name] if r["account_id"] == account)
            assert own == sorted(str(list(r)) for r in table.collect()), name


def test_leaving_an_account_out_changes_no_other(rows):
    gone = rows.first()["account_id"]
    whole = {tuple(r) for r in Dashboards(rows).product_trends().collect() if r["account_id"] != gone}
    assert whole and {tuple(r) for r in Dashboards(rows.where(rows.account_id != gone)).product_trends().collect()} == whole
