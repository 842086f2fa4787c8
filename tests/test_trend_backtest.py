"""How often past trend labels came true, against the row-by-row model."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from ledgerlens.plans import jobs

from . import model


def cents(value):
    value = Fraction(value)
    return Fraction((Decimal(value.numerator) / Decimal(value.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def label(recent, ahead):
    r, f = sum(recent) / len(recent), sum(ahead) / len(ahead)
    if r == 0:
        return "increasing" if f > 0 else "flat"
    change = (f - r) / r * 100
    return "increasing" if change >= 10 else "decreasing" if change <= -5 else "flat"


def line_ahead(sales):
    """The least-squares line through the months so far, at the next three."""
    n = len(sales)
    middle, mean = Fraction(n - 1, 2), sum(sales) / n
    slope = sum((x - middle) * (y - mean) for x, y in enumerate(sales)) / sum((x - middle) ** 2 for x in range(n))
    return [cents(mean + slope * (x - middle)) for x in range(n, n + 3)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_labels_of_every_past_month(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    clean = model.clean(model.typed(d)[1])
    months = sorted({r["month"] for r in clean})
    sums = model.sums(clean, ["product", "month"])
    want = {}
    for product in {p for p, _ in sums}:
        sales = [Fraction(sums.get((product, m), 0)) for m in months]
        first = min(months.index(m) for p, m in sums if p == product)
        pairs = []
        for cut in range(max(2, first + 1), len(months) - 2):
            recent = [cents(v) for v in sales[max(0, cut - 3) : cut]]
            pairs.append((label(recent, line_ahead(sales[:cut])), label(recent, [cents(v) for v in sales[cut : cut + 3]])))
        if pairs:
            true = sum(a == b for a, b in pairs)
            want[product] = (len(pairs), true, sum({a, b} == {"increasing", "decreasing"} for a, b in pairs), true / len(pairs))
    found = {r[0]: tuple(r)[1:] for r in jobs.trend_label_backtest(spark, d).collect()}
    assert found == want and found
