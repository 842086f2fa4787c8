"""Comparing a stored table with what was read back."""

import pytest

from ledgerlens.sources.report_store import same_rows


@pytest.mark.parametrize("as_json", [False, True])
def test_same_rows_compares_and_counts_in_one_pass(spark, as_json):
    def compared(a, b):
        x, y = (spark.createDataFrame(rows, "name string, figures array<int>") for rows in (a, b))
        return tuple(same_rows(x, y, as_json).select("equal", "rows").first())

    one, other = ("a", [1, None]), (None, None)
    assert compared([one, one, other], [other, one, one]) == (True, 3)
    assert compared([one, one, other], [other, other, one]) == (False, 3)
    assert compared([one], []) == (False, 0)
    assert compared([], [one]) == (False, 1)
    assert compared([], []) == (True, 0)
