"""Quotients are rounded once, half up, and failures leave no output."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.values import ratio_half_up
from ledgerlens.plans.load import NoCleanRows
from ledgerlens.plans.report import sales_report


def test_ratio_is_rounded_once(spark):
    cases = [("12.3449996", "1", 2, "12.34"), ("12.3499999", "1", 1, "12.3"), ("12.345", "1", 2, "12.35"), ("-12.345", "1", 2, "-12.35"), ("2", "3", 2, "0.67"), ("1", "0", 2, None)]
    for top, bottom, places, expected in cases:
        # Scaled by ten, so that seven places fit the type.
        a, b = (F.lit(Decimal(x) * 10).cast("decimal(24,6)") for x in (top, bottom))
        found = spark.range(1).select(ratio_half_up(a, b, places).alias("x")).first()["x"]
        assert found == (None if expected is None else Decimal(expected))


def test_report_without_clean_rows_writes_nothing(spark, small):
    tables = tempfile.mkdtemp(prefix="ledgerlens-test-empty-")
    for name in ("uploads", "upload_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{tables}/{name}.parquet")
    out = os.path.join(tables, "report")
    with pytest.raises(NoCleanRows):
        sales_report(spark, tables, out)
    assert not os.path.exists(out)
