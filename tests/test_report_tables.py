"""The report tables are built from sums of the clean rows, with the same results."""

import datetime
import decimal

from ledgerlens.plans.report import MONTH_TABLES, PRODUCT_TABLES, ROW_TABLES, report_tables

SCHEMA = (
    "region string, category string, product string, sales decimal(24,6), profit decimal(24,6), "
    "discount decimal(24,6), order_date timestamp_ntz, year int, month string"
)


def clean_rows(spark, path: str):
    def row(year: int, month: int, product: str | None, sales: str | None, profit: str | None = "1.5"):
        money = [None if v is None else decimal.Decimal(v) for v in (sales, profit, "0.1")]
        return ("East", None, product, *money, datetime.datetime(year, month, 3), year, f"{year}-{month:02d}")

    rows = [row(2022 + m // 12, m % 12 + 1, p, str(m * 7 + len(p))) for m in range(15) for p in ("Axe", "Saws", "")]
    rows += [row(2022, 1, None, "4.000001"), row(2022, 1, "Axe", None, None), row(2024, 5, None, None), row(2024, 6, "Old", None), rows[0], rows[0]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_tables_equal_those_of_the_rows(spark, tmp_path):
    clean = clean_rows(spark, f"{tmp_path}/clean")
    tables = report_tables(clean)
    for name, build in (MONTH_TABLES | PRODUCT_TABLES | ROW_TABLES).items():
        expected = build(clean)
        assert tables[name].dtypes == expected.dtypes
        assert sorted(map(repr, tables[name].collect())) == sorted(map(repr, expected.collect())), name
    summary = tables["sales_report"].first()
    assert (summary["clean_rows"], summary["months"], summary["products"]) == (clean.count(), 17, 4)


def test_few_tables_read_the_clean_rows(spark, tmp_path):
    tables = report_tables(clean_rows(spark, f"{tmp_path}/clean"))
    readers = {name for name, table in tables.items() if any(str(tmp_path) in file for file in table.inputFiles())}
    assert readers == {"region_sales", "category_share", "discount_profit_points"}
