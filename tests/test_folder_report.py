"""A folder of good, damaged, empty and refused files; all made up for the test."""

import os
import tempfile

import pytest

from ledgerlens.plans.folder_report import folder_report
from ledgerlens.plans.load import NoCleanRows

from .test_sources import _xlsx

NAMES = ["Order Date", "Region", "Category", "Product", "Sales", "Profit", "Discount", "Order ID", "Customer Name"]


def line(month: int, sales: int, order: str, product: str = "Saw") -> list[str]:
    return [f"2023-{month:02d}-05", "East", "Tools", product, str(sales), "1", "0", order, "Ann"]


def sheet(rows: list[list[str]]) -> bytes:
    return _xlsx("".join(
        f'<row r="{r}">' + "".join(f'<c r="{chr(65 + k)}{r}" t="inlineStr"><is><t>{v}</t></is></c>' for k, v in enumerate(cells) if v) + "</row>"
        for r, cells in enumerate(rows, 1)
    ))


def write(folder: str, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(data)
    return folder


def csv(rows: list[list[str]]) -> bytes:
    return "\n".join(map(",".join, rows)).encode()


def test_every_file_has_its_own_result(spark):
    folder = write(tempfile.mkdtemp(), {
        "1.csv": csv([NAMES, line(1, 100, "a"), line(2, 200, "b"), line(2, 200, "b")]),
        "2.XLSX": sheet([NAMES, line(2, 200, "b"), line(3, 50, "c", "Axe")]),
        "3.xlsx": b"PK this is no workbook",
        "4.csv": b"",
        "5.txt": csv([NAMES, line(1, 100, "a")]),
        "6.csv": csv([["Order Date", "Sales"], ["2023-01-01", "5"]]),
        "7.csv": csv([NAMES, ["someday", *line(1, 1, "z")[1:]]]),
        "8.xls": b"\xd0\xcf\x11\xe0",
        "9.csv": "\n".join(map(",".join, [["Région 2", *NAMES], ["é", *line(4, 7, "d")]])).encode("latin-1"),
    })
    out = os.path.join(tempfile.mkdtemp(), "out")
    found = {r["upload_id"]: tuple(r)[1:] for r in folder_report(spark, folder, out).collect()}
    nothing = (None,) * 6
    assert found == {
        1: ("accepted", 2, 300.0, 2.0, 2023, 2, "Saw"),
        2: ("accepted", 2, 250.0, 2.0, 2023, 2, "Saw"),
        3: ("unreadable", *nothing),
        4: ("missing_columns", *nothing),
        5: ("bad_extension", *nothing),
        6: ("missing_columns", *nothing),
        7: ("no_dated_rows", *nothing),
        8: ("unreadable", *nothing),
        9: ("accepted", 1, 7.0, 1.0, 2023, 1, "Saw"),
    }
    assert sorted(r["sales"] for r in spark.read.parquet(f"{out}/clean").collect()) == [7, 50, 100, 200]
    assert {r["upload_id"] for r in spark.read.parquet(f"{out}/rejected").collect()} == {3, 4, 5, 6, 7, 8}
    summary = spark.read.parquet(f"{out}/report/sales_report").first()
    assert (summary["total_sales"], summary["clean_rows"], summary["months"], summary["products"]) == (357.0, 4, 4, 2)
    assert len(os.listdir(f"{out}/report")) == 13
    problems = {r["upload_id"]: r["problem"] for r in spark.read.parquet(f"{out}/files").collect()}
    assert {i for i, p in problems.items() if p} == {3, 8}


def test_no_report_without_clean_rows(spark):
    folder = write(tempfile.mkdtemp(), {"1.csv": csv([NAMES]), "2.xlsx": b""})
    out = os.path.join(tempfile.mkdtemp(), "out")
    with pytest.raises(NoCleanRows):
        folder_report(spark, folder, out)
    assert not os.path.exists(f"{out}/report")
