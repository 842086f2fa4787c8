"""Withdrawing files from the stored clean table."""

from pyspark.sql import functions as F

from ledgerlens.plans import load
from ledgerlens.sources import tables as T


def test_lines_are_typed_once(spark, small, tmp_path, monkeypatch):
    typings = []
    for name in ("loadable_lines", "typed_lines"):
        typed = getattr(load, name)
        monkeypatch.setattr(load, name, lambda *args, typed=typed: typings.append(1) or typed(*args))
    monkeypatch.setattr(load.T, "upload_lines", lambda *args, read=load.T.upload_lines: typings.append(0) or read(*args))
    assert load.withdraw_uploads(spark, small, str(tmp_path)).count() > 0
    assert typings == [0, 1]


def test_the_rest_is_built_without_comparing_whole_tables(spark, small, tmp_path, monkeypatch):
    def compared(*_):
        raise AssertionError("the stored table was read and shuffled again")

    monkeypatch.setattr(type(spark.range(0)), "exceptAll", compared)
    assert load.withdraw_uploads(spark, small, str(tmp_path)).count() > 0


def test_later_uploads_stay_out_and_options_of_the_load_hold(spark, tmp_path):
    header = ["Order Date", "Region", "Category", "Product", "Sales", "Profit", "Discount", "Order ID", "Customer Name", "Product Code"]
    uploads = spark.createDataFrame(
        [(i, 7, f"{i}.csv", header) for i in (1, 2, 3)], "upload_id bigint, account_id bigint, file_name string, header array<string>"
    )

    def line(upload: int, number: int, code: str):
        return (upload, number, ["2023-01-05", None, "Tools", "Saw", "5", "1", "0", "a", "Ann", code])

    # Both codes of the first upload give equal clean rows unless the code is the product.
    rows = [line(1, 1, "x"), line(1, 2, "y"), line(1, 2, "y"), line(2, 1, "y"), line(2, 2, "z"), line(3, 1, "later")]
    lines = spark.createDataFrame(rows, "upload_id bigint, line_no int, cells array<string>")
    chosen = uploads.where("upload_id = 2")
    for name, expected in ((None, ["Saw", "Saw"]), ("product code", ["x", "y"])):
        out = f"{tmp_path}/{name}"
        assert load.load_clean(uploads.where("upload_id < 3"), lines, out, name).count() == 3
        for _ in range(2):
            left = load.withdraw(out, uploads, lines, chosen, name)
            assert sorted(r["product"] for r in left.collect()) == expected
    assert load.withdraw(out, uploads, lines, uploads, name).count() == 0
    assert T.read_if_stored(spark, f"{out}/withdrawn").agg(F.sum("upload_id")).first()[0] == 3
