"""Repeated lines are found from digests of the lines, not from their texts."""

from ledgerlens.operators.quality import duplicate_lines

HEADER = ["Order ID", "Order Date", "Region", "Category", "Product", "Sales", "Profit", "Discount", "Customer Name"]


def test_repeats_are_matched_by_digest(spark, tmp_path):
    def cells(sales, date="2024-01-02"):
        return ["1", date, "N", "C", "P", sales, "1", "0", "A"]

    uploads = spark.createDataFrame([(n, 1, "a.csv", HEADER) for n in (1, 2)], "upload_id long, account_id long, file_name string, header array<string>")
    rows = [(2, 1, cells("150.0")), (1, 3, cells("150")), (1, 3, cells("150")), (1, 4, cells("150", "1/2/2024")), (1, 5, cells("151")), (1, 5, cells("151"))]
    spark.createDataFrame(rows, "upload_id long, line_no int, cells array<string>").write.parquet(f"{tmp_path}/lines")
    found = duplicate_lines(uploads, spark.read.parquet(f"{tmp_path}/lines"))
    assert sorted(map(tuple, found.collect())) == [(1, 4, 1, 3), (2, 1, 1, 3)]
    assert not [file for file in found.inputFiles() if str(tmp_path) in file]
