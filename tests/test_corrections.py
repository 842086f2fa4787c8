"""Orders sent again, against the row-by-row model."""

import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.clean import CLEAN_COLUMNS
from ledgerlens.plans.corrections import load_corrected_orders
from ledgerlens.sources import tables as T

from . import model


def current_rows(ups, typed):
    """Clean rows of each account, after older versions of its orders are taken out."""
    held = defaultdict(set)
    dated = [t for t in typed if t["order_date"]]
    arrival = lambda upload: (ups[upload]["uploaded_at"], upload)
    for t in dated:
        held[t["account_id"], t["order_id"]].add(t["upload_id"])
    stay = [t for t in dated if t["order_id"] is None or t["upload_id"] == max(held[t["account_id"], t["order_id"]], key=arrival)]
    return Counter((r["account_id"], *[r[c] for c in CLEAN_COLUMNS]) for r in model.clean(stay, "account_id"))


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_newest_version_of_each_order(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    uploads, lines = T.uploads(spark, d), T.upload_lines(spark, d)
    found = rows_of(load_corrected_orders(uploads, lines, tempfile.mkdtemp() + "/run"))
    assert found == current_rows(*model.typed(d))

    # Sending each account's newest file again changes nothing.
    newest = uploads.groupBy("account_id").agg(F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id"))
    again = uploads.join(newest.select("upload_id"), "upload_id")
    new_id = (F.col("upload_id") + 10**9).alias("upload_id")
    more_uploads = uploads.unionByName(again.withColumns({"upload_id": new_id, "uploaded_at": F.col("uploaded_at") + F.expr("interval 1 hour")}))
    more_lines = lines.unionByName(lines.join(newest.select("upload_id"), "upload_id").withColumn("upload_id", new_id))
    assert rows_of(load_corrected_orders(more_uploads, more_lines, tempfile.mkdtemp() + "/run")) == found


def test_lines_taken_out_of_an_order_go(spark):
    header = ["Order Date", "Region", "Category", "Sales", "Profit", "Discount", "Order ID", "Customer Name", "Product Name"]
    day = datetime(2024, 5, 1)
    uploads = spark.createDataFrame(
        [(1, 7, "a.csv", day, header), (2, 7, "b.csv", day + timedelta(days=1), header), (3, 8, "c.csv", day + timedelta(days=2), header)],
        "upload_id long, account_id long, file_name string, uploaded_at timestamp, header array<string>",
    )

    def line(upload, no, sales, order):
        return upload, no, ["2024-04-01", "North", "Desks", sales, "1", "0", order, "Ada", "Desk"]

    lines = spark.createDataFrame(
        [
            line(1, 1, "10", "A"), line(1, 2, "20", "A"), line(1, 3, "30", "B"), line(1, 4, "40", None),
            line(2, 1, "11", "A"), line(2, 2, "41", ""),
            line(3, 1, "99", "A"),
        ],
        "upload_id long, line_no int, cells array<string>",
    )
    folder = tempfile.mkdtemp() + "/run"
    clean = load_corrected_orders(uploads, lines, folder)
    found = sorted((r.account_id, int(r.sales), r.order_id) for r in clean.collect())
    assert found == [(7, 11, "A"), (7, 30, "B"), (7, 40, None), (7, 41, None), (8, 99, "A")]
    record = spark.read.parquet(f"{folder}/replaced_orders").collect()
    assert [tuple(r) for r in record] == [(7, "A", 2, [1])]
