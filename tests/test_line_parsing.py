"""Typing the upload lines: what the dates mean, and that the JVM compiles the code."""

import contextlib
import datetime
import io
import re

from ledgerlens.functions.values import parse_order_date, parse_trimmed_order_date
from ledgerlens.operators.clean import dated, typed_lines
from pyspark.sql import functions as F

HEADER = ["Order ID", "Order Date", "Region", "Category", "Product", "Sales", "Profit", "Discount", "Customer Name"]
JIT_LIMIT = 8000  # the JVM never compiles a method with more bytes of code


def test_dates(spark):
    day, time = datetime.datetime(2024, 2, 3), datetime.datetime(2024, 2, 3, 4, 5, 6)
    cases = {
        "2024-02-03": day, "2024-02-03 04:05:06": time, "2024-02-03T04:05:06": time, " 2/3/2024\t": day,
        "02/03/2024 04:05:06": time, "2024-02-30": None, "2/30/2024": None, "13/1/2024": None, "0000-01-01": None,
        "1/1/0000": None, "2024-02-03 24:00:00": None, "2024-02-03 04:05:60": None, "2/3/2024T04:05:06": None,
        "2024-2-3": None, "2024-02-03Z": None, "": None, "soon": None, None: None,
    }
    texts = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r.text: r.date for r in texts.select("text", parse_order_date(F.col("text")).alias("date")).collect()} == cases
    day_first = texts.where("text = '13/1/2024'").select(parse_trimmed_order_date(F.col("text"), F.lit(True)))
    assert day_first.first()[0] == datetime.datetime(2024, 1, 13)


def test_code_for_typing_lines_is_short_enough_to_be_compiled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is made while the job runs
    uploads = session.createDataFrame([(1, 1, "a.csv", HEADER)], "upload_id long, account_id long, file_name string, header array<string>")
    lines = session.createDataFrame([(1, n, ["1", "2024-01-02", "N", "C", "P", "1", "1", "0", "A"]) for n in range(9)], "upload_id long, line_no int, cells array<string>")
    with contextlib.redirect_stdout(io.StringIO()) as out:
        dated(typed_lines(lines, uploads)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    assert sizes and max(sizes) <= JIT_LIMIT
