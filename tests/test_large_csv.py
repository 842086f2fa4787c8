"""One CSV file read by many tasks, cut anywhere; all texts are made up for the test."""

import csv
import io
import os
import random
import tempfile

import pytest

from ledgerlens.sources.csv_files import binary_files, csv_rows

ODD_FIELDS = ["", "a", "é", "x,y", 'say "hi"', "two\nlines", "\n\n", '"', "cr\r\nlf", " padded ", '",\n"', "long\n" * 40]


def stored_file(data: bytes) -> str:
    path = os.path.join(tempfile.mkdtemp(), "history.csv")
    with open(path, "wb") as file:
        file.write(data)
    return path


def test_uploads_read_alike_whole_and_in_splits(spark):
    folder = tempfile.mkdtemp()
    texts = {"1": 'a,"b\nb",c\n1,,"x\n,y"\n\n2\n3,4,5,6\n', "2": "a\n" + '"é\n"\n' * 50, "3": "\n1,2\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, f"{name}.csv"), "wb") as file:
            file.write(text.encode("latin-1" if name == "2" else "utf-8"))
    whole, split = (
        sorted(map(tuple, csv_rows(binary_files(spark, folder), True, whole_bytes=size).collect())) for size in (1000, 20)
    )
    assert whole == split and len(whole) == 58
