"""The clean load and its checks against the row-by-row model."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import clean as C
from ledgerlens.operators import headers as H
from ledgerlens.operators import quality as Q
from ledgerlens.sources import tables as T

from . import model


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root, spark):
    d = f"{data_root}/{request.param}"
    ups, typed = model.typed(d)
    return d, ups, typed


def test_clean_rows_match_model(spark, case):
    d, ups, typed = case
    got = C.clean_sales(T.upload_lines(spark, d), T.uploads(spark, d))
    cols = ["order_date", "region", "category", "product", "sales", "profit", "discount", "order_id", "customer_name", "year", "month"]
    expected = sorted((tuple(r[c] for c in cols) for r in model.clean(typed)), key=repr)
    assert _rows(got, cols) == expected


def test_missing_columns_listed_in_canonical_order(spark, case):
    d, ups, _ = case
    got = {r["upload_id"]: list(r["missing"]) for r in H.missing_columns(T.uploads(spark, d)).collect()}
    assert got == {uid: u["missing"] for uid, u in ups.items() if u["missing"]}


def test_undated_lines_match_model(spark, case):
    d, ups, typed = case
    got = {r["upload_id"]: (r["lines"], r["undated"]) for r in Q.undated_lines(T.uploads(spark, d), T.upload_lines(spark, d)).collect()}
    exp = {uid: (0, 0) for uid, u in ups.items() if u["status"] == "ok"}
    for t in typed:
        n, u = exp[t["upload_id"]]
        exp[t["upload_id"]] = (n + 1, u + (t["order_date"] is None))
    assert got == exp


def test_duplicate_lines_point_at_first_copy(spark, case):
    d, ups, typed = case
    status = model.validation(ups, typed)
    accepted = T.uploads(spark, d).where(F.col("upload_id").isin([u for u, s in status.items() if s == "accepted"]))
    got = _rows(Q.duplicate_lines(accepted, T.upload_lines(spark, d)), ["upload_id", "line_no", "kept_upload_id", "kept_line_no"])
    first = {}
    exp = []
    for t in typed:
        if t["order_date"] is None or status[t["upload_id"]] != "accepted":
            continue
        k = tuple(t[c] for c in model.KEY)
        if k in first:
            exp.append((t["upload_id"], t["line_no"]) + first[k])
        else:
            first[k] = (t["upload_id"], t["line_no"])
    assert got == sorted(exp, key=repr)


def test_null_token_counts_match_model(spark, case):
    d, _, _ = case
    ups = {u["upload_id"]: u for u in model.read(d, "uploads")}
    got = {(r["upload_id"], r["position"]): (r["lines"], r["missing"]) for r in Q.null_token_counts(T.uploads(spark, d), T.upload_lines(spark, d)).collect()}
    exp = {}
    for r in model.distinct_lines(model.read(d, "upload_lines")):
        width = len(ups[r["upload_id"]]["header"])
        for p in range(1, width + 1):
            n, m = exp.get((r["upload_id"], p), (0, 0))
            miss = p - 1 >= len(r["cells"]) or r["cells"][p - 1] is None or r["cells"][p - 1] in model.TOKENS
            exp[(r["upload_id"], p)] = (n + 1, m + miss)
    assert got == exp


def test_line_quality_adds_up(spark, case):
    d, _, _ = case
    q = Q.line_quality_summary(T.uploads(spark, d), T.upload_lines(spark, d)).collect()
    for r in q:
        assert r["rows"] - r["lines"] == r["redelivered"]
        if r["kept"] is not None:
            assert r["kept"] == r["lines"] - r["undated"] - r["repeats"]
            assert r["repeats"] >= 0
