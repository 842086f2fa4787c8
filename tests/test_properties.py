"""Property tests: parsers agree with the row-by-row model on generated
text, and results do not depend on the number of shuffle partitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import values as V
from ledgerlens.functions.headers import normalize_header
from ledgerlens.operators import clean as C
from ledgerlens.operators import metrics as M
from ledgerlens.sources import tables as T

from . import model

_digits = st.text("0123456789", min_size=1, max_size=5)
_numbers = st.builds(
    lambda sign, a, b, e, pad: f"{pad}{sign}{a}{b}{e}{pad}",
    st.sampled_from(["", "-", "+"]),
    _digits,
    st.sampled_from(["", ".5", ".05", ".", ".123456789"]),
    st.sampled_from(["", "e2", "E-3", "e"]),
    st.sampled_from(["", " ", "\t"]),
)
_dates = st.builds(
    lambda y, m, d, sep, t: f"{y:04d}{sep}{m:02d}{sep}{d:02d}{t}" if sep == "-" else f"{m}/{d}/{y:04d}{t}",
    st.integers(0, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from(["-", "/"]),
    st.sampled_from(["", " 10:11:12", "T23:59:59", " 24:00:00", " 1:2:3"]),
)
_texts = st.one_of(_numbers, _dates, st.text(max_size=12), st.sampled_from(list(model.TOKENS)))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_texts, min_size=20, max_size=60))
def test_parsers_agree_with_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t", V.parse_money(V.null_if_token(F.col("t"))).alias("m"), V.parse_order_date(V.null_if_token(F.col("t"))).alias("d")
    ).collect()
    for r in got:
        cell = None if r["t"] in model.TOKENS else r["t"]
        assert r["m"] == model.money(cell), r["t"]
        assert r["d"] == model.date(cell), r["t"]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(max_size=15), min_size=5, max_size=30))
def test_header_normalisation_agrees_and_is_idempotent(spark, headers):
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    rows = df.select("h", normalize_header(F.col("h")).alias("n"), normalize_header(normalize_header(F.col("h"))).alias("nn")).collect()
    for r in rows:
        assert r["n"] == model.norm(r["h"])
        assert r["nn"] == r["n"]


def test_results_do_not_depend_on_partitions(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            clean = C.clean_sales(T.upload_lines(spark, odd), T.uploads(spark, odd))
            results.append(
                (
                    sorted(map(tuple, M.monthly_sales(clean).collect())),
                    sorted(map(tuple, M.top_products(clean).collect())),
                    M.sales_totals(clean).first(),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_layout_join_beyond_broadcast_bound(spark, small):
    keys = ["ledgerlens.broadcast.maxRows", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    expected = sorted(map(tuple, C.clean_sales(T.upload_lines(spark, small), T.uploads(spark, small)).collect()), key=repr)
    try:
        spark.conf.set("ledgerlens.broadcast.maxRows", "1")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        clean = C.clean_sales(T.upload_lines(spark, small), T.uploads(spark, small))
        plan = clean._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, clean.collect()), key=repr)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "BroadcastHashJoin" not in plan
    assert got == expected


def test_global_rank_matches_sorted_order(spark):
    from decimal import Decimal

    # Made-up totals with many ties, a hot value and negatives.
    rows = [(f"p{i:04d}", Decimal(v)) for i, v in enumerate([0] * 300 + list(range(-50, 400)) + [7] * 80)]
    df = spark.createDataFrame(rows, "product string, sales decimal(20,2)")
    for desc in (True, False):
        got = {r["product"]: r["rank"] for r in M.global_rank(df, "sales", "product", desc, buckets=16).collect()}
        order = sorted(rows, key=lambda r: ((-r[1]) if desc else r[1], r[0]))
        assert got == {p: i + 1 for i, (p, _) in enumerate(order)}
