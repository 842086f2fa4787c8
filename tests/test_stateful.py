"""Incremental, streaming and stored jobs give the batch results."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import accounts as A
from ledgerlens.plans import jobs, load, report
from ledgerlens.sources import tables as T
from ledgerlens.streaming import clean_stream, signup_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def batch_clean(spark, small):
    return jobs.clean_table(spark, small).cache()


def test_incremental_load_equals_batch_and_reruns_cleanly(spark, small, batch_clean):
    state = tempfile.mkdtemp(prefix="ledgerlens-inc-")
    first = load.incremental_clean_load(spark, small, state)
    assert _same(first, batch_clean)
    again = load.incremental_clean_load(spark, small, state)
    assert _same(again, batch_clean)


def test_incremental_load_survives_a_stop_before_the_record(spark, small, batch_clean, monkeypatch):
    state = tempfile.mkdtemp(prefix="ledgerlens-inc-")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(load, "record_batches", stop)
        with pytest.raises(KeyboardInterrupt):
            load.incremental_clean_load(spark, small, state)
    assert spark.read.parquet(f"{state}/rows").count() > 0
    assert _same(load.incremental_clean_load(spark, small, state), batch_clean)


def test_incremental_load_takes_a_late_upload_of_a_recorded_day(spark, small, batch_clean):
    state, early = tempfile.mkdtemp(prefix="ledgerlens-inc-"), tempfile.mkdtemp(prefix="ledgerlens-early-")
    T.uploads(spark, small).where("upload_id % 2 = 0").withColumn("uploaded_at", F.lit("2024-01-01").cast("timestamp")).write.parquet(f"{early}/uploads.parquet")
    T.upload_lines(spark, small).write.parquet(f"{early}/upload_lines.parquet")
    load.incremental_clean_load(spark, early, state)
    assert _same(load.incremental_clean_load(spark, small, state), batch_clean)


def test_streaming_load_over_several_micro_batches(spark, small, batch_clean):
    src = tempfile.mkdtemp(prefix="ledgerlens-lines-")
    lines = T.upload_lines(spark, small)
    for i, part in enumerate(lines.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.write.parquet(f"{src}/part{i}")
        # Each split becomes one file of the landing folder.
    landing = tempfile.mkdtemp(prefix="ledgerlens-landing-")
    for i in range(3):
        spark.read.parquet(f"{src}/part{i}").coalesce(1).write.mode("append").parquet(landing)
    state = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    uploads = T.uploads(spark, small)
    clean_stream.run_clean_stream(spark, landing, uploads, state, files_per_batch=1)
    assert _same(clean_stream.stored_clean(spark, state), batch_clean)
    clean_stream.run_clean_stream(spark, landing, uploads, state, files_per_batch=1)
    assert _same(clean_stream.stored_clean(spark, state), batch_clean)
    clean_stream.run_clean_stream(spark, landing, uploads, state, keep_totals=True, files_per_batch=1)
    got = {r["month"]: r["sales"] for r in clean_stream.latest_totals(spark, state).collect()}
    exp = {r["month"]: r["sales"] for r in jobs.monthly_sales(spark, small).collect()}
    assert got == pytest.approx(exp)


def test_streaming_admission_equals_batch(spark, small):
    got = signup_stream.streaming_signup_admission(spark, small, tempfile.mkdtemp(prefix="ledgerlens-su-"))
    exp = A.admission_decisions(T.signups(spark, small), T.accounts(spark, small))
    assert _same(got, exp)


def test_late_earlier_posts_change_decisions(spark, small):
    """Posts land latest first, one file a micro-batch and in two runs."""
    posts, accounts = T.signups(spark, small), T.accounts(spark, small)
    landing, state = tempfile.mkdtemp(prefix="ledgerlens-posts-"), tempfile.mkdtemp(prefix="ledgerlens-su-")
    middle = posts.agg(F.median(F.unix_seconds(F.col("submitted_at").cast("timestamp")))).first()[0]
    late = F.unix_seconds(F.col("submitted_at").cast("timestamp")) > middle
    for part in (posts.where(late), posts.where(~late)):
        part.repartition(2).write.mode("append").parquet(landing)
        seen = spark.read.parquet(landing)
        for _ in range(2):  # the second run has nothing new
            got = signup_stream.run_admission_stream(spark, landing, accounts, state, files_per_batch=1)
            assert _same(got, A.admission_decisions(seen, accounts))
            added = signup_stream.new_accounts(spark, state)
            admitted = seen.join(got.where("decision = 'admitted'"), "request_id", "left_semi")
            fields = ["email", "mobile", "owner"]
            assert sorted(map(tuple, added.select(fields).collect())) == sorted(map(tuple, admitted.select(fields).collect()))
            assert added.select("id").distinct().count() == added.count()


def test_streaming_admission_without_posts(spark, small):
    folder = tempfile.mkdtemp(prefix="ledgerlens-none-")
    T.signups(spark, small).limit(0).write.parquet(f"{folder}/signups.parquet")
    T.accounts(spark, small).write.parquet(f"{folder}/accounts.parquet")
    assert signup_stream.streaming_signup_admission(spark, folder).count() == 0


def test_report_roundtrip_all_equal(spark, small):
    rows = report.report_write_roundtrip(spark, small, tempfile.mkdtemp(prefix="ledgerlens-rt-")).collect()
    assert len(rows) == 13 * 3
    assert all(r["equal"] for r in rows)
