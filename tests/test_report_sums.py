"""Stored sums after loads and withdrawals equal sums over the clean rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.clean import dated, drop_repeats, typed_lines, with_calendar
from ledgerlens.plans import report_sums
from ledgerlens.plans.load import withdraw_uploads
from ledgerlens.plans.report_sums import GROUP, current_sums, load_sums, maintained_report_sums, withdraw_sums
from ledgerlens.sources import tables as T


def recomputed(clean):
    money = [F.coalesce(F.sum(m), F.lit(0)).cast("decimal(34,6)") for m in ("sales", "profit")]
    return sorted(map(tuple, clean.groupBy(*GROUP).agg(F.count("*"), *money).collect()), key=repr)


def rows(sums):
    return sorted(map(tuple, sums.collect()), key=repr)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_sums_equal_those_of_the_remaining_rows(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert rows(maintained_report_sums(spark, folder)) == recomputed(withdraw_uploads(spark, folder))


def test_batches_repeats_and_stops_change_nothing(spark, small):
    typed = dated(typed_lines(T.upload_lines(spark, small), T.uploads(spark, small)))
    # The second upload holds the lines of the first, too.
    ids = [r[0] for r in typed.select("upload_id").distinct().orderBy("upload_id").limit(4).collect()]
    shared = typed.where(F.col("upload_id") == ids[0]).withColumn("upload_id", F.lit(ids[1]))
    typed = typed.where(F.col("upload_id").isin(ids)).unionByName(shared)

    def of(*chosen):
        return typed.where(F.col("upload_id").isin(*chosen))

    def expected(*chosen):
        return recomputed(with_calendar(drop_repeats(of(*chosen))))

    state = tempfile.mkdtemp()
    assert rows(withdraw_sums(state, of(ids[0]))) == []
    assert rows(load_sums(state, of(*ids[:2]))) == expected(*ids[:2])
    assert rows(load_sums(state, of(*ids))) == expected(*ids)
    # A run that stopped before its commit left digests behind.
    left = spark.read.parquet(f"{state}/holdings").withColumn("batch", F.lit("batch-stopped")).withColumn("change", F.lit(5).cast("long"))
    left.write.mode("append").partitionBy("batch", "month").parquet(f"{state}/holdings")
    assert rows(withdraw_sums(state, of(ids[0]))) == expected(*ids[1:])
    assert rows(withdraw_sums(state, of(ids[0]))) == expected(*ids[1:])
    withdraw_sums(state, of(*ids))
    assert rows(current_sums(spark, state)) == []
    assert rows(load_sums(state, of(ids[2]))) == expected(ids[2])


def test_a_month_of_a_change_is_stored_in_one_file(spark, small, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if every task had much to write
    maintained_report_sums(session, small, str(tmp_path))
    folders = list((tmp_path / "holdings").glob("batch=*/month=*"))
    assert folders and all(len(list(folder.glob("*.parquet"))) == 1 for folder in folders)


def test_a_change_looks_up_the_last_one_once_and_sorts_no_lines(spark, small, tmp_path, monkeypatch):
    typed = dated(typed_lines(T.upload_lines(spark, small), T.uploads(spark, small)))
    assert "SortAggregate" not in report_sums._held(typed)._jdf.queryExecution().executedPlan().toString()
    lookups = []
    monkeypatch.setattr(report_sums, "_last_batch", lambda commits, found=report_sums._last_batch: lookups.append(1) or found(commits))
    sums = load_sums(str(tmp_path), typed)
    assert len(lookups) == 1
    assert rows(sums) == recomputed(with_calendar(drop_repeats(typed)))
