"""Batches sent to Python stay small unless the session says otherwise."""

from ledgerlens.llm.common import BATCH_BOUNDS, bound_batches


def test_bounds_fill_only_settings_that_are_unset(spark):
    own = spark.newSession()
    records, size = BATCH_BOUNDS
    own.conf.set(records, "77")
    bound_batches(own)
    assert own.conf.get(records) == "77"
    assert own.conf.get(size) == BATCH_BOUNDS[size]
