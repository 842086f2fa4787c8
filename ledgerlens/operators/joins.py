"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import broadcast_row_limit


def fits_broadcast(small: DataFrame) -> bool:
    """True when ``small`` has at most the configured number of rows.

    The check reads at most ``limit + 1`` rows, so it stays cheap however
    large the side turns out to be.
    """
    limit = broadcast_row_limit(small.sparkSession)
    return small.limit(limit + 1).count() <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its row
    count is within the limit.  Beyond it the join shuffles both sides and
    adaptive execution splits skewed keys of ``big``."""
    if fits_broadcast(small):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A large table arrives in many file splits and is returned unchanged; a
    small one stored as a single row group would otherwise run every step
    before the first shuffle in one task.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row summary to every row of ``df`` (the
    summary is one row, so broadcasting it is bounded)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")
