"""Admit sign-up posts continuously as they arrive.

'Earliest' means earliest by submitted_at, then request_id, whatever the arrival
order.  The state store keeps the earliest post of each email and of each mobile, so a
micro-batch touches only the contacts that it brings.  A post that isn't the earliest
can never become it, so the stream writes verdicts that only ever turn from admitted
to refused: an earlier post that arrives late adds a refusal of the one it displaces.
"""

from __future__ import annotations

import datetime
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.config import run_folder
from ledgerlens.operators.accounts import screened_signups
from ledgerlens.plans.accounts_jobs import ACCOUNT_COLUMNS
from ledgerlens.sources import tables as T

VERDICTS = "request_id bigint, decision string"
EARLIEST = "submitted_at string, request_id bigint"
REPEATED = "duplicate_in_batch"

# Code in this module runs inside Python workers; ship it by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _verdicts(contact: tuple, posts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Refuse all posts of one email or mobile but the earliest so far."""
    first = tuple(state.get) if state.exists else None
    for pdf in posts:
        order = list(zip(pdf["submitted_at"], (int(i) for i in pdf["request_id"]), strict=True))
        earliest = min(order)
        refused = [i for at, i in order if (at, i) != earliest]
        if first is None or earliest < first:
            admitted, displaced = [earliest[1]], [] if first is None else [first[1]]
            first = earliest
        else:
            admitted, displaced = [], [] if earliest == first else [earliest[1]]
        refused += displaced
        yield pd.DataFrame({"request_id": admitted + refused, "decision": ["admitted"] * len(admitted) + [REPEATED] * len(refused)})
    state.update(first)


def admission_verdicts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """A stream of ``(request_id, decision)``; a post is admitted if all of its are."""
    screened = screened_signups(posts, accounts)
    refused = screened.where("reason is not null").select("request_id", F.col("reason").alias("decision"))
    contacts = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("contact")) for kind, c in [("email", "ekey"), ("mobile", "mobile")]])
    # Text of fixed width sorts like the time itself.
    at = F.coalesce(F.date_format("submitted_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(""))
    claims = screened.where("reason is null").select("request_id", at.alias("submitted_at"), F.inline(contacts))
    decided = claims.groupBy("kind", "contact").applyInPandasWithState(_verdicts, VERDICTS, EARLIEST, "append", GroupStateTimeout.NoTimeout)
    return refused.unionByName(decided)


def latest_decisions(spark: SparkSession, state: str) -> DataFrame:
    """The decision on every post seen so far."""
    verdicts = T.read_if_stored(spark, f"{state}/verdicts")
    if verdicts is None:
        return spark.createDataFrame([], VERDICTS)
    refusal = F.max(F.when(F.col("decision") != "admitted", F.col("decision")))
    return verdicts.groupBy("request_id").agg(F.coalesce(refusal, F.lit("admitted")).alias("decision"))


def new_accounts(spark: SparkSession, state: str) -> DataFrame | None:
    """The accounts of admitted posts, to be read beside the account table."""
    changes = T.read_if_stored(spark, f"{state}/new_accounts")
    if changes is None:
        return None
    held = changes.groupBy("id").agg(F.sum("change").alias("held")).where("held > 0")
    latest = changes.where("change > 0").dropDuplicates(["id"])
    return latest.join(held, "id", "left_semi").select(*ACCOUNT_COLUMNS)


def append_new_accounts(posts: DataFrame, accounts: DataFrame, state: str, now: datetime.datetime | None = None) -> None:
    """Append the accounts of newly admitted posts, fields exactly as posted.

    Nothing stored is written again.  The account of a post that an earlier one has
    displaced since is taken back by a row with ``change`` -1.  Ids follow the request
    ids above the largest id in use, so they stay the same in every run.
    """
    spark = posts.sparkSession
    largest = accounts.agg(F.max("id")).first()[0] or 0
    created = now or datetime.datetime.now(datetime.UTC).replace(tzinfo=None, microsecond=0)
    admitted = latest_decisions(spark, state).where("decision = 'admitted'")
    rows = posts.join(admitted, "request_id", "left_semi").select(
        (F.col("request_id") + F.lit(int(largest) + 1)).alias("id"),
        "email",
        "company",
        "mobile",
        "owner",
        F.lit(created).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    changes = rows.withColumn("change", F.lit(1))
    before = new_accounts(spark, state)
    if before is not None:
        displaced = before.join(rows, "id", "left_anti").withColumn("change", F.lit(-1))
        changes = changes.join(before, "id", "left_anti").unionByName(displaced)
    if not changes.isEmpty():
        changes.write.mode("append").parquet(f"{state}/new_accounts")


def run_admission_stream(spark: SparkSession, source: str, accounts: DataFrame, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Decide all posts available under ``source``, append the new accounts, and return
    the decisions.  Calling again with the same ``state`` goes on after the last
    micro-batch; ``accounts`` is the table as it stood before the stream."""
    query = (
        admission_verdicts(T.read_stream(spark, source, files_per_batch), accounts)
        .writeStream.format("parquet")
        .option("path", f"{state}/verdicts")
        .option("checkpointLocation", f"{state}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    append_new_accounts(spark.read.parquet(source), accounts, state)
    return latest_decisions(spark, state)


def streaming_signup_admission(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or run_folder(spark, "streaming_signup_admission")
    return run_admission_stream(spark, T.table_path(tables_dir, "signups"), T.accounts(spark, tables_dir), state)
