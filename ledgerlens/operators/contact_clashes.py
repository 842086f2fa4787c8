"""Accounts and sign-ups that the account database would take for the same.

The database compares texts without regard to case, accents and trailing spaces,
so contacts that differ as stored texts can still break its unique keys.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _plain_lower(texts: pd.Series) -> pd.Series:
    def plain(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")).lower()

    return texts.map(plain, na_action="ignore")


def compared_text(text: Column) -> Column:
    """What the database compares: no trailing spaces, accents or upper case.

    Only texts beyond ASCII, which can carry accents, are sent to Python.
    """
    trimmed = F.rtrim(text)
    simple = trimmed.rlike(r"\A[\x00-\x7F]*\z")
    return F.when(simple, F.lower(trimmed)).otherwise(_plain_lower(F.when(~simple, trimmed)))


def compared_contacts(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """One row per account or sign-up and contact field, with the text compared and
    the ``place`` in the order in which the database would take the rows.

    A missing contact clashes with nothing, so it has no row.
    """
    never = F.lit(None).cast("timestamp")
    rows = [
        accounts.select(F.lit("account").alias("source"), "id", "email", "mobile", never.alias("at")),
        signups.select(F.lit("signup").alias("source"), F.col("request_id").alias("id"), "email", "mobile", F.col("submitted_at").cast("timestamp").alias("at")),
    ]
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in ("email", "mobile")])
    each = rows[0].unionByName(rows[1]).select("source", "id", "at", F.inline(fields))
    # 'account' sorts before 'signup', and accounts, which have no time, by id.
    place = F.struct("source", "at", "id").alias("place")
    return each.where(F.col("text").isNotNull()).select("field", compared_text(F.col("text")).alias("text"), place)


def clash_groups(contacts: DataFrame) -> DataFrame:
    """Each text that several rows share: its first row and the number of rows."""
    groups = contacts.groupBy("field", "text").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("members"))
    return groups.where("members > 1")


def clashes(contacts: DataFrame, groups: DataFrame) -> DataFrame:
    """Every member of every group.

    Both sides are stored tables, which adaptive execution can split where one text,
    such as an empty mobile number, is on a large share of the rows.
    """
    return contacts.join(groups, ["field", "text"]).select(
        "field",
        F.col("place.source").alias("source"),
        F.col("place.id").alias("id"),
        F.col("first.source").alias("first_source"),
        F.col("first.id").alias("first_id"),
        "members",
    )
