"""Bulk checks of the sign-up posts and the account table.

The sign-up form admits one post at a time; here a whole batch is decided at
once with joins and aggregates.  Taken values are found with semi joins
against the accounts; repeats within the batch with a min aggregate per
email and per mobile, matched back by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.contacts import email_key, posted_email_key, valid_email, valid_mobile
from ledgerlens.operators.joins import with_one_row

DECISIONS = ["admitted", "invalid_email", "invalid_mobile", "email_taken", "mobile_taken", "duplicate_in_batch"]

PUBLIC_COLUMNS = ["id", "email", "company", "mobile", "owner", "created_at"]


def validate_contacts(signups: DataFrame) -> DataFrame:
    """Per post: 'invalid_email', else 'invalid_mobile', else null."""
    reason = F.when(~valid_email(F.col("email")), "invalid_email").when(~valid_mobile(F.col("mobile")), "invalid_mobile")
    return signups.select("request_id", reason.alias("reason"))


def screened_signups(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each post with the ``reason`` that it's refused for by itself: its format, or a
    contact that an account holds.  Works on streams too."""
    reason = F.when(~valid_email(F.col("email")), "invalid_email").when(~valid_mobile(F.col("mobile")), "invalid_mobile")
    checked = signups.select("request_id", "submitted_at", email_key(F.col("email")).alias("ekey"), "mobile", reason.alias("format_reason"))
    emails = accounts.select(email_key(F.col("email")).alias("ekey")).distinct().withColumn("e_taken", F.lit(True))
    mobiles = accounts.select("mobile").distinct().withColumn("m_taken", F.lit(True))
    taken = F.when(F.col("e_taken"), "email_taken").when(F.col("m_taken"), "mobile_taken")
    known = checked.join(emails, "ekey", "left").join(mobiles, "mobile", "left")
    return known.select("request_id", "submitted_at", "ekey", "mobile", F.coalesce("format_reason", taken).alias("reason"))


def _with_reasons(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    checked = signups.select(
        "request_id",
        "submitted_at",
        "email",
        "mobile",
        F.when(~valid_email(F.col("email")), "invalid_email")
        .when(~valid_mobile(F.col("mobile")), "invalid_mobile")
        .alias("format_reason"),
        email_key(F.col("email")).alias("ekey"),
    )
    taken_emails = accounts.select(email_key(F.col("email")).alias("ekey")).distinct().withColumn("e_taken", F.lit(True))
    taken_mobiles = accounts.select("mobile").distinct().withColumn("m_taken", F.lit(True))
    # Junk contacts repeat often, so posts that fail the format check stay out of the joins.
    malformed = checked.where(F.col("format_reason").isNotNull()).select("request_id", F.col("format_reason").alias("reason"))
    valid = checked.where(F.col("format_reason").isNull())
    j = valid.join(taken_emails, "ekey", "left").join(taken_mobiles, "mobile", "left")
    reason = F.when(F.col("e_taken"), "email_taken").when(F.col("m_taken"), "mobile_taken")
    staged = j.withColumn("reason", reason)
    order = F.struct("submitted_at", "request_id")
    cands = staged.where(F.col("reason").isNull())
    first_e = cands.groupBy("ekey").agg(F.min(order).alias("first_e"))
    first_m = cands.groupBy("mobile").agg(F.min(order).alias("first_m"))
    c = cands.join(first_e, "ekey").join(first_m, "mobile")
    earliest = (F.col("first_e") == order) & (F.col("first_m") == order)
    decided = c.select("request_id", F.when(~earliest, F.lit("duplicate_in_batch")).alias("reason"))
    refused = staged.where(F.col("reason").isNotNull()).select("request_id", "reason")
    return malformed.unionByName(refused).unionByName(decided)


def admit_unique(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per post: its format failure, else 'email_taken' (ignoring case),
    'mobile_taken', 'duplicate_in_batch' (not the earliest candidate for both
    its email and its mobile, by submitted_at then request_id), else null."""
    return _with_reasons(signups, accounts)


def admission_decisions(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per post: the refusal reason, or 'admitted'."""
    r = _with_reasons(signups, accounts)
    return r.select("request_id", F.coalesce("reason", F.lit("admitted")).alias("decision"))


def signup_reject_summary(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    return admission_decisions(signups, accounts).groupBy("decision").agg(F.count(F.lit(1)).alias("signups"))


def admitted_accounts(signups: DataFrame, decisions: DataFrame, first_id: int, created_at) -> DataFrame:
    """New account rows for the admitted posts, fields exactly as posted.

    New ids are ``first_id + request_id - min(request_id)`` over the batch:
    unique because request ids are, and above every existing id when
    ``first_id`` is; no ordering of the whole batch in one task is needed.
    """
    adm = signups.join(decisions.where(F.col("decision") == "admitted").select("request_id"), "request_id", "left_semi")
    base = signups.agg(F.min("request_id").alias("base"))
    return with_one_row(adm, base).select(
        (F.lit(first_id) + F.col("request_id") - F.col("base")).cast("long").alias("id"),
        "email",
        "company",
        "mobile",
        "owner",
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )


def lookup_accounts_by_email(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account behind each posted email: trimmed and lower-cased on the
    post's side, lower-cased on the account's side."""
    keys = signups.select("request_id", posted_email_key(F.col("email")).alias("k"))
    acc = accounts.select(F.col("id").alias("account_id"), email_key(F.col("email")).alias("k"))
    return keys.join(acc, "k").select("request_id", "account_id")


def lookup_accounts_by_mobile(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account behind each posted mobile, compared exactly."""
    acc = accounts.select(F.col("id").alias("account_id"), "mobile")
    return signups.select("request_id", "mobile").join(acc, "mobile").select("request_id", "account_id")


def account_count(accounts: DataFrame) -> DataFrame:
    return accounts.agg(F.count(F.lit(1)).alias("total_users"))


def account_listing(accounts: DataFrame) -> DataFrame:
    """Public fields of every account; no secret column is listed."""
    return accounts.select(*PUBLIC_COLUMNS).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))


# SQL twins of the account jobs, over tables named accounts and signups.
ACCOUNT_COUNT_SQL = "SELECT count(*) AS total_users FROM accounts"

ACCOUNT_LISTING_SQL = "SELECT id, email, company, mobile, owner, CAST(created_at AS TIMESTAMP) AS created_at FROM accounts"

VALIDATE_CONTACTS_SQL = r"""
SELECT request_id,
       CASE WHEN NOT coalesce(regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}'), false) THEN 'invalid_email'
            WHEN NOT coalesce(regexp_full_match(mobile, '[0-9]{10}'), false) THEN 'invalid_mobile'
       END AS reason
FROM signups
"""

LOOKUP_BY_MOBILE_SQL = """
SELECT s.request_id, a.id AS account_id FROM signups s JOIN accounts a ON a.mobile = s.mobile
"""

LOOKUP_BY_EMAIL_SQL = r"""
SELECT s.request_id, a.id AS account_id
FROM signups s JOIN accounts a
  ON lower(a.email) = lower(regexp_replace(s.email, '^\s+|\s+$', '', 'g'))
"""

ADMIT_UNIQUE_SQL = VALIDATE_CONTACTS_SQL.join(["WITH v AS (", """),
staged AS (
  SELECT s.request_id, s.submitted_at, lower(s.email) AS ekey, s.mobile,
         CASE WHEN v.reason IS NOT NULL THEN v.reason
              WHEN lower(s.email) IN (SELECT lower(email) FROM accounts) THEN 'email_taken'
              WHEN s.mobile IN (SELECT mobile FROM accounts) THEN 'mobile_taken'
         END AS reason
  FROM signups s JOIN v USING (request_id)
),
cands AS (
  SELECT *,
         row_number() OVER (PARTITION BY ekey ORDER BY submitted_at, request_id) AS re,
         row_number() OVER (PARTITION BY mobile ORDER BY submitted_at, request_id) AS rm
  FROM staged WHERE reason IS NULL
)
SELECT request_id, reason FROM staged WHERE reason IS NOT NULL
UNION ALL
SELECT request_id, CASE WHEN re = 1 AND rm = 1 THEN NULL ELSE 'duplicate_in_batch' END FROM cands
"""])

SIGNUP_REJECT_SUMMARY_SQL = (
    "SELECT coalesce(reason, 'admitted') AS decision, count(*) AS signups FROM ("
    + ADMIT_UNIQUE_SQL
    + ") GROUP BY 1"
)
