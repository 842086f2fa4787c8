"""Sign-up admission and account lookups (all rows made up for the test)."""

import datetime

from ledgerlens.operators import accounts as A

SIGNUPS = "request_id bigint, submitted_at timestamp, email string, company string, mobile string, owner string"
ACCOUNTS = "id bigint, email string, company string, mobile string, owner string, created_at timestamp, updated_at timestamp"
T0 = datetime.datetime(2024, 1, 1, 9, 0, 0)


def _signups(spark, rows):
    return spark.createDataFrame(
        [(i + 1, T0 + datetime.timedelta(seconds=i), e, "Co", m, "Own") for i, (e, m) in enumerate(rows)], SIGNUPS
    )


def _accounts(spark):
    return spark.createDataFrame([(1, "Old@example.com", "Co", "0000000001", "Own", T0, None)], ACCOUNTS)


def test_batch_admission_decisions(spark):
    s = _signups(
        spark,
        [
            ("a@example.com", "0000000002"),
            ("B@example.com", "0000000003"),
            ("c@example.com", "12345"),
            ("nope", "x"),
            ("old@example.com", "0000000004"),
            ("d@example.com", "0000000002"),
            ("e@example.com\n", "0000000005"),
            ("f@example.com", "0000000001"),
        ],
    )
    got = {r["request_id"]: r["decision"] for r in A.admission_decisions(s, _accounts(spark)).collect()}
    assert got == {
        1: "admitted",
        2: "invalid_email",
        3: "invalid_mobile",
        4: "invalid_email",
        5: "email_taken",
        6: "duplicate_in_batch",
        7: "invalid_email",
        8: "mobile_taken",
    }


def test_chained_conflicts_refuse_both_later_posts(spark):
    # Post 2 shares the email of 1 and post 3 shares the mobile of 2: only
    # post 1 is the earliest for both of its values.
    s = _signups(spark, [("x@example.com", "1111111111"), ("x@example.com", "2222222222"), ("y@example.com", "2222222222")])
    got = {r["request_id"]: r["decision"] for r in A.admission_decisions(s, _accounts(spark)).collect()}
    assert got == {1: "admitted", 2: "duplicate_in_batch", 3: "duplicate_in_batch"}


def test_lookups(spark):
    s = _signups(spark, [("  OLD@example.com\t", "0000000001"), ("old@example.com", "+91 0000000001")])
    acc = _accounts(spark)
    assert sorted((r["request_id"], r["account_id"]) for r in A.lookup_accounts_by_email(s, acc).collect()) == [(1, 1), (2, 1)]
    assert [(r["request_id"], r["account_id"]) for r in A.lookup_accounts_by_mobile(s, acc).collect()] == [(1, 1)]


def test_count_and_listing(spark):
    acc = _accounts(spark)
    assert A.account_count(acc).first()["total_users"] == 1
    assert A.account_listing(acc).columns == ["id", "email", "company", "mobile", "owner", "created_at"]


def test_admitted_rows_get_new_ids(spark):
    s = _signups(spark, [("a@example.com", "0000000002"), ("b@example.com", "0000000003")])
    d = A.admission_decisions(s, _accounts(spark))
    new = A.admitted_accounts(s, d, 2, T0).collect()
    assert sorted(r["id"] for r in new) == [2, 3]
    assert all(r["updated_at"] is None for r in new)
