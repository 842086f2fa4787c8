import unicodedata
from collections import defaultdict
from datetime import datetime

import pytest

from ledgerlens.operators.contact_clashes import clash_groups, clashes, compared_contacts
from ledgerlens.plans import jobs
from ledgerlens.sources import tables as T

COLUMNS = ["field", "source", "id", "first_source", "first_id", "members"]


def same(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text.rstrip(" ")) if unicodedata.category(c)[0] != "M")
    return plain.lower()


def expected(accounts, signups):
    groups = defaultdict(list)
    first_accounts = sorted(accounts, key=lambda r: r["id"])
    then_signups = sorted(signups, key=lambda r: (r["submitted_at"], r["request_id"]))
    for source, key, rows in (("account", "id", first_accounts), ("signup", "request_id", then_signups)):
        for r in rows:
            for field in ("email", "mobile"):
                if r[field] is not None:
                    groups[field, same(r[field])].append((source, r[key]))
    return sorted((field, *row, *rows[0], len(rows)) for (field, _), rows in groups.items() if len(rows) > 1 for row in rows)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_clashes_of_stored_tables(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    found = jobs.account_store_clashes(spark, d)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == expected(T.accounts(spark, d).collect(), T.signups(spark, d).collect())


def test_what_counts_as_the_same(spark):
    at = datetime(2024, 1, 1)
    # Contacts made up for the test.
    accounts = spark.createDataFrame(
        [(2, "JOSE@shop.test", "0123"), (1, "straße@shop.test", None), (3, "\tanna@shop.test", "")], "id long, email string, mobile string"
    )
    signups = spark.createDataFrame(
        [
            (9, at, "José@shop.test ", ""),
            (8, at, "José@shop.test", "0123  "),
            (7, at, "strasse@shop.test", " 0123"),
            (6, at, "anna@shop.test", "0123\n"),
            (5, at, "ANNA@shop.test", None),
        ],
        "request_id long, submitted_at timestamp, email string, mobile string",
    )
    contacts = compared_contacts(accounts, signups)
    assert sorted(map(tuple, clashes(contacts, clash_groups(contacts)).collect())) == [
        ("email", "account", 2, "account", 2, 3),
        ("email", "signup", 5, "signup", 5, 2),
        ("email", "signup", 6, "signup", 5, 2),
        ("email", "signup", 8, "account", 2, 3),
        ("email", "signup", 9, "account", 2, 3),
        ("mobile", "account", 2, "account", 2, 2),
        ("mobile", "account", 3, "account", 3, 2),
        ("mobile", "signup", 8, "account", 2, 2),
        ("mobile", "signup", 9, "account", 3, 2),
    ]
    assert clash_groups(compared_contacts(accounts.where("false"), signups.where("false"))).count() == 0
