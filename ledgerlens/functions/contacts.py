"""Format checks of the contact fields of a sign-up form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email as the sign-up form accepts it: ASCII lower case only.  '\z' anchors at
# the very end, so a trailing line break fails too.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"

# Mobile: exactly ten ASCII digits.
MOBILE_PATTERN = r"^[0-9]{10}\z"


def valid_email(c: Column) -> Column:
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def valid_mobile(c: Column) -> Column:
    return F.coalesce(c.rlike(MOBILE_PATTERN), F.lit(False))


def email_key(c: Column) -> Column:
    """Case-insensitive comparison key of an email."""
    return F.lower(c)


def posted_email_key(c: Column) -> Column:
    """Key of a posted email as the reset form reads it: surrounding white
    space removed, then lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
