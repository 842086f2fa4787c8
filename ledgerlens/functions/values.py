"""Lenient parsing of the text cells of uploaded files.

Uploaded values are text as typed.  Parsing never fails a job: a cell that
does not read as the expected type becomes null and the line is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that mean "no value", matched against the whole cell exactly (case and
# spaces count).  These are the default missing-value markers of common
# spreadsheet and data-frame tools.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Exact money type: 18 integer digits and 6 decimals.  Sums of this type do
# not depend on the order of addition, so results are partition-independent.
MONEY = "decimal(24,6)"

# A plain decimal number: optional sign, digits, optional point and fraction,
# optional exponent.  Thousands separators, currency signs, '%' and words are
# not numbers.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Dates: ISO 'yyyy-MM-dd' with an optional ' HH:mm:ss' or 'THH:mm:ss', or
# month-first 'M/d/yyyy' with an optional ' HH:mm:ss'.
# Year 0 does not exist.
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


# Characters removed around a cell before parsing: white space of the ASCII range.
_SPACE = " \t\n\r\f\u000b"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(_SPACE))


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """The quotient of two decimals of at most six places, rounded half up once.

    Null where the denominator is 0.  Spark's own decimal division rounds the
    quotient, so rounding that again could lift it twice.
    """
    top, bottom = ((F.abs(c) * F.lit(1_000_000)).cast("decimal(38,0)") for c in (numerator, denominator))
    units = F.call_function("div", top * F.lit(2 * 10**places) + bottom, bottom * F.lit(2)).cast("decimal(20,0)")
    signed = F.when((numerator < 0) != (denominator < 0), -units).otherwise(units)
    return F.when(denominator != 0, (signed / F.lit(10**places)).cast(f"decimal(24,{places})"))


def null_if_token(c: Column) -> Column:
    """Null when the cell is null or one of :data:`NULL_TOKENS`."""
    return F.when(~c.isin(NULL_TOKENS), c)


def is_missing(c: Column) -> Column:
    """True when the cell is null or a missing-value token."""
    return c.isNull() | c.isin(NULL_TOKENS)


def parse_money(c: Column) -> Column:
    """Text to ``decimal(24,6)``, rounded half up; null unless the trimmed
    text is a plain finite decimal number (or too large for the type)."""
    return parse_trimmed_money(strip_space(c))


def parse_trimmed_money(s: Column) -> Column:
    """:func:`parse_money` of text already stripped of surrounding space."""
    return F.when(s.rlike(_NUMBER), s.try_cast(MONEY))


def parse_order_date(c: Column) -> Column:
    """Text to ``timestamp_ntz``: ISO first, then month-first; impossible
    dates and any other text give null.  The time of day is kept.

    The shape is checked by one regular expression per form; slash dates are
    then put in ISO order, so that one cast reads both forms.  That keeps the code
    Spark generates for a line short enough for the JVM to compile.
    """
    return parse_trimmed_order_date(strip_space(c))


def parse_trimmed_order_date(s: Column, day_first: Column | None = None) -> Column:
    """:func:`parse_order_date` of text already stripped of surrounding
    space.  Where ``day_first`` is true, slash dates read 'd/M/yyyy'."""
    date_part = F.substring_index(s, " ", 1)
    month, day = F.split_part(date_part, F.lit("/"), F.lit(1)), F.split_part(date_part, F.lit("/"), F.lit(2))
    if day_first is not None:
        month, day = F.when(day_first, day).otherwise(month), F.when(day_first, month).otherwise(day)
    year_and_time = F.split_part(s, F.lit("/"), F.lit(3))
    us = F.concat_ws("-", F.substring(year_and_time, 1, 4), month, F.concat(day, F.substring(year_and_time, 5, 9)))
    return F.when(s.rlike(_ISO_DATE), s).when(s.rlike(_US_DATE), us).try_cast("timestamp_ntz")


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round half away from zero.  Decimals round exactly; doubles go through
    ``floor(|x| * 10^p + 0.5) / 10^p`` with the sign put back."""
    scale = float(10**places)
    return F.signum(c) * F.floor(F.abs(c) * scale + 0.5) / scale


def money_round(c: Column, places: int = 2) -> Column:
    """Round an exact decimal half up (Spark's decimal rounding) and return a
    double."""
    return F.round(c, places).cast("double")
