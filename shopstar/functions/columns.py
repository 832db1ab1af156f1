"""Column helpers that the built-in functions do not provide directly.

Every helper takes and returns ``Column`` objects built from
``pyspark.sql.functions`` only, so expressions stay inside whole-stage code
generation and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict text form of every change time and order time in the file drops.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Drop date embedded in a file name such as orders_2024-10-01.csv.
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"
MONEY = "decimal(18,2)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(value) -> Column:
    """A zone-free timestamp literal of a Python datetime (or its text).

    Built from text, so neither the Python process's zone nor the session's
    zone can shift it.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


# ---------------------------------------------------------------- calendar

def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd key of a date."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_number(d: Column | str) -> Column:
    """Sunday-start week of the year in which 1 January is always week 1.

    Not ISO: a year can reach week 54 (for example 2028-12-31).
    """
    d = col_(d)
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def day_name(d: Column | str) -> Column:
    """Full English day name, such as Sunday."""
    return F.date_format(col_(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name, such as January."""
    return F.date_format(col_(d), "MMMM")


def year_month(d: Column | str) -> Column:
    """yyyy-MM label of a date or timestamp."""
    return F.date_format(col_(d), "yyyy-MM")


# ------------------------------------------------------------------ money

def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for non-negative decimals, as decimal(38,0).

    ``a - pmod(a, b)`` is an exact multiple of b, so the division is exact and
    no intermediate rounding of the quotient can cross an integer boundary.
    """
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def ratio_round(num: Column, den: Column, scale: int = 2, out: str = MONEY) -> Column:
    """num / den rounded half away from zero to ``scale`` places, exactly.

    NULL when either side is NULL or den is 0.
    """
    k = 10 ** scale
    an, ad = F.abs(num), F.abs(den)
    q = _floor_div(an * (2 * k) + ad, ad * 2)
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (q * sign).cast("decimal(38,0)") / F.lit(k)
    return F.when(den.isNull() | num.isNull() | (den == 0), F.lit(None)).otherwise(value).cast(out)


def money_mean(total: Column | str, n: Column | str) -> Column:
    """Mean of amounts given their exact sum and count, rounded to cents.

    Spark's decimal ``avg`` rounds to six places first, so casting it to cents
    can round twice; this keeps the sum exact and rounds once.
    """
    return ratio_round(col_(total), col_(n).cast("decimal(20,0)"), 2, MONEY)


def round_money(c: Column | str, out: str = MONEY) -> Column:
    """Round a decimal half away from zero to cents."""
    return F.round(col_(c), 2).cast(out)


def format_money(c: Column | str) -> Column:
    """Money as text with comma thousands separators and two decimals.

    The value is rounded to cents first, so the formatter never has to round.
    """
    c = col_(c)
    return F.format_number(F.round(c, 2), 2)


def plain_money(c: Column | str) -> Column:
    """Money as plain text with exactly two decimals and no separators."""
    return F.round(col_(c), 2).cast("decimal(38,2)").cast("string")


# ------------------------------------------------------------------- text

def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space, last name."""
    return F.concat(col_(first), F.lit(" "), col_(last))


# White space removed around text fields: space, tab, line feed, vertical tab,
# form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trim surrounding white space; an empty result becomes NULL."""
    t = strip_ws(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def normalize_key(c: Column | str) -> Column:
    """Trimmed, lower-cased text for case-insensitive matching."""
    return F.lower(strip_ws(c))


def date_from_key(k: Column | str) -> Column:
    """The date of an integer yyyyMMdd key."""
    k = col_(k)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor((k % 10000) / 100).cast("int"), (k % 100).cast("int"))


def key_year_month(k: Column | str) -> Column:
    """yyyy-MM label of an integer yyyyMMdd key, without building a date."""
    k = col_(k)
    return F.format_string("%04d-%02d", F.floor(k / 10000).cast("int"), F.floor((k % 10000) / 100).cast("int"))


# --------------------------------------------------------------- parsing

def parse_timestamp(c: Column | str, cleaned: bool = False) -> Column:
    """Timestamp from text in exactly the form yyyy-MM-dd HH:mm:ss, else NULL.

    The result has no time zone, so parsing never depends on the session zone.
    ``cleaned`` says the text is already trimmed, which saves a second trim.
    """
    t = col_(c) if cleaned else strip_ws(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_bigint(c: Column | str, cleaned: bool = False) -> Column:
    return (col_(c) if cleaned else blank_to_null(c)).try_cast("bigint")


def parse_int(c: Column | str, cleaned: bool = False) -> Column:
    return (col_(c) if cleaned else blank_to_null(c)).try_cast("int")


def parse_money(c: Column | str, out: str = "decimal(10,2)", cleaned: bool = False) -> Column:
    """A decimal number rounded half away from zero to cents, NULL if it does not parse."""
    t = col_(c) if cleaned else blank_to_null(c)
    return F.round(t.try_cast("decimal(38,18)"), 2).try_cast(out)


def file_drop_date(file_name: Column | str) -> Column:
    """The yyyy-MM-dd drop date embedded in a drop file name."""
    s = F.regexp_extract(col_(file_name), FILE_DATE_PATTERN, 1)
    return F.when(s != "", s.try_cast("date"))
