"""Scalar column expressions.

Everything here is a composition of Spark built-ins, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "norm_key", "clean_text", "strip_blanks", "WHITESPACE", "date_key", "key_to_date", "month_key", "round_exact_half_even",
    "decimal_comma", "shortest_decimal_comma", "convert_money", "is_missing", "VALID_FROM_FIRST",
    "VALID_TO_OPEN", "WATERMARK_FLOOR", "BASE_CURRENCY", "ts_literal",
]

# Validity bounds of a first version and of an open version, and the date a key
# with no loaded facts is fetched from.
VALID_FROM_FIRST = "1900-01-01 00:00:00"
VALID_TO_OPEN = "9999-12-31 23:59:59.997"
WATERMARK_FLOOR = "2002-01-01"
BASE_CURRENCY = "PLN"


def ts_literal(text: str) -> Column:
    """A timestamp without time zone from its ISO text."""
    return F.lit(text).cast("timestamp_ntz")


# Characters removed from both ends when a value is trimmed: space, tab, line feed,
# carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_blanks(c) -> Column:
    """Value with white space removed from both ends (null stays null)."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def norm_key(c) -> Column:
    """Identifier as the warehouse compares it: trimmed and upper-cased."""
    return F.upper(strip_blanks(c))


def clean_text(c) -> Column:
    """Free text as stored: trimmed, with null taken as ''."""
    return F.coalesce(strip_blanks(c), F.lit(""))


def date_key(d) -> Column:
    """Date to its integer yyyyMMdd key."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(d) -> Column:
    """Date or timestamp to its integer yyyyMM month key."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 100 + F.month(d)).cast("int")


def key_to_date(k) -> Column:
    """Integer yyyyMMdd key back to a date (null if it names no date)."""
    k = F.col(k) if isinstance(k, str) else k
    return F.try_to_date(k.cast("string"), "yyyyMMdd")


def is_missing(c) -> Column:
    """True for null and for NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def round_exact_half_even(c, places: int = 2, dtype: str = "decimal(19,4)") -> Column:
    """Round a double's exact binary value half to even.

    ``format_number`` formats through java.text.DecimalFormat, which rounds the
    exact binary value of the double with HALF_EVEN (2.675 -> 2.67, 0.125 -> 0.12),
    unlike casting to decimal, which rounds the shortest decimal text.  NaN,
    infinities and null give null.

    Formatting is slow and only decides near a tie.  The product with 10**places is off by less
    than 0.0001 for values within the bound below, so elsewhere its nearest integer is exact.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.format_number(c, places), ",", "")
    exact = F.when(c.isNotNull() & ~F.isnan(c), text.try_cast(dtype))
    scaled = c * F.lit(float(10 ** places))
    clear = (F.abs(c) < F.lit(float(10 ** (11 - places)))) & (F.abs(scaled - F.floor(scaled) - F.lit(0.5)) > F.lit(0.001))
    nearest = F.rint(scaled).cast("long").cast("decimal(12,0)") * F.lit(Decimal(1).scaleb(-places))
    return F.when(clear, nearest.try_cast(dtype)).otherwise(exact)


def decimal_comma(c) -> Column:
    """Decimal text with a comma as the decimal separator ('' for null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.translate(c.cast("string"), ".", ","), F.lit(""))


def shortest_decimal_comma(c) -> Column:
    """Decimal in its shortest form with at least one decimal, comma separated (4.5000 -> '4,5')."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c.cast("string"), "0+$", "")
    with_digit = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.translate(with_digit, ".", ",")


def convert_money(amount, rate, dtype: str = "decimal(19,4)") -> Column:
    """Amount times rate, rounded half away from zero to two places, as money; null if ``dtype`` cannot hold it."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    rate = F.col(rate) if isinstance(rate, str) else rate
    return F.round(amount * rate, 2).try_cast(dtype)
