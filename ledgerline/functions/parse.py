"""Strict parsing of feed text into dates and numbers.

Feeds deliver every business value as text. A value either parses under the
strict rules below or it is invalid; nothing is guessed. All parsing goes
through ``try_*`` functions so that bad text yields NULL instead of raising,
whatever the session's ANSI setting and however Catalyst orders evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order: ISO year-month-day, then
# day-first with slashes. Four-digit years and two-digit months and days only.
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),
)

# A plain decimal number: optional sign, digits, optionally a point and digits.
# NaN, Infinity, exponents, thousands separators and currency signs never match.
DECIMAL_TEXT = r"^[+-]?[0-9]+([.][0-9]+)?\z"

# A whole number: optional sign and digits, optionally a point and only zeros.
WHOLE_TEXT = r"^[+-]?[0-9]+([.]0+)?\z"


def blank(c: Column) -> Column:
    """True when the value is NULL, empty, or only spaces."""
    return c.isNull() | (F.trim(c) == "")


def parse_date(c: Column) -> Column:
    """Parse text as a date under the accepted layouts; anything else is NULL.

    The text must match a layout exactly (no surrounding spaces, no time part)
    and name a real calendar day.
    """
    return F.coalesce(*[F.when(c.rlike(rx), F.try_to_date(c, fmt)) for rx, fmt in DATE_LAYOUTS])


def invalid_date(c: Column) -> Column:
    """True when the value is present but is not a valid date."""
    return ~blank(c) & parse_date(c).isNull()


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Type trimmed decimal text as DECIMAL(precision, scale), rounding half-up.

    Blank or malformed text, and numbers too large for the type, give NULL.
    """
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def to_whole(c: Column) -> Column:
    """Type trimmed whole-number text as INT; '2.0' is 2, '2.7' is NULL.

    Values outside the 32-bit range give NULL.
    """
    t = F.trim(c)
    return F.when(t.rlike(WHOLE_TEXT), F.regexp_replace(t, r"[.]0+$", "").try_cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
