"""Timestamps without a zone as whole microseconds, so that no session's zone or daylight saving time changes them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_micros(column: str) -> Column:
    """Microseconds from 1970 to a timestamp without a zone, read off its date and clock."""
    at = F.col(column)
    minutes = (F.unix_date(at.cast("date")).cast("bigint") * 24 + F.hour(at)) * 60 + F.minute(at)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("bigint")


def micros_ntz(column: str) -> Column:
    """The timestamp without a zone at as many microseconds from 1970."""
    seconds = f"CAST({column} AS DECIMAL(18, 0)) / 1000000"
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST({seconds} AS DECIMAL(18, 6)))")
