"""Money and ratio arithmetic in exact decimals.

Amounts are DECIMAL(18,2). Spark's ``round`` on decimals rounds half-up (away
from zero), so results never depend on binary floating-point error or on the
order in which partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def round_money(c: Column) -> Column:
    """Round to cents, half-up, as DECIMAL(18,2); NULL if it does not fit."""
    return F.round(c, 2).try_cast(MONEY)


def net_amount(total: Column, discount_pct: Column) -> Column:
    """total × (100 − discount_pct) / 100, rounded half-up to cents."""
    return round_money(total * (F.lit(100) - discount_pct) / F.lit(100))


def ratio(numerator: Column, denominator: Column, places: int = 6) -> Column:
    """numerator / denominator rounded half-up to ``places``, as DOUBLE.

    The quotient is rounded once, by whole-number division. A zero or NULL
    denominator gives NULL.
    """

    cents = lambda c: (c.cast("decimal(20,2)") * 100).cast("decimal(22,0)")
    num, den = cents(numerator), F.abs(cents(denominator))
    twice = F.abs(num) * F.lit(2 * 10**places).cast("decimal(10,0)") + den
    units = F.call_function("div", twice, F.nullif(den * 2, F.lit(0).cast("decimal(22,0)")))
    sign = F.when((num < 0) != (denominator < 0), -1).otherwise(1)
    return sign * units / F.lit(float(10**places))
