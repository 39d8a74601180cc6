"""Measures over aggregated frames: trailing counts, shares, rates and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import ratio
from ledgerline.operators.relations import join_null_safe


def trailing_count(
    df: DataFrame,
    entity: str,
    day: str,
    days_back: int,
    name: str,
) -> DataFrame:
    """Add, per row, how many rows of its entity fall from ``days_back`` days before its day through its day.

    The count covers ``days_back + 1`` calendar dates and includes the row
    itself and same-day rows. Rows with a NULL day count the entity's NULL-day
    rows. The window runs over one row per (entity, day), so a hot entity costs
    at most one row per distinct day, not one per order.
    """
    daily = df.groupBy(entity, day).agg(F.count(F.lit(1)).alias("_day_rows"))
    w = Window.partitionBy(entity).orderBy(F.unix_date(F.col(day))).rangeBetween(-days_back, 0)
    daily = daily.withColumn(name, F.sum("_day_rows").over(w).cast("bigint")).drop("_day_rows")
    return join_null_safe(df, daily, [entity, day])


def share_of_total(
    df: DataFrame,
    group: Sequence[str],
    part: str,
    measure: str,
    total_name: str,
    share_name: str,
    places: int = 6,
    round_total: bool = True,
) -> DataFrame:
    """Add each row's group total of ``measure`` and its share of it.

    ``df`` holds one row per (group, part), already aggregated, so the group
    window sorts only a handful of rows per group.
    """
    total = F.sum(measure).over(Window.partitionBy(*group))
    if round_total:
        total = F.round(total, 2).cast("decimal(18,2)")
    return df.withColumn(total_name, total).withColumn(share_name, ratio(F.col(measure), F.col(total_name), places))


def incidence_rate(
    members: DataFrame,
    group: Sequence[str],
    unit: str,
    events: DataFrame,
    total_name: str = "total_orders",
    hit_name: str = "returned_orders",
    rate_name: str = "return_rate",
) -> DataFrame:
    """Per group: distinct units, those with at least one event, and their ratio.

    ``members`` pairs groups with units (such as category with order id);
    ``events`` carries the unit column of each event. Each (group, unit) pair
    and each event unit are de-duplicated once, so several events on a unit
    count once and no count-distinct ``Expand`` is planned.
    """
    pairs = members.select(*group, unit).distinct()
    hits = events.select(unit).where(F.col(unit).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    flagged = pairs.join(hits, unit, "left")
    return (
        flagged.groupBy(*group)
        .agg(
            F.count(F.col(unit)).alias(total_name),
            F.count_if(F.coalesce(F.col("_hit"), F.lit(False)) & F.col(unit).isNotNull()).alias(hit_name),
        )
        .withColumn(rate_name, ratio(F.col(hit_name), F.col(total_name)))
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k and one merge."""
    return df.orderBy(*order).limit(k)
