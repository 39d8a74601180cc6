"""Relational building blocks: lookups, orphans, grain reduction, latest versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition equating ``cols`` of both sides, NULL matching NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL keys match each other; keys appear once."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(r[f"_r_{c}"])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def lookup(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join a dimension on ``key``; facts without a match keep NULL attributes.

    The join strategy is left to Spark: with adaptive execution a dimension
    found small at run time is broadcast, a large one is sort-merge joined,
    and a skewed key on the fact side is split across tasks.
    """
    return facts.join(dimension, key, "left")


def parts(df: DataFrame) -> int:
    """The number of parts that large tables are dealt out to, ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each value of ``keys`` in one task, in as many tasks as the session states.

    With a stated number, tasks aren't merged until each has some 64 MB of compressed
    rows, which take more than a gigabyte of memory while they are compared and sorted.
    """
    return df.repartition(parts(df), *keys)


def orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Children whose ``key`` matches no parent, key column first."""
    rest = [c for c in children.columns if c != key]
    return children.join(parents.select(key), key, "left_anti").select(key, *rest)


def reduce_to_grain(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the least row of ``columns`` in listed order, NULLs first.

    A struct minimum is a partial aggregate, so a key repeated on many rows is
    reduced inside each map task before the shuffle.
    """
    rest = [c for c in columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*rest)).alias("_least"))
        .select(key, *[F.col(f"_least.{c}").alias(c) for c in rest])
    )


def latest_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row greatest by ``order``, with ``columns``.

    ``order`` must identify rows (such as load time, file and line). Optionally
    counts the key's rows as ``count_as``. One partial aggregate, no window.
    """
    payload = [c for c in columns if c != key and c not in order]
    aggs = [F.max(F.struct(*order, *payload)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_latest.{c}").alias(c) for c in list(order) + payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
