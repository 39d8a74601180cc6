"""Record versions: latest state per key, change histories and merges.

Feeds re-send records: a later file can carry a changed version under the
same key. These operators order a key's rows by arrival (load time, file,
line), fold them into the latest state, or cut them into validity intervals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.relations import dealt, latest_by_key
from ledgerline.operators.sequence import previous_row


def changes(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Rows that open a new version: a key's first row, or one whose ``values`` differ from the previous row's.

    NULL equals NULL. Adds ``_prev_<value>`` columns (NULL on a key's first
    row) and ``_first`` (true on a key's first row). The previous row is found
    with a distributed sort, so a key with very many rows is not sent to one
    task.
    """
    prev = previous_row(
        df.withColumn("_present", F.lit(True)),
        [key],
        [F.col(c).asc() for c in order],
        ["_present", *values],
        prefix="_prev_",
    )
    differs = F.lit(False)
    for v in values:
        differs = differs | ~F.col(v).eqNullSafe(F.col(f"_prev_{v}"))
    first = F.col("_prev__present").isNull()
    return prev.where(first | differs).withColumn("_first", first).drop("_present", "_prev__present")


def history(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    valid_from: str = "loaded_at",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Validity intervals per key: version, values, valid_from, valid_to, is_current.

    The window here runs over version-opening rows only, which change far less
    often than rows arrive. ``carry`` keeps more columns of each opening row.
    """
    opened = changes(df, key, order, values)
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    out = opened.select(
        key,
        F.row_number().over(w).cast("int").alias("version"),
        *values,
        F.col(valid_from).alias("valid_from"),
        F.lead(valid_from).over(w).alias("valid_to"),
        *carry,
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def latest(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], count_as: str | None = None) -> DataFrame:
    """The latest row per key by ``order``; see :func:`latest_by_key`.

    Most keys have few versions, so rows are dealt out by key first instead of
    being sorted and compared where they are read, which takes memory and saves little.
    """
    return latest_by_key(dealt(df, key), key, order, values, count_as=count_as)
