"""Order-dependent measures without sending a whole group to one task.

A window partitioned by a key sorts each key's rows in a single task, so one
hot key (a guest account, a country) can hold a third of the data in one task.
These operators instead sort the whole frame with a range-partitioned global
sort, which spreads even a single group across many tasks, tag each row with
its partition and position inside the partition, and derive positions within
groups from per-partition counts, a table bounded by the number of partitions
times the groups each partition touches.

The tagged frame is written once as a table in the session's shared
checkpoint folder and read back, which cuts the lineage: the partition tags
both branches read are the same, even when a task is retried on another
executor, and the input is computed only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.relations import join_null_safe
from ledgerline.sources.feeds import shared_dir

_LOCAL_BITS = 33


def materialise(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder, in folders by ``partition_by``, and read it back."""
    path = shared_dir(df.sparkSession, purpose)
    if not partition_by:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _tagged(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    sort = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    rid = F.monotonically_increasing_id()
    path = shared_dir(df.sparkSession, "sequence")
    df.orderBy(*sort).withColumn("_rid", rid).write.parquet(path)
    tagged = df.sparkSession.read.parquet(path)
    return tagged.withColumns(
        {
            "_part": F.shiftright("_rid", _LOCAL_BITS),
            "_local": F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )


def positions(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "position",
    size_name: str | None = None,
) -> DataFrame:
    """Add the 1-based row number of each row within its group, in ``order_by``.

    Equal to ``row_number()`` over the window, provided ``order_by`` orders the
    rows of a group totally. Optionally adds the group's row count.
    """
    tagged = _tagged(df, partition_by, order_by)
    spans = tagged.groupBy("_part", *partition_by).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_span_rows")
    )
    # A group spans at most every partition, so these windows sort at most
    # one row per partition per group.
    by_part = Window.partitionBy(*partition_by).orderBy("_part") if partition_by else Window.orderBy("_part")
    spans = spans.withColumn(
        "_before",
        F.coalesce(F.sum("_span_rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if size_name:
        whole = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy(F.lit(0))
        spans = spans.withColumn(size_name, F.sum("_span_rows").over(whole))
    out = join_null_safe(tagged, spans, ["_part", *partition_by])
    out = out.withColumn(name, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
    return out.drop("_rid", "_part", "_local", "_first", "_span_rows", "_before")


def running_totals(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """Add ``running_<value>`` and ``total_<value>`` for each of ``values``: sums up to each row and over its group.

    Equal to ``sum`` over the window and over the whole group, provided
    ``order_by`` orders the rows of a group totally. A window sorts only the
    rows of a group that one range of the global sort holds.
    """
    tagged = _tagged(df, partition_by, order_by)
    spans = tagged.groupBy("_part", *partition_by).agg(*[F.sum(v).alias(f"_span_{v}") for v in values])
    group = Window.partitionBy(*partition_by)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_part",
        *partition_by,
        *[F.coalesce(F.sum(f"_span_{v}").over(before), F.lit(0)).alias(f"_before_{v}") for v in values],
        *[F.sum(f"_span_{v}").over(group).alias(f"total_{v}") for v in values],
    )
    inside = Window.partitionBy("_part", *partition_by).orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    summed = tagged.withColumns({f"running_{v}": F.sum(v).over(inside) for v in values})
    out = join_null_safe(summed, spans, ["_part", *partition_by])
    out = out.withColumns({f"running_{v}": F.col(f"running_{v}") + F.col(f"_before_{v}") for v in values})
    return out.drop("_rid", "_part", "_local", *[f"_before_{v}" for v in values])


def dense_ranks(
    df: DataFrame,
    partition_by: Sequence[str],
    order_cols: Sequence[str],
    descending: Sequence[bool],
    name: str = "rank",
) -> DataFrame:
    """Add ``dense_rank()`` within groups, ordering by ``order_cols``.

    Rows equal in the group and every order column share a rank. NULLs sort
    first when ascending and last when descending. The input is materialised
    once, since it is read both to find the distinct keys and to attach ranks.
    """
    keys = list(partition_by) + list(order_cols)
    df = materialise(df, "ranked-input")
    distinct = df.select(*keys).distinct()
    order = [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first() for c, d in zip(order_cols, descending)]
    ranked = positions(distinct, partition_by, order, name=name)
    return join_null_safe(df, ranked, keys).withColumn(name, F.col(name).cast("int"))


def previous_row(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    carry: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``carry`` columns of the row just before each row within its group.

    Equal to ``lag(c)`` over the window for each carried column; NULL for a
    group's first row. The previous row of a partition's first row is the last
    row of the nearest earlier non-empty partition, looked up in a table with
    one row per partition.
    """
    tagged = _tagged(df, partition_by, order_by)
    lasts = tagged.groupBy("_part").agg(F.max("_rid").alias("_last_rid"))
    lasts = lasts.withColumn("_prev_last", F.lag("_last_rid").over(Window.orderBy("_part")))
    tagged = tagged.join(F.broadcast(lasts.select("_part", "_prev_last")), "_part", "left")
    tagged = tagged.withColumn(
        "_prev_rid", F.when(F.col("_local") > 0, F.col("_rid") - 1).otherwise(F.col("_prev_last"))
    )
    prev = tagged.select(
        F.col("_rid").alias("_prev_rid"),
        *[F.col(c).alias(f"_pg_{c}") for c in partition_by],
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )
    out = tagged.join(prev, "_prev_rid", "left")
    same = F.lit(True)
    for c in partition_by:
        same = same & F.col(c).eqNullSafe(F.col(f"_pg_{c}"))
    out = out.withColumns({f"{prefix}{c}": F.when(same, F.col(f"{prefix}{c}")) for c in carry})
    return out.drop("_rid", "_part", "_local", "_prev_last", "_prev_rid", *[f"_pg_{c}" for c in partition_by])
