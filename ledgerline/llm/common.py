"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sequence import materialise

#: A lookup table of at most this many narrow rows is sent to every executor.
BROADCAST_ROWS = 100_000
#: Shares that a lookup key's rows are split into when the table is larger.
SHARES = 24


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str], spread: str) -> DataFrame:
    """Left-join ``rows`` with ``table``, which has one narrow row per key; NULL keys match.

    ``table`` should be written already, as it is counted first. Small tables
    are broadcast. For larger ones each key's rows are dealt over SHARES tasks
    by a hash of the column ``spread``, so that a key holding a third of all
    rows doesn't meet in one task.
    """
    renamed = table.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        renamed = F.broadcast(renamed)
    else:
        rows = rows.withColumn("_share", F.pmod(F.xxhash64(spread), F.lit(SHARES)).cast("int"))
        renamed = renamed.withColumn("_table_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
        on.append(F.col("_share") == F.col("_table_share"))
    joined = rows.join(renamed, on, "left")
    return joined.drop(*[f"_key_{k}" for k in keys], "_share", "_table_share")


def join_counted(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with ``table``, which has one row per key and in ``n`` how many of ``rows`` hold it.

    Keys that over a thousandth of all rows hold are fewer than a thousand, so
    they are sent to every executor; only the others' rows are dealt out by key.
    ``table`` should be written already. The result keeps ``n``.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(table.where(F.col("n") * 1000 > total))
    others = rows.join(frequent, key, "left_anti").join(table.where(F.col("n") * 1000 <= total), key)
    return rows.join(frequent, key).unionByName(others)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and each text's first offset, plus the end; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    all_bytes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return all_bytes[at[0] : at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's texts hold about ``most_bytes``; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, at = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


#: Members of a group that are compared with each other in one go.
BLOCK = 2048


def in_blocks(index: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """Deal out the rows of ``index`` that share their keys with others, so that all pairs can be compared.

    Large groups are cut into blocks, and each row goes to every pair of blocks
    that its own is in: (``low``, ``high``), with ``mine`` for its own. No task
    holds more than two blocks of a group at once. Rows come sorted by group.
    If ``index`` has a column ``_n``, that is each group's number of rows.
    """
    if "_n" not in index.columns:
        shared = materialise(index.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "shared-keys")
        index = index.join(shared, list(keys))
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    rows = index.withColumns({"_blocks": blocks, "mine": F.pmod(F.xxhash64(member), blocks).cast("int")})
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    rows = rows.withColumns({"low": F.least("mine", "_other"), "high": F.greatest("mine", "_other")}).drop("_n", "_blocks", "_other")
    group = [*keys, "low", "high"]
    return rows.repartition(*group).sortWithinPartitions(*group, "mine")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from sorted batches, with the rows where groups begin, and the number of rows."""

    def borders(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows - 1, bool)
        for name in (*keys, "low", "high"):
            values = table[name].to_numpy()
            new |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        at = borders(table)
        held = table.slice(at[-2])
        if len(at) > 2:
            yield table.slice(0, at[-2]), at[:-1]
    if held is not None:
        yield held, borders(held)


def forest(near: np.ndarray) -> np.ndarray:
    """Pairs that connect all that a symmetric matrix of links connects: one less than nodes, for each component."""
    free, out = np.ones(len(near), bool), []
    for root in np.flatnonzero(near.any(axis=1)).tolist():
        if not free[root]:
            continue
        free[root], queue = False, [root]
        while queue:
            x = queue.pop()
            found = np.flatnonzero(near[x] & free).tolist()
            free[found] = False
            queue += found
            out += [(x, y) for y in found]
    return np.array(out, np.int64).reshape(-1, 2)
