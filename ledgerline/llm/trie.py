"""The prefix trie of conversations: which openings they share, and how much text that repeats.

Each conversation is a path from the textless root, one node for each turn.
Two conversations share a node if all turns up to there are equal, in role and
text. A digest of all turns so far names the node.

Most openings are unique after a few turns. A count-min sketch of all digests
never counts too low, so where it says one, a single conversation passes. Such
tails are reported as they are. Only openings that may be shared are dealt out
to be grouped exactly. What a subtree adds up to is credited to the smallest
conversation of each node in it, and each node sums over its own conversations.
So no level waits for the one below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import join_counted
from ledgerline.llm.sketch import counted
from ledgerline.operators.sequence import materialise

ROOT = bytes(16)
#: Ids that are joined into one text before they meet those of other tasks.
IDS = 1 << 16


def openings(turns: DataFrame, key: str, order: str) -> DataFrame:
    """One row per conversation and depth, from 0: the node's digest and its parent's, the turn's length, whether it's the last.

    A conversation's turns pass one by one, as digests; only the latest is held.
    """
    text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    digest = F.unhex(F.md5(F.concat(F.length(text[0]).cast("string"), F.lit(":"), *text)))
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).alias("conv"), F.col(order).alias("turn"), digest.alias("digest"), F.length(text[1]).cast("bigint").alias("chars"))
    kind = rows.schema["conv"].dataType.simpleString()
    names = ["conv", "depth", "node", "parent", "chars", "last"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None  # held back until it is known whether its conversation goes on
        for batch in batches:
            out = []
            for conv, digest, chars in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
                if at is None or at[0] != conv:
                    if at is not None:
                        out.append((*at, True))
                    at = (conv, 0, ROOT, None, 0)
                out.append((*at, False))
                at = (conv, at[1] + 1, hashlib.blake2b(at[2] + digest, digest_size=16).digest(), at[2], chars)
            yield batch_of(out, batch.schema.field(0).type)
        if at is not None:
            yield batch_of([(*at, True)], batch.schema.field(0).type)

    def batch_of(out: list[tuple], conv: pa.DataType) -> pa.RecordBatch:
        types = [conv, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        columns = zip(*out, strict=True) if out else [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows = rows.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "digest")
    return rows.mapInArrow(run, f"conv {kind}, depth bigint, node binary, parent binary, chars bigint, last boolean")


def digests_of_ids(rows: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 of its ``conv`` values in ascending order, joined by commas.

    The ids are first sorted over all tasks and joined into long texts, so that
    few rows per node meet in one task; these are digested one after the other.
    """
    kind = rows.schema["conv"].dataType.simpleString()

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, convs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]]
            starts = [j for a, b in zip(starts, [*starts[1:], len(nodes)], strict=True) for j in range(a, b, IDS)]
            texts = [",".join(map(str, convs[a:b])) for a, b in zip(starts, [*starts[1:], len(nodes)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([nodes[a] for a in starts], pa.binary()), pa.array([convs[a] for a in starts], batch.schema.field(1).type), pa.array(texts, pa.string())], ["node", "first", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if name != node:
                    if node is not None:
                        out.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.string())], ["node", "ends"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()], pa.string())], ["node", "ends"])

    ordered = rows.select("node", "conv").repartitionByRange("node", "conv").sortWithinPartitions("node", "conv")
    texts = ordered.mapInArrow(joined, f"node binary, first {kind}, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digested, "node binary, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """All nodes of the prefix trie of ``turns``, each named by its smallest conversation and its depth.

    ``turns`` has the columns ``role`` and ``text``. NULL counts as empty in both. Turns are taken in
    ``order``, NULL first; equal ones in an order that depends on role and text
    alone, so repeated rows count as repeated turns. Rows without ``key`` belong
    to no conversation and are left out. ``conversations`` may name further ones
    that have no turn; they end at the root. An empty table has no node.

    Returns per node: the smallest conversation, the depth, the parent's
    smallest conversation (NULL for the root), the numbers of conversations,
    children and leaves below (a leaf counts itself), the characters that
    sharing saves in the subtree, and a digest of the ids that end here.
    """
    rows = openings(turns, key, order)
    if conversations is not None:
        named = conversations.select(F.col(key).alias("conv")).where("conv is not null").distinct()
        without = named.join(turns.select(F.col(key).alias("conv")), "conv", "left_anti")
        rows = rows.union(without.select("conv", F.lit(0), F.lit(ROOT), F.lit(None), F.lit(0), F.lit(True)))
    rows = materialise(rows, "conversation-openings")
    often = counted(rows.where("depth > 0").select(F.xxhash64("node")), 2, rows.count())

    @F.pandas_udf("boolean")
    def shared(hashes: pd.Series) -> pd.Series:
        return pd.Series(often(hashes.to_numpy()))

    flags = {"shared": (F.col("depth") == 0) | shared(F.xxhash64("node")), "under": (F.col("depth") == 1) | (F.col("depth") > 1) & shared(F.xxhash64("parent"))}
    rows = materialise(rows.withColumns(flags), "screened-openings")
    tails, common = rows.where("not shared"), rows.where("shared")

    nodes = common.groupBy("node").agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("members"), *[F.max(c).alias(c) for c in ("depth", "parent", "chars", "under")])
    nodes = materialise(nodes, "shared-nodes")
    children = nodes.where("under").select("parent").union(tails.where("under").select("parent"))
    children = children.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    nodes = materialise(nodes.join(children, "node", "left").fillna(0, ["children"]), "parents")

    # Along each conversation, add up from its end what the nodes that it stands for contribute.
    none, zero = F.lit(None).cast("binary").alias("node"), F.lit(0).cast("bigint")
    steps = common.select("conv", "depth", "node", zero.alias("saved"), zero.alias("leaves"))
    steps = steps.union(nodes.select("conv", "depth", none, (F.col("members") - 1) * F.col("chars"), (F.col("children") == 0).cast("bigint")))
    steps = steps.union(tails.where("last").select("conv", "depth", none, zero, F.lit(1).cast("bigint")))
    below = Window.partitionBy("conv").orderBy(F.col("depth").desc())
    steps = steps.select("node", *[F.sum(c).over(below).alias(c) for c in ("saved", "leaves")]).where("node is not null")
    sums = steps.groupBy("node").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))

    nothing = hashlib.sha256(b"").hexdigest()
    ends = digests_of_ids(common.where("last"))
    nodes = nodes.join(sums, "node").join(ends, "node", "left").fillna(nothing, ["ends"])
    columns = ["conv", "depth", "parent", "under", "members", "children", "leaves", "saved", "ends"]
    own = F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(nothing)
    one = F.lit(1).cast("bigint")
    tails = tails.select("conv", "depth", "parent", "under", one, (~F.col("last")).cast("bigint"), one, zero, own).toDF(*columns)
    found = materialise(nodes.select(*columns).union(tails), "trie-nodes")

    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("above"), F.col("children").alias("n")).where("n > 0")
    alone = found.where("not under").withColumn("above", F.when(F.col("depth") > 0, F.col("conv")))
    found = alone.unionByName(join_counted(found.where("under"), materialise(above, "nodes-above"), "parent").drop("n"))
    return found.select(
        F.col("conv").alias(key),
        "depth",
        F.col("above").alias(f"parent_{key}"),
        F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )
