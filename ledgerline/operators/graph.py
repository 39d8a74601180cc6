"""Connected components, in a number of rounds that grows with the logarithm of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sequence import materialise


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (columns ``a`` and ``b``), a node that stands for its component.

    Returns (node, root), with one row per node that has an edge to another.
    In each round every node joins the neighbour that comes first in an order
    drawn anew for the round, or stays itself; nodes that were joined are the
    next round's graph, at most about half as many. The choices are then
    followed back. A round is a written table, so lineage stays short.
    """
    choices, turn = [], 0
    while True:
        edges = edges.where("a <> b").select("a", "b")
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        drawn = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("draw"), F.col(c).alias("node"))
        first = both.groupBy("a").agg(F.min(drawn("b")).alias("best"))
        first = first.select(F.col("a").alias("node"), F.least(drawn("a"), "best")["node"].alias("next"))
        first = materialise(first, "component-choices")
        if first.isEmpty():
            break
        choices.append(first)
        step = first.select(F.col("node").alias("a"), F.col("next").alias("_a"))
        moved = edges.join(step, "a").select(F.col("_a").alias("a"), "b")
        moved = moved.join(first.select(F.col("node").alias("b"), F.col("next").alias("_b")), "b").select("a", F.col("_b").alias("b"))
        edges = materialise(moved.where("a <> b").distinct(), "component-edges")
        turn += 1
    if not choices:
        return first.select("node", F.col("next").alias("root"))
    roots = choices.pop().select("node", F.col("next").alias("root"))
    while choices:
        later = roots.select(F.col("node").alias("next"), "root")
        roots = choices.pop().join(later, "next", "left").select("node", F.coalesce("root", "next").alias("root"))
        roots = materialise(roots, "component-roots")
    return roots


def entity_components(entities: DataFrame, links: DataFrame, entity: str, attribute: str) -> DataFrame:
    """Label every entity with the least entity id of its component, linked transitively by shared attribute values.

    ``entities`` holds the column ``entity``; ``links`` pairs ``entity`` with
    ``attribute``, both text. Returns (entity, component), one row per entity.
    """
    # Entities and attribute values are both nodes; a first letter tells them apart.
    edges = links.select(F.concat(F.lit("e"), entity).alias("a"), F.concat(F.lit("v"), attribute).alias("b")).distinct()
    roots = components(materialise(edges, "entity-links"))
    named = roots.where(F.col("node").startswith("e")).select(F.expr("substring(node, 2)").alias(entity), "root")
    least = named.groupBy("root").agg(F.min(entity).alias("component"))
    labels = named.join(least, "root").select(entity, "component")
    return entities.select(entity).distinct().join(labels, entity, "left").select(entity, F.coalesce("component", entity).alias("component"))
