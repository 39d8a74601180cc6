"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and holds the vectors within a cap around it. The
directions are a product code: one random direction in each half of the space.
So the filters nearest to a vector are decoded from the scores of the two small
codes, without trying every combination. Every vector lies in the same number
of filters, so none is left with too few. Vectors that are close share some;
within a filter all are compared exactly. The caps shrink as the table grows,
so that few unrelated vectors share one, and each vector lies in more of them,
so that close ones still share as many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import forest, in_blocks, lookup, whole_groups
from ledgerline.operators.graph import components
from ledgerline.operators.sequence import materialise


def cap_height(size: int, share: float) -> float:
    """The least cosine with its direction in a cap that covers ``share`` of the sphere in ``size`` dimensions."""
    cosines = np.linspace(1, -1, 200_001)
    weight = np.cumsum((1 - cosines**2) ** ((max(size, 3) - 3) / 2))
    return float(cosines[np.searchsorted(weight, share * weight[-1])])


def near_share(size: int, height: float, cosine: float) -> float:
    """Of the caps of that height that hold a vector, the share that also holds one at ``cosine`` to it."""
    cosine = min(cosine, 0.999)
    own = np.linspace(height, 1, 2001)[:-1]
    weight = (1 - own**2) ** ((max(size, 3) - 3) / 2)
    across = np.linspace(-1, 1, 20_001)
    tail = np.cumsum((1 - across**2) ** ((max(size - 1, 3) - 3) / 2))[::-1]
    needed = (height - cosine * own) / np.sqrt((1 - cosine**2) * (1 - own**2))
    return float((weight * np.interp(needed, across, tail / tail[0])).sum() / weight.sum())


class CapFilters:
    """Filters for ``count`` unit vectors of ``size`` dimensions; two at ``cosine`` share about ``shared`` of them."""

    def __init__(self, size: int, count: int, cosine: float = 0.95, shared: int = 30, seed: int = 5):
        share = 1 / max(count, 1000)  # of unrelated vectors in a cap
        self.caps = math.ceil(shared / near_share(size, cap_height(size, share), cosine))
        self.words = math.ceil(math.sqrt(self.caps / share))
        random = np.random.default_rng([seed, size])
        # A random rotation first, so that the halves don't depend on how dimensions are ordered.
        self.turn = np.linalg.qr(random.standard_normal((size, size)))[0]
        self.half = max(1, size // 2)
        codes = [random.standard_normal((self.words, n)) for n in (self.half, size - self.half)]
        self.codes = [c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12) for c in codes]
        # The best pairs by rank: one at ranks i and j is outdone by (i + 1) (j + 1) - 1 others.
        most = min(self.caps, self.words)
        self.ranks = np.array([(i, j) for i in range(most) for j in range(min(self.caps // (i + 1), most))]).T

    def decode(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each unit vector the ``caps`` filters nearest to it, ascending."""
        out, (i, j) = [], self.ranks
        for first in range(0, len(vectors), 256):
            turned = vectors[first : first + 256] @ self.turn
            best = []
            for half, code in zip((turned[:, : self.half], turned[:, self.half :]), self.codes, strict=True):
                scores = half @ code.T
                top = np.argpartition(-scores, min(self.caps, self.words) - 1, axis=1)[:, : self.caps]
                top = np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable"), 1)
                best.append((top, np.take_along_axis(scores, top, 1)))
            (left, a), (right, b) = best
            nearest = np.argpartition(-(a[:, i] + b[:, j]), self.caps - 1, axis=1)[:, : self.caps]
            out += list(np.sort(np.take_along_axis(left[:, i] * self.words + right[:, j], nearest, 1), axis=1))
        return out


def _unit(column: pa.Array, size: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = np.asarray(values.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _index(vectors: DataFrame, count: int, size: int, least_cosine: float) -> DataFrame:
    """(cap, id, vector, copies, caps): one row for each filter that a vector lies in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = CapFilters(size, count, least_cosine)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                caps = filters.decode(_unit(part.column("vector"), size))
                times = np.repeat(np.arange(part.num_rows), [len(c) for c in caps])
                rows = part.take(pa.array(times))
                lists = pa.array([c.tobytes() for c in caps], pa.binary()).take(pa.array(times))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(caps).astype(np.int64)), *rows.columns, lists], ["cap", *part.schema.names, "caps"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"cap bigint, id {kind}, vector {vectors.schema['vector'].dataType.simpleString()}, copies bigint, caps binary")


def _compare(index: DataFrame, size: int, least_cosine: float) -> DataFrame:
    """Rows (a, b, links): partial numbers of links of ``a``, with b NULL, and pairs that connect what is linked.

    Two vectors meet in every filter that they share. Their link counts in the
    first of those only, and in one pair of blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, ["cap"]):
            vectors, ids, copies = _unit(table["vector"], size), table["id"].to_numpy(), table["copies"].to_numpy()
            cap, low, high, mine = (table[c].to_numpy() for c in ("cap", "low", "high", "mine"))
            caps, a, b, n = table["caps"], [], [], []
            for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                own = vectors[start:end]
                near = own @ own.T >= least_cosine
                np.fill_diagonal(near, False)
                if low[start] != high[start]:
                    near &= mine[start:end, None] != mine[None, start:end]
                if not near.any():
                    continue
                pairs = start + forest(near)
                linked = np.flatnonzero(near.any(axis=1))
                near, members = near[np.ix_(linked, linked)], start + linked
                earlier = [np.frombuffer(caps[i].as_py(), np.int64) for i in members.tolist()]
                earlier = [c[: np.searchsorted(c, cap[start])] for c in earlier]
                values, column, times = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
                has = np.zeros((len(members), len(values)), np.float32)
                has[np.repeat(np.arange(len(members)), [len(c) for c in earlier]), column] = 1
                has = has[:, times > 1]
                first = near & (has @ has.T == 0)
                a += [ids[pairs[:, 0]], ids[members]]
                b += [ids[pairs[:, 1]], ids[members]]
                n += [np.zeros(len(pairs), np.int64), first @ copies[members]]
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b, n)], ["a", "b", "links"])

    kind = index.schema["id"].dataType.simpleString()
    return in_blocks(index, ["cap"], "id").mapInArrow(run, f"a {kind}, b {kind}, links bigint")


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least_cosine: float = 0.95) -> DataFrame:
    """Per row of ``rows`` the number of vectors linked to it, and the smallest key reachable by links.

    Vectors are linked if their cosine, in double precision, is at least
    ``least_cosine``. Those that are NULL, zero, or hold a NULL or non-finite
    component, link with nothing. Only vectors of one length are compared.
    Equal vectors are grouped before and count as many. ``key`` must be an
    integer; repeated keys are separate vectors, and share a component.
    """
    # Single-precision components travel as such; the cosines are computed in double precision.
    kind = rows.schema[vector].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    whole = rows.select(F.col(key).alias("id"), F.col(vector).cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    named = materialise(whole.select("id", F.when(sound, F.sha2(F.to_json(F.struct("vector")), 256)).alias("same"), F.when(sound, F.col("vector")).alias("vector")), "vectors")
    copies = named.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("id"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    copies = materialise(copies, "distinct-vectors")
    found = None
    for size, count in sorted(copies.groupBy(F.size("vector")).count().collect()):
        alike = _index(copies.where(F.size("vector") == size).select("id", "vector", "copies"), count, size, least_cosine)
        part = materialise(_compare(alike, size, least_cosine), "vector-links")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return whole.select(F.col("id").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    degrees = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("others"))
    roots = components(found.where("a <> b").select("a", "b").distinct()).withColumnRenamed("node", "id")
    least = roots.groupBy("root").agg(F.min("id").alias("least"))
    classes = copies.select("same", "id", "copies").join(degrees, "id", "left").join(roots.join(least, "root").select("id", "least"), "id", "left")
    links = F.coalesce("others", F.lit(0)) + F.col("copies") - 1
    classes = materialise(classes.select("same", links.alias("n_links"), F.coalesce("least", "id").alias("component_id")), "vector-classes")
    out = lookup(named.select("id", "same"), classes, ["same"], spread="id")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
