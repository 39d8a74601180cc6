"""The conversation trie against plain grouping of all openings. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import sketch, trie
from ledgerline.llm.trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, node string"


def plain_trie(paths: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children[node]), sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def compared(spark, paths, **options):
    rows = [(c, i, r or None, t or None, 1, "x") for c, path in paths.items() for i, (r, t) in enumerate(path)]
    random.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids, **options).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(paths)


def test_equals_plain_grouping(spark, monkeypatch):
    random.seed(2)
    monkeypatch.setattr(trie, "IDS", 3)
    turn = lambda d: (["user", "assistant"][d % 2], random.choice(["hi", "hi", "", "é😀", "x" * 5000]))
    paths = {random.randint(-50, 10**6): [turn(d) for d in range(random.randint(0, 6))] for _ in range(150)}
    paths |= {10**7 + i: [("user", "hello"), ("assistant", f"answer {i}")] for i in range(60)}
    paths |= {10**8 + i: [("user", "same")] * 4 for i in range(20)}
    compared(spark, paths)


def test_a_crowded_sketch_changes_nothing(spark, monkeypatch):
    def crowded(*args):
        reached = sketch.counted(*args)
        reached.bits |= np.random.default_rng(1).integers(0, 256, len(reached.bits), np.uint8) | np.uint8(0b10101010)
        return reached

    monkeypatch.setattr(trie, "counted", crowded)
    random.seed(3)
    paths = {i: [("user", f"{i} {d}") for d in range(random.randint(1, 9))] for i in range(80)}
    compared(spark, paths)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a", 1, "x"), (1, 2, None, None, 1, "x"), (1, 2, None, None, 1, "x"), (None, 1, "user", "lost", 1, "x")]
    turns = spark.createDataFrame(rows, TURNS)
    assert sorted(r["depth"] for r in prefix_trie(turns).collect()) == [0, 1, 2, 3]
    assert prefix_trie(turns.limit(0)).collect() == []


def test_sketch_never_misses(spark):
    hashes = spark.range(20_000).select(F.xxhash64((F.col("id") % 7000).cast("string")).alias("h"))
    often = sketch.counted(hashes, 3, 7000)
    values = hashes.distinct().toPandas()["h"].to_numpy()
    counts = {r["h"]: r["count"] for r in hashes.groupBy("h").count().collect()}
    said = dict(zip(values.tolist(), often(values).tolist(), strict=True))
    assert all(said[h] for h, n in counts.items() if n >= 3)
    assert sum(said[h] for h, n in counts.items() if n < 3) < 200
