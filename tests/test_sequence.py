"""Distributed positions, dense ranks and previous rows equal their window versions.

Rows are built here with NULL groups, NULL and tied order values, and a hot
group holding most rows.
"""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.sequence import dense_ranks, positions, previous_row


def _rows(spark, parts):
    data = []
    for i in range(400):
        g = "hot" if i % 3 else (None if i % 7 == 0 else f"g{i % 5}")
        v = None if i % 11 == 0 else (i * 37) % 23
        data.append((g, v, f"id{i:04d}"))
    return spark.createDataFrame(data, "g string, v int, id string").repartition(parts)


def test_positions_equal_row_number(spark):
    for parts in (1, 3, 8):
        df = _rows(spark, parts)
        order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
        got = positions(df, ["g"], order, name="pos", size_name="n")
        want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order))).withColumn(
            "n", F.count(F.lit(1)).over(Window.partitionBy("g"))
        )
        cols = ["g", "v", "id", "pos", "n"]
        assert got.count() == want.count()
        assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_global_positions(spark):
    df = _rows(spark, 4)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = positions(df, [], order, name="pos", size_name="n")
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order))).withColumn("n", F.lit(400))
    assert got.select("id", "pos", "n").exceptAll(want.select("id", "pos", "n")).count() == 0


def test_dense_ranks_equal_window(spark):
    df = _rows(spark, 5).withColumn("extra", F.col("id"))
    dup = df.union(df.where(F.col("v") == 3))
    got = dense_ranks(dup, ["g"], ["v", "id"], [True, False], name="r")
    want = dup.withColumn(
        "r", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("id").asc()))
    )
    cols = ["g", "v", "id", "extra", "r"]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_previous_row_equals_lag(spark):
    for parts in (1, 6):
        df = _rows(spark, parts)
        order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
        got = previous_row(df, ["g"], order, ["id", "v"])
        w = Window.partitionBy("g").orderBy(*order)
        want = df.withColumn("previous_id", F.lag("id").over(w)).withColumn("previous_v", F.lag("v").over(w))
        cols = ["g", "v", "id", "previous_id", "previous_v"]
        assert got.count() == want.count()
        assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
