"""Persistent tables: merges, restartable incremental loads and partition refresh."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.contracts import CUSTOMERS, ORDERS
from ledgerline.plans import tables, versions
from ledgerline.plans.commerce import Commerce
from tests import golden


def _spread_over_files(spark, contract, rows, files=3):
    """The rows landed over several files, one day apart (made up for the test)."""
    frames = []
    for f in range(files):
        part = [r for i, r in enumerate(rows) if i % files == f]
        if part:
            frames.append(golden.landed(spark, contract, part, golden.LOADED + dt.timedelta(days=f)).withColumn(
                "source_file", F.concat(F.col("source_file"), F.lit(f"-{f}"))
            ))
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out


def _feeds(spark):
    feeds = golden.golden_feeds(spark)
    feeds[ORDERS.table] = _spread_over_files(spark, ORDERS, golden.ORDER_ROWS)
    feeds[CUSTOMERS.table] = _spread_over_files(spark, CUSTOMERS, golden.CUSTOMER_ROWS + [
        ("C2", "15/03/2023", "Ghana", "GOLD", "c2@example.com"),
    ])
    return Commerce(spark, "", feeds)


def _partition_files(path):
    out = {}
    for d, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(d, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_histories_merge_again_without_a_change(spark, tmp_path):
    c = _feeds(spark)
    table = versions.customer_history_table(c, str(tmp_path / "history"))
    want, files = {tuple(r) for r in versions.customer_history_scd2(c).collect()}, _partition_files(table.path)
    assert {tuple(r) for r in table.read().select(*versions.HISTORY_COLUMNS).collect()} == want
    versions.merge_customer_history(table, versions.normalised_arrivals(c, CUSTOMERS))
    assert _partition_files(table.path) == files


def test_orphans_shuffle_order_ids_once(spark):
    plan = _feeds(spark).orphaned_lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 3


def test_lines_are_shuffled_once_for_the_fact(spark):
    plan = _feeds(spark).joined_items._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(item_id" not in plan
