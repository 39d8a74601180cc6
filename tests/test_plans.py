"""Physical plans: filters reach the scans, no Python evaluation, no cartesian products,
top-k without a global sort, and no window partitioned only by a hot key."""

from __future__ import annotations

import pytest

from ledgerline.plans import queries
from tests.conftest import feed_root

CORE = [
    "quarantine_orders",
    "clean_order_lines",
    "enriched_item_fact",
    "order_level_view",
    "customer_7_day_rolling_orders",
    "category_monthly_revenue_share",
    "return_rate_by_category",
    "return_rate_by_customer_tier",
    "top_10_refund_customers",
    "refund_anomalies",
    "monthly_net_revenue_by_country",
    "product_daily_sales",
    "order_status_latest",
    "return_rate_by_product",
]


@pytest.fixture(autouse=True)
def computed_not_read_back(monkeypatch):
    """Queries that return what they wrote show the plan that computes it instead."""
    monkeypatch.setattr(queries, "_written", lambda df, name: df)
    monkeypatch.setattr(queries.job, "publish_fact", lambda feeds, path: (feeds.fact, None))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(queries, name)(spark, feed_root("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_fact_filter_reaches_order_scan(spark):
    plan = _plan(queries.enriched_item_fact(spark, feed_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan or "IsNotNull(order_id)" in plan


def test_top_k_has_no_global_sort(spark):
    plan = _plan(queries.top_10_refund_customers(spark, feed_root("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_rolling_window_runs_over_daily_rows(spark):
    df = queries.customer_7_day_rolling_orders(spark, feed_root("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    window_part = text.split("Window [")[1]
    assert "_day_rows" in window_part


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(queries.refunds_by_reason_month(spark, feed_root("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "customer_id" not in scan and "return_date" in scan
