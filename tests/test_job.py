"""The batch job end to end on the golden feeds, including a failing gate and reruns."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerline.plans import job
from ledgerline.plans.commerce import Commerce
from tests import golden


def _csv(spark, path):
    return spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)


def test_golden_run_publishes_everything(spark, scratch_dir):
    feeds = Commerce(spark, "", golden.golden_feeds(spark))
    report = {r["output"]: (r["rows"], r["written"]) for r in job.run_batch_job(spark, feeds, scratch_dir).collect()}
    assert len(report) == 14 and all(w for _, w in report.values())
    assert report["rejected/customers"][0] == 1
    assert report["rejected/orders"][0] == 2
    assert report["rejected/order_items"][0] == 1
    assert report["rejected/returns"][0] == 0
    assert report["orphaned_order_items"][0] == 2
    assert report["rejected/negative_net_amount"][0] == 1
    assert report["enriched_orders"][0] == 6

    rejected = {r["order_id"]: r["rejection_reason"] for r in _csv(spark, f"{scratch_dir}/rejected/orders").collect()}
    assert rejected == {
        "O8": "missing_required_customer_id; invalid_order_date; invalid_numeric_total_amount",
        "O9": "missing_total_amount",
    }
    orphans = {r["item_id"] for r in _csv(spark, f"{scratch_dir}/orphaned_order_items").collect()}
    assert orphans == {"I8", "I9"}

    fact = spark.read.parquet(f"{scratch_dir}/enriched_orders")
    assert {r["item_id"] for r in fact.collect()} == {"I1", "I2", "I3", "I4", "I5", "I6"}
    months = {(r["order_year"], r["order_month"]) for r in fact.select("order_year", "order_month").collect()}
    assert months == {(2024, 1), (2024, 2)}

    ranks = {
        (r["country"], r["customer_id"]): (r["lifetime_net_spend"], r["country_rank"])
        for r in _csv(spark, f"{scratch_dir}/summaries/customer_lifetime_rankings").collect()
    }
    assert ranks == {
        ("Ghana", "C1"): ("155.00", "1"),
        ("Ghana", "C2"): ("155.00", "2"),
        ("Kenya", "C3"): ("20.00", "1"),
    }
    rolling = {
        r["order_id"]: r["rolling_7_day_order_count"]
        for r in _csv(spark, f"{scratch_dir}/summaries/customer_7_day_rolling_orders").collect()
    }
    assert rolling == {"O1": "1", "O2": "2", "O3": "2", "O4": "1", "O5": "1"}
    share = {
        (r["order_month"], r["category"]): (r["category_revenue"], r["monthly_total_revenue"], r["category_revenue_share"])
        for r in _csv(spark, f"{scratch_dir}/summaries/category_monthly_revenue_share").collect()
    }
    assert share == {
        ("1", "books"): ("110.00", "200.00", "0.55"),
        ("1", "toys"): ("70.00", "200.00", "0.35"),
        ("1", "unknown"): ("20.00", "200.00", "0.1"),
        ("2", "books"): ("40.00", "40.00", "1.0"),
    }
    by_cat = {
        r["category"]: (r["total_orders"], r["returned_orders"], r["return_rate"])
        for r in _csv(spark, f"{scratch_dir}/summaries/return_rate_by_category").collect()
    }
    assert by_cat == {"books": ("3", "2", "0.666667"), "toys": ("2", "2", "1.0"), "unknown": ("1", "0", "0.0")}
    by_tier = {
        r["customer_tier"]: (r["total_orders"], r["returned_orders"])
        for r in _csv(spark, f"{scratch_dir}/summaries/return_rate_by_customer_tier").collect()
    }
    assert by_tier == {"gold": ("4", "2"), "silver": ("1", "1")}
    top = [
        (r["customer_id"], r["total_refund_amount"], r["refund_count"])
        for r in _csv(spark, f"{scratch_dir}/summaries/top_10_refund_customers").collect()
    ]
    assert sorted(top, key=lambda t: t[0]) == [("C1", "85.00", "2"), ("C2", "155.00", "1"), ("C3", None, "1")]
    anomalies = _csv(spark, f"{scratch_dir}/summaries/refund_anomalies").collect()
    assert [(r["return_id"], r["refund_amount"], r["net_amount"]) for r in anomalies] == [("RT1", "90.00", "85.00")]


def test_failed_gate_writes_diagnostics_only(spark, scratch_dir):
    customers = [r if r[0] != "C2" else r[:4] + (None,) for r in golden.CUSTOMER_ROWS]
    feeds = Commerce(spark, "", golden.golden_feeds(spark, customers=customers))
    with pytest.raises(job.JobGateFailed, match="missing_customer_info") as failed:
        job.run_batch_job(spark, feeds, scratch_dir)
    report = {r["output"]: (r["rows"], r["written"]) for r in failed.value.report.collect()}
    assert report["enriched_orders"] == (6, False)
    assert all(not w for n, (_, w) in report.items() if n.startswith("summaries/"))
    assert all(w for n, (_, w) in report.items() if n.startswith("rejected/") or n == "orphaned_order_items")
    assert _csv(spark, f"{scratch_dir}/rejected/orders").count() == 2
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch_dir}/enriched_orders").count()


def test_rerun_replaces_outputs_without_stale_months(spark, scratch_dir):
    feeds = Commerce(spark, "", golden.golden_feeds(spark))
    job.run_batch_job(spark, feeds, scratch_dir)
    january_only = [r for r in golden.ORDER_ROWS if r[0] not in ("O5", "O6", "O7")]
    job.run_batch_job(spark, Commerce(spark, "", golden.golden_feeds(spark, orders=january_only)), scratch_dir)
    fact = spark.read.parquet(f"{scratch_dir}/enriched_orders")
    assert {r["order_month"] for r in fact.select("order_month").collect()} == {1}
    assert fact.count() == 5


def test_quarantine_keeps_padding(spark, scratch_dir):
    lines = golden.LINE_ROWS + [("I11", "O1", "P1", " 3 x", "1.00", "  padded  ")]
    feeds = Commerce(spark, "", golden.golden_feeds(spark, lines=lines))
    job.run_batch_job(spark, feeds, scratch_dir)
    rows = {r["item_id"]: r for r in _csv(spark, f"{scratch_dir}/rejected/order_items").collect()}
    assert rows["I11"]["quantity"] == " 3 x"
    assert rows["I11"]["category"] == "  padded  "
    assert Decimal(rows["I10"]["unit_price"]) == Decimal("10.00")


def test_summaries_share_one_order_view(spark):
    feeds = Commerce(spark, "", golden.golden_feeds(spark))
    frames = job.summary_frames(feeds.fact, feeds.clean_returns)
    read = [{f.rsplit("/", 2)[-2] for f in frames[f"summaries/{name}"].inputFiles() if "/order-view-" in f} for name in ("refund_anomalies", "top_10_refund_customers")]
    assert len(read[0]) == 1 and read[0] == read[1]
