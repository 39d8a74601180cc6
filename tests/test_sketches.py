"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerline.plans import analytics
from ledgerline.plans.commerce import Commerce
from tests.conftest import feed_root


def _commerce(spark, folder="sf0.01"):
    return Commerce(spark, feed_root(folder))


def test_approx_buyers_by_country_month_bound_and_groups(spark):
    c = _commerce(spark)
    approx = {tuple(r[:3]): r[3] for r in analytics.approx_buyers_by_country_month(c).collect()}
    exact = {tuple(r[:3]): r[4] for r in analytics.monthly_net_revenue_by_country(c).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 2), k


def test_buyer_sketches_merge_across_months(spark):
    c = _commerce(spark)
    ov = c.order_view.where(F.col("order_year") == 2024)
    per_month = ov.groupBy("country", "order_month").agg(F.hll_sketch_agg("customer_id", 12).alias("s"))
    merged = per_month.where(F.col("order_month").isin(1, 2)).groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_union_agg("s")).alias("approx")
    )
    exact = ov.where(F.col("order_month").isin(1, 2)).groupBy("country").agg(
        F.count_distinct("customer_id").alias("exact")
    )
    for r in merged.join(exact, "country").collect():
        assert abs(r["approx"] - r["exact"]) <= max(0.05 * r["exact"], 2)


def test_approx_buyers_per_product_bound(spark):
    c = _commerce(spark)
    approx = {r[0]: r[1] for r in analytics.approx_buyers_per_product(c).collect()}
    rows = c.fact.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
    exact = {r[0]: r[1] for r in rows.groupBy("product_id").agg(F.count_distinct("customer_id")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[p] - n) <= max(0.05 * n, 2) for p, n in exact.items())


def test_approx_quantiles_within_rank_error(spark):
    c = _commerce(spark)
    values = {}
    for r in c.order_view.select("order_year", "net_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in analytics.approx_order_value_quantiles(c).collect():
        vals = sorted(values[r["order_year"]])
        n = len(vals)
        assert r["orders"] == n
        for q, col in ((0.5, "p50_net"), (0.9, "p90_net"), (0.99, "p99_net")):
            v = r[col]
            assert v in vals
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_products_bounds(spark):
    c = _commerce(spark)
    lines = c.clean_lines
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["est_lines"] for r in analytics.approx_heavy_products(c).collect()}
    assert {p for p, k in exact.items() if k >= 0.01 * n} <= got.keys()
    assert all(exact[p] >= 0.005 * n and abs(est - exact[p]) <= 0.001 * n for p, est in got.items())


def test_stratified_sample_sizes_and_reproducibility(spark):
    c = _commerce(spark)
    sample = analytics.stratified_order_sample(c, fraction=0.05, seed=3)
    again = analytics.stratified_order_sample(c, fraction=0.05, seed=3)
    ids = [r[0] for r in sample.select("order_id").collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r[0] for r in again.select("order_id").collect())
    sizes = {r[0]: r[1] for r in c.order_view.groupBy("country").count().collect()}
    got = {r[0]: r[1] for r in sample.groupBy("country").count().collect()}
    for country, n in sizes.items():
        k = got.get(country, 0)
        assert abs(k - 0.05 * n) <= 3 * math.sqrt(n * 0.05 * 0.95) + 1
    assert sample.select(*c.order_view.columns).exceptAll(c.order_view).count() == 0
