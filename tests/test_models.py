"""Model queries: held-out accuracy of the return model, and shapes of segments and forecasts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import models
from ledgerline.plans.commerce import Commerce
from tests.conftest import feed_root


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_return_model_held_out_accuracy(spark, folder):
    c = Commerce(spark, feed_root(folder))
    scored = models.return_propensity_model(c).collect()
    held = c.order_view.where(F.substring("order_id", -1, 1).isin("0", "1")).count()
    assert len(scored) == held
    pairs = [(r["return_probability"], r["returned"]) for r in scored]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    returned = sum(1 for _, y in pairs if y)
    print(folder, "held-out", len(pairs), "returned", returned, "auc", _auc(pairs))
    if returned >= 200:
        assert _auc(pairs) >= 0.62
        assert abs(sum(p for p, _ in pairs) / len(pairs) - returned / len(pairs)) <= 0.02


def test_segments_cover_buyers(spark):
    c = Commerce(spark, feed_root("sf0.01"))
    seg = models.customer_segments(c)
    buyers = c.order_view.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert seg.count() == buyers
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_segments_work_out_their_features_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def days(i):
        seen.add(1)
        return i * 7 % 100

    made_up = spark.range(40).select(
        F.concat(F.lit("C"), "id").alias("customer_id"), F.udf(days, "int")("id").alias("recency_days"), (F.col("id") % 5 + 1).alias("frequency"), F.col("id").alias("monetary")
    )
    monkeypatch.setattr(models, "customer_rfm", lambda c, as_of: made_up)
    assert models.customer_segments(None).count() == 40
    assert seen.value == 40


def test_forecast_covers_the_next_quarter_of_every_country(spark):
    c = Commerce(spark, feed_root("sf0.01"))
    found = models.net_revenue_forecast(c).collect()
    dated = c.order_view.where(F.col("order_year").isNotNull())
    assert len(found) == 3 * dated.select("country").distinct().count()
    last = dated.agg(F.max(F.col("order_year") * 12 + F.col("order_month") - 1)).first()[0]
    assert {r["forecast_month"].year * 12 + r["forecast_month"].month - 1 for r in found} == {last + 1, last + 2, last + 3}
    assert all(r["forecast_net_revenue"] >= 0 for r in found)


def test_forecast_follows_trend_and_season(spark):
    # Made-up revenue: a trend with a higher December, a country without orders since its first month, and one that shrinks.
    rows = []
    for m in range(36):
        year, month = 2021 + m // 12, m % 12 + 1
        rows += [("up", year, month, 1000.0 + 10 * m + 500 * (month == 12)), ("down", year, month, max(0.0, 1000.0 - 30 * m))]
    rows.append(("once", 2023, 1, 50.0))
    view = spark.createDataFrame(rows, "country string, order_year int, order_month int, net_amount double")
    # The last quarter is held back.
    early = view.where("order_year < 2023 OR order_month < 10")
    found = {(r["country"], r["forecast_month"].month): float(r["forecast_net_revenue"]) for r in models.forecast_revenue(early).collect()}
    for month in (10, 11, 12):
        actual = 1000 + 10 * (23 + month) + 500 * (month == 12)
        assert abs(found["up", month] - actual) <= 0.1 * actual
        assert found["down", month] <= 200 and 0 <= found["once", month] <= 50
    assert models.forecast_revenue(view.where("false")).count() == 0
