"""Validation, typing and cleaning rules on rows built here, with odd values.

Covers tier folding, the negative-amount flag, net amount, both date
layouts, and orphan lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.contracts import CUSTOMERS, ORDER_LINES, ORDERS, RETURNS
from ledgerline.functions.parse import parse_date, to_decimal, to_whole, utc_date
from ledgerline.operators import quality
from ledgerline.plans.commerce import Commerce
from tests import golden


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_dates_accept_two_layouts_strictly(spark):
    values = ["2024-01-05", "06/01/2024", "2024-1-5", " 2024-01-05", "2024-01-05 10:00", "31/02/2024",
              "2024-13-05", "01.02.2024", "not-a-date", "", None, "2024-02-29", "2023-02-29"]
    got = [r[0] for r in _one_col(spark, values).select(parse_date(F.col("v"))).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 6), None, None, None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None]


def test_decimal_text_rules(spark):
    values = ["12.5", " 12.50 ", "-1", "+3.005", "1,299.00", "12.5.0", "NaN", "Infinity", "1e3", "$12.99",
              "12.00 USD", "abc", "", None, ".5", "7."]
    got = [r[0] for r in _one_col(spark, values).select(to_decimal(F.col("v"), 18, 2)).collect()]
    assert got == [Decimal("12.50"), Decimal("12.50"), Decimal("-1.00"), Decimal("3.01"), None, None, None, None,
                   None, None, None, None, None, None, None, None]


def test_whole_number_rules(spark):
    values = ["2", "2.0", "2.00", " 3", "2.7", "two", "-1", "0", "99999999999", "", None]
    got = [r[0] for r in _one_col(spark, values).select(to_whole(F.col("v"))).collect()]
    assert got == [2, 2, 2, 3, None, None, -1, 0, None, None, None]


def test_reasons_are_listed_in_rule_order(spark):
    rows = [("", " ", "2024-13-01", "shipped", "n/a", "abc"), ("O1", "C1", "2024-01-01", "x", None, None)]
    got = {r["order_id"]: r["rejection_reason"] for r in quality.quarantined(golden.landed(spark, ORDERS, rows), ORDERS).collect()}
    assert got == {
        "": "missing_required_order_id; missing_required_customer_id; invalid_order_date; "
        "invalid_numeric_total_amount; invalid_numeric_discount_pct",
        "O1": "missing_total_amount",
    }


def test_every_row_lands_on_exactly_one_side(spark):
    for contract, rows in ((ORDERS, golden.ORDER_ROWS), (ORDER_LINES, golden.LINE_ROWS),
                           (CUSTOMERS, golden.CUSTOMER_ROWS), (RETURNS, golden.RETURN_ROWS)):
        raw = golden.landed(spark, contract, rows)
        bad = quality.quarantined(raw, contract).select("source_line")
        good = quality.accepted(raw, contract).select("source_line")
        assert bad.count() + good.count() == raw.count()
        assert bad.intersect(good).count() == 0


def test_tier_folding_and_negative_flag(spark):
    c = Commerce(spark, "", golden.golden_feeds(spark))
    tiers = {r["customer_id"]: r["customer_tier"] for r in c.clean_customers.collect()}
    assert tiers == {"C1": "gold", "C2": "silver", "C3": "gold"}
    flags = {r["order_id"]: r["is_negative_amount"] for r in c.clean_orders.collect()}
    assert flags["O6"] is True and flags["O1"] is False


def test_net_amount_year_month_and_discount_default(spark):
    c = Commerce(spark, "", golden.golden_feeds(spark))
    rows = {r["order_id"]: r for r in c.enriched_orders.collect()}
    assert rows["O1"]["net_amount"] == Decimal("85.00")
    assert (rows["O1"]["order_year"], rows["O1"]["order_month"]) == (2024, 1)
    assert rows["O2"]["discount_pct"] == Decimal("0") and rows["O2"]["order_date"] == dt.date(2024, 1, 8)


def test_exact_duplicates_collapse_after_typing(spark):
    c = Commerce(spark, "", golden.golden_feeds(spark))
    assert c.clean_orders.where(F.col("order_id") == "O1").count() == 1
    assert c.clean_returns.where(F.col("return_id") == "RT1").count() == 1


def test_orphans_are_lines_without_clean_order(spark):
    c = Commerce(spark, "", golden.golden_feeds(spark))
    assert {r["item_id"] for r in c.orphaned_lines.collect()} == {"I8", "I9"}
    assert c.orphaned_lines.columns[0] == "order_id"


def test_negative_split_tests_net_not_flag(spark):
    orders = [("A", "C1", "2024-01-01", "s", "10.00", "120"), ("B", "C1", "2024-01-01", "s", "-10.00", "100")]
    lines = [("IA", "A", "P1", "1", "1.00", "x"), ("IB", "B", "P1", "1", "1.00", "x")]
    c = Commerce(spark, "", golden.golden_feeds(spark, orders=orders, lines=lines))
    assert {r["order_id"] for r in c.negative_net.collect()} == {"A"}
    assert {r["order_id"] for r in c.fact.collect()} == {"B"}


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(utc_date(F.col("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2024, 1, 1)


def test_equal_spend_ranks_by_customer_id_code_point(spark):
    from ledgerline.plans import summaries

    # Made-up customers with equal spend; 'C10' sorts before 'C2' by code point.
    customers = [("C2", "2023-01-01", "Ghana", "gold", "a@example.com"),
                 ("C10", "2023-01-01", "Ghana", "gold", "b@example.com")]
    orders = [("A", "C2", "2024-01-01", "s", "10.00", "0"), ("B", "C10", "2024-01-02", "s", "10.00", "0")]
    lines = [("IA", "A", "P1", "1", "10.00", "x"), ("IB", "B", "P1", "1", "10.00", "x")]
    c = Commerce(spark, "", golden.golden_feeds(spark, customers=customers, orders=orders, lines=lines, returns=[]))
    ranks = {r["customer_id"]: r["country_rank"] for r in summaries.customer_lifetime_rankings(c.order_view).collect()}
    assert ranks == {"C10": 1, "C2": 2}
