"""Reports over time and shares to the cent, on a few rows whose results are worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.contracts import FEEDS
from ledgerline.plans.commerce import Commerce
from ledgerline.plans.ledger import net_sales_ledger, orders_with_profile_at_purchase, revenue_as_reported

UTC = dt.timezone.utc


def feeds(spark, **rows):
    """Feeds from rows that end with the day they were loaded, as month and day of 2024."""
    out = {}
    for k in FEEDS:
        landed = [(*values, f"{k.feed}.csv", i, dt.datetime(2024, *day, tzinfo=UTC)) for i, (*values, day) in enumerate(rows.get(k.feed, []))]
        columns = ", ".join(f"{n} string" for n in k.names)
        out[k.table] = spark.createDataFrame(landed, f"{columns}, source_file string, source_line bigint, loaded_at timestamp")
    return Commerce(spark, "", out)


def test_later_versions_change_what_was_reported(spark):
    orders = [
        ("O1", "C1", "2024-01-10", "new", "100", "10", (1, 31)),
        ("O1", "C1", "2024-01-10", "new", "100", "20", (3, 1)),
        ("O2", "C1", "2024-01-11", "new", "50", None, (1, 31)),
        ("O2", "C1", "2024-02-11", "new", "50", None, (2, 29)),
        ("O3", "C1", None, "new", "7", None, (2, 1)),
        ("O3", "C1", None, "done", "7", None, (3, 1)),
        ("O4", "C1", "2024-01-12", "new", "30", None, (1, 1)),
        ("O4", "C1", "2024-01-12", "new", "-30", None, (3, 31)),
        ("O5", "C1", "2024-01-12", "new", "oops", None, (1, 1)),
    ]
    found = {(r[0] and r[0].month, r[1].month): (r[2], *map(str, r[3:])) for r in revenue_as_reported(feeds(spark, orders=orders)).collect()}
    assert found == {
        (1, 1): (3, "170.00", "170.00"), (1, 2): (2, "120.00", "-50.00"), (1, 3): (1, "80.00", "-40.00"),
        (2, 2): (1, "50.00", "50.00"), (None, 2): (1, "7.00", "7.00"),
    }


def test_profiles_are_those_known_on_the_day(spark):
    customers = [("C1", None, "Ghana", "gold", None, (2, 1)), ("C1", None, "Ghana", "gold", None, (2, 5)), ("C1", None, "Kenya", "silver", None, (3, 1))]
    days = ["2024-01-31", "2024-02-01", "2024-02-29", "2024-03-01", None]
    orders = [(f"O{i}", "C1", day, "new", "1", None, (6, 1)) for i, day in enumerate(days)] + [("O9", "C9", days[0], "new", "1", None, (6, 1))]
    found = {r["order_id"]: tuple(r)[4:] for r in orders_with_profile_at_purchase(feeds(spark, orders=orders, customers=customers)).collect()}
    old, new = (1, "Ghana", "gold"), (2, "Kenya", "silver")
    assert found == {"O0": (*old, False), "O1": (*old, True), "O2": (*old, True), "O3": (*new, True), "O4": (*old, False), "O9": (None, None, None, False)}


def test_shares_add_up_to_the_cent(spark):
    orders = [("O1", "C1", None, "x", "0.05", None, (1, 1)), ("O2", "C1", None, "x", "10", None, (1, 1)), ("O3", "C1", None, "x", "1", None, (1, 1)), ("O4", "C1", None, "x", "9999999999999999.99", None, (1, 1))]
    lines = [(f"I1{i}", "O1", "P", "1", "1", "a", (1, 1)) for i in range(3)]
    lines += [("I20", "O2", "P", "1", None, "a", (1, 1)), ("I21", "O2", "P", "-1", "5", "a", (1, 1)), ("I22", "O2", "P", "0", "5", "a", (1, 1))]
    lines += [("I40", "O4", "P", "1", "9999999999999999.98", "a", (1, 1)), ("I41", "O4", "P", "1", "0.01", "a", (1, 1))]
    returns = [("R1", "O1", None, "x", "-0.05", (1, 1)), ("R2", "O3", None, "x", "0.50", (1, 1)), ("R2", "O3", None, "x", "0.70", (1, 2))]
    rows = net_sales_ledger(feeds(spark, orders=orders, order_items=lines, returns=returns)).collect()
    found = {(r["order_id"], r["item_id"]): (str(r["net_share"]), str(r["refund_share"])) for r in rows}
    assert found == {
        ("O1", "I10"): ("0.02", "-0.02"), ("O1", "I11"): ("0.01", "-0.01"), ("O1", "I12"): ("0.02", "-0.02"),
        ("O2", "I20"): ("3.33", "0.00"), ("O2", "I21"): ("3.34", "0.00"), ("O2", "I22"): ("3.33", "0.00"),
        ("O3", None): ("1.00", "0.70"),
        ("O4", "I40"): ("9999999999999999.98", "0.00"), ("O4", "I41"): ("0.01", "0.00"),
    }
    assert sum(r["net_share"] for r in rows if r["order_id"] == "O4") == Decimal("9999999999999999.99")


def test_lines_are_cleaned_in_the_stated_number_of_tasks(spark):
    lines = feeds(spark, order_items=[("I1", "O1", "P1", "1", "5", None, (1, 1))] * 2).clean_lines
    assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) and lines.count() == 1


def test_orders_are_cleaned_in_the_stated_number_of_tasks(spark):
    orders = feeds(spark, orders=[("O1", "C1", "2024-01-05", "shipped", "10.00", None, (1, 1))] * 2).clean_orders
    assert orders.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) and orders.count() == 1
