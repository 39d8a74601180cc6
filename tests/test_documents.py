"""Order documents and the erasure of inactive customers, on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from ledgerline.contracts import CUSTOMERS, ORDERS
from ledgerline.plans.commerce import Commerce
from ledgerline.plans.documents import order_documents, publish_documents
from ledgerline.plans.erasure import erase_inactive
from ledgerline.plans.versions import order_status_latest
from tests.test_ledger import feeds


def test_documents_come_back_unchanged(spark, scratch_dir):
    odd = 'say "hi",\nthen  é😀 \\ bye'
    orders = [("O1", odd, "2024-01-10", "new", "100", "10", (1, 1)), ("O1", odd, "2024-01-10", "done", "100", "10", (1, 2)), ("O2", "C2", None, None, "-5.5", None, (1, 1))]
    lines = [("I2", "O1", "P", "1", "2.50", "toys", (1, 1)), ("I10", "O1", None, "2", None, None, (1, 1)), ("I3", "O404", "P", "1", "1", "a", (1, 1))]
    returns = [("R1", "O1", "2024-02-01", odd, "3", (1, 1))]
    expected = order_documents(feeds(spark, orders=orders, order_items=lines, returns=returns))
    found = {r["order_id"]: r for r in publish_documents(expected, f"{scratch_dir}/documents").collect()}
    assert found == {r["order_id"]: r for r in expected.collect()} and set(found) == {"O1", "O2"}
    assert found["O1"]["status"] == "done" and found["O1"]["net_amount"] == Decimal("90.00") and odd == found["O1"]["customer_id"]
    assert [x["item_id"] for x in found["O1"]["lines"]] == ["I10", "I2"] and found["O1"]["lines"][0]["product_id"] is None
    assert [tuple(x) for x in found["O1"]["returns"]] == [("R1", dt.date(2024, 2, 1), odd, Decimal("3.00"))]
    assert found["O2"]["lines"] == found["O2"]["returns"] == [] and found["O2"]["net_amount"] == Decimal("-5.50")


def test_inactive_customers_are_erased_once(spark):
    customers = [
        ("C1", "2020-01-01", "Ghana", "gold", "a@example.com", (1, 1)),  # active by an order
        (" C2 ", "2020-01-01", "Ghana", "gold", "b@example.com", (1, 1)),  # long inactive
        ("C3", "no date", "Kenya", "gold", "c@example.com", (1, 1)),  # without a valid date
        ("C4", "2023-01-02", "Kenya", "gold", "d@example.com", (1, 1)),  # exactly 730 days before
        (" ", "2020-01-01", "Kenya", "gold", "e@example.com", (1, 1)), (None, "2024-06-01", "Kenya", "gold", "f@example.com", (1, 1)),
    ]
    orders = [("O1", "C1 ", "2024-05-01", "x", "1", None, (1, 1)), ("O2", "C2", "2021-05-01", " x ", "oops", None, (1, 1)), ("O3", "C2 ", None, "x", "1", None, (1, 1))]
    orders += [("O4", "C5", "2022-01-01", "x", "1", None, (1, 1)), ("O5", None, "2019-01-01", "x", "1", None, (1, 1))]
    c = feeds(spark, customers=customers, orders=orders)
    kept, masked, report = erase_inactive(c)
    assert sorted(map(tuple, report.collect())) == [("customers", "customers.csv", 6, 2, 0), ("orders", "orders.csv", 5, 0, 3)]
    assert {r["email"][0] for r in kept.collect()} == set("acdf")
    ids = {r["order_id"]: r["customer_id"] for r in masked.collect()}
    assert ids["O1"] == "C1 " and ids["O5"] is None and ids["O2"] == ids["O3"] != ids["O4"] and all(ids[o].startswith("erased-") for o in ("O2", "O4"))
    others = [n for n in masked.columns if n != "customer_id"]
    assert Counter(masked.select(others).collect()) == Counter(c.raw(ORDERS).select(others).collect())
    again = erase_inactive(Commerce(spark, "", {CUSTOMERS.table: kept, ORDERS.table: masked}))
    assert again[2].count() == 0 and Counter(again[1].collect()) == Counter(masked.collect()) and Counter(again[0].collect()) == Counter(kept.collect())


def test_versions_are_compared_in_the_stated_number_of_tasks(spark):
    latest = order_status_latest(feeds(spark, orders=[("O1", "C1", None, "new", "5", None, (1, 1)), ("O1", "C1", None, "done", "5", None, (1, 2))]))
    assert latest.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) and [r["status"] for r in latest.collect()] == ["done"]
