"""Identity resolution equals a union-find over the same clean customer rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerline.contracts import CUSTOMERS
from ledgerline.plans.commerce import Commerce
from ledgerline.plans.identity import customer_identity_resolution, person_master_records
from ledgerline.plans.versions import normalised_arrivals, order_status_latest
from tests.conftest import feed_root


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for cid, email in rows:
        parent.setdefault(cid, cid)
        key = email.strip(" ").lower() if email is not None else None
        if key:
            by_key.setdefault(key, []).append(cid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_union_find(spark, folder):
    c = Commerce(spark, feed_root(folder))
    rows = [(r[0], r[1]) for r in c.clean_customers.select("customer_id", "email").collect()]
    want = _union_find(rows)
    got = {r[0]: (r[1], r[2]) for r in customer_identity_resolution(c).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_chains_link_transitively(spark):
    from tests import golden

    # Made-up customers: A and B share one address, B and C another (in other case and padding).
    customers = [
        ("CA", "2023-01-01", "Ghana", "gold", "one@example.com"),
        ("CB", "2023-01-01", "Ghana", "gold", "ONE@example.com "),
        ("CB", "2023-01-02", "Ghana", "gold", "two@example.com"),
        ("CC", "2023-01-01", "Ghana", "gold", " Two@Example.com"),
        ("CD", "2023-01-01", "Ghana", "gold", ""),
        ("CE", "2023-01-01", "Ghana", "gold", None),
    ]
    c = Commerce(spark, "", golden.golden_feeds(spark, customers=customers))
    got = {r[0]: (r[1], r[2]) for r in customer_identity_resolution(c).collect()}
    assert got == {"CA": ("CA", 3), "CB": ("CA", 3), "CC": ("CA", 3), "CD": ("CD", 1), "CE": ("CE", 1)}


def test_long_chains_resolve(spark):
    from ledgerline.operators.graph import entity_components

    # Made-up customers: each shares one address with the next.
    links = [(f"C{i:04d}", f"m{j}") for i in range(301) for j in (i, i + 1)]
    rows = spark.createDataFrame([*links, ("D1", "other")], "customer_id string, email_key string")
    found = {r[0]: r[1] for r in entity_components(rows, rows, "customer_id", "email_key").collect()}
    assert found == {c: "C0000" for c, _ in links} | {"D1": "D1"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_master_records_keep_the_best_known_values(spark, folder):
    c = Commerce(spark, feed_root(folder))
    person = {r[0]: r[1] for r in customer_identity_resolution(c).collect()}
    filled = lambda v: v if v is not None and v.strip(" ") else None
    want = {p: {"accounts": 0, "signup_date": None, "orders": 0, "net_revenue": 0} for p in person.values()}
    for account in person.values():
        want[account]["accounts"] += 1
    arrivals = sorted(normalised_arrivals(c, CUSTOMERS).collect(), key=lambda r: (r["loaded_at"], r["source_file"], r["source_line"]))
    for row in arrivals:
        record = want[person[row["customer_id"]]]
        for name in ("country", "customer_tier", "email"):
            record[name] = filled(row[name]) or record.get(name)
        record["signup_date"] = min(filter(None, (record["signup_date"], row["signup_date"])), default=None)
    for row in order_status_latest(c).collect():
        net = (row["total_amount"] * (100 - row["discount_pct"]) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if row["customer_id"] in person and net >= 0:
            want[person[row["customer_id"]]]["orders"] += 1
            want[person[row["customer_id"]]]["net_revenue"] += net
    got = {r["person_id"]: {k: v for k, v in r.asDict().items() if k != "person_id"} for r in person_master_records(c).collect()}
    assert got == want
