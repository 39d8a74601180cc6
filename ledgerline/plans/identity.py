"""Customer identity resolution through shared e-mail addresses, and one master record per person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.contracts import ARRIVAL_ORDER, CUSTOMERS
from ledgerline.functions.money import MONEY, net_amount
from ledgerline.functions.parse import blank
from ledgerline.functions.text import fold
from ledgerline.operators.graph import entity_components
from ledgerline.operators.sequence import materialise
from ledgerline.plans import versions
from ledgerline.plans.commerce import Commerce


def customer_identity_resolution(c: Commerce) -> DataFrame:
    """Group customer ids of one person, linked transitively by e-mail key.

    The e-mail key is the address trimmed and lower-cased; NULL or empty keys
    link nothing. person_id is the least customer id of the group.
    """
    customers = c.clean_customers.select("customer_id", fold(F.col("email")).alias("email_key"))
    links = customers.where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    labels = entity_components(customers.select("customer_id"), links, "customer_id", "email_key")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        "customer_id", F.col("component").alias("person_id"), "group_size"
    )


def person_master_records(c: Commerce) -> DataFrame:
    """One record per person: the best known profile over all their accounts, and the orders of every account.

    Each profile value survives on its own, as the latest one that isn't blank.
    So a newer row with a missing value never erases an older value.
    """
    people = materialise(customer_identity_resolution(c), "people").select("customer_id", "person_id")
    rows = versions.normalised_arrivals(c, CUSTOMERS).join(people, "customer_id")
    newest = lambda v: F.max(F.when(~blank(F.col(v)), F.struct(*ARRIVAL_ORDER, v)))[v].alias(v)
    profiles = rows.groupBy("person_id").agg(F.min("signup_date").alias("signup_date"), *[newest(v) for v in ("country", "customer_tier", "email")])
    net = net_amount(F.col("total_amount"), F.col("discount_pct"))
    bought = versions.order_status_latest(c).select("customer_id", net.alias("net")).where("net >= 0")
    bought = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("revenue"))
    totals = people.join(bought, "customer_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("net_revenue"),
    )
    return totals.join(profiles, "person_id").select(
        "person_id", "accounts", "signup_date", "country", "customer_tier", "email", "orders", "net_revenue"
    )
