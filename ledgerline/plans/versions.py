"""Latest states and histories of re-sent records, and their persistent tables.

Accepted rows keep their landing columns here, because the arrival order
(load time, then file, then line) decides which version is the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.contracts import ARRIVAL_ORDER, CUSTOMERS, ORDER_LINES, ORDERS, RETURNS, FeedContract
from ledgerline.functions.parse import utc_date
from ledgerline.functions.text import fold
from ledgerline.operators import versions
from ledgerline.operators.sequence import materialise
from ledgerline.plans.commerce import Commerce
from ledgerline.sinks.tables import KeyedTable

CUSTOMER_VALUES = ("signup_date", "country", "customer_tier", "email")


def normalised_arrivals(c: Commerce, contract: FeedContract) -> DataFrame:
    """Accepted rows typed and normalised as in the clean tables, with landing columns."""
    typed = c.typed(contract, keep_landing=True)
    out = typed.select(*contract.normalised_columns(), *ARRIVAL_ORDER)
    if contract is ORDERS:
        out = out.withColumn("is_negative_amount", F.col("total_amount") < 0)
    return out


def order_status_latest(c: Commerce) -> DataFrame:
    """Latest accepted version of every order, with its load time and version count."""
    rows = normalised_arrivals(c, ORDERS)
    cols = ["customer_id", "order_date", "status", "total_amount", "discount_pct", "is_negative_amount"]
    out = versions.latest(rows, "order_id", ARRIVAL_ORDER, cols, count_as="versions")
    return out.select("order_id", *cols, F.col("loaded_at").alias("updated_at"), "versions")


def order_line_latest(c: Commerce) -> DataFrame:
    """Latest accepted version of every order line."""
    rows = normalised_arrivals(c, ORDER_LINES)
    cols = ["order_id", "product_id", "quantity", "unit_price", "category"]
    out = versions.latest(rows, "item_id", ARRIVAL_ORDER, cols)
    return out.select("item_id", *cols, F.col("loaded_at").alias("updated_at"))


def return_latest(c: Commerce) -> DataFrame:
    """Latest accepted version of every return."""
    rows = normalised_arrivals(c, RETURNS)
    cols = ["order_id", "return_date", "reason", "refund_amount"]
    out = versions.latest(rows, "return_id", ARRIVAL_ORDER, cols)
    return out.select("return_id", *cols, F.col("loaded_at").alias("updated_at"))


def customer_latest(c: Commerce) -> DataFrame:
    """Newest accepted profile per customer id."""
    rows = normalised_arrivals(c, CUSTOMERS)
    out = versions.latest(rows, "customer_id", ARRIVAL_ORDER, CUSTOMER_VALUES)
    return out.select("customer_id", *CUSTOMER_VALUES, F.col("loaded_at").alias("updated_at"))


def customer_history_scd2(c: Commerce) -> DataFrame:
    """Version history of each customer profile with validity intervals."""
    rows = normalised_arrivals(c, CUSTOMERS)
    return versions.history(rows, "customer_id", ARRIVAL_ORDER, CUSTOMER_VALUES)


def order_status_transitions(c: Commerce) -> DataFrame:
    """Counts of status changes between consecutive accepted versions of an order."""
    rows = c.typed(ORDERS, keep_landing=True).select(
        "order_id", F.coalesce(fold(F.col("status")), F.lit("unknown")).alias("status_key"), *ARRIVAL_ORDER
    )
    opened = versions.changes(rows, "order_id", ARRIVAL_ORDER, ["status_key"])
    moves = opened.where(~F.col("_first"))
    return moves.groupBy(F.col("_prev_status_key").alias("from_status"), F.col("status_key").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def tier_migrations(c: Commerce) -> DataFrame:
    """How many customers moved between tiers across consecutive profile versions.

    Versions are those of :func:`customer_history_scd2`; a move is a pair of
    consecutive versions of one customer whose tiers differ (NULL counts as a
    tier of its own).
    """
    rows = normalised_arrivals(c, CUSTOMERS)
    hist = versions.history(rows, "customer_id", ARRIVAL_ORDER, CUSTOMER_VALUES)
    moved = versions.changes(hist, "customer_id", ["version"], ["customer_tier"]).where(~F.col("_first"))
    return moved.groupBy(F.col("_prev_customer_tier").alias("from_tier"), F.col("customer_tier").alias("to_tier")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers")
    )


HISTORY_COLUMNS = ("customer_id", "version", *CUSTOMER_VALUES, "valid_from", "valid_to", "is_current")


def merge_customer_history(table: KeyedTable, batch: DataFrame) -> None:
    """Merge a load of customer rows into the history table, closing superseded versions.

    Only customers present in the batch are recomputed, from their stored
    version-opening rows plus the new rows, so the previous current version of
    a changed customer gets its valid_to and the new one becomes current. The
    opening rows keep their file and line, which order ties in load time. Parts
    of the table without a changed customer stay as they are.
    """
    order = list(ARRIVAL_ORDER)
    rows = batch.select("customer_id", *CUSTOMER_VALUES, *order)
    current = table.read()
    if current is not None:
        batch_ids = rows.select("customer_id").distinct()
        known = current.join(batch_ids, "customer_id", "left_semi")
        rows = rows.unionByName(known.select("customer_id", *CUSTOMER_VALUES, F.col("valid_from").alias("loaded_at"), "source_file", "source_line"))
    redone = versions.history(rows, "customer_id", order, CUSTOMER_VALUES, carry=("source_file", "source_line"))
    if current is not None:
        redone = materialise(redone.select(*current.columns), "redone-histories")
        changed = redone.exceptAll(known).select("customer_id").distinct()
        redone = materialise(redone.join(changed, "customer_id", "left_semi"), "changed-histories")
        others = table.read(only=table.touched(redone)).join(redone.select("customer_id").distinct(), "customer_id", "left_anti")
        redone = others.unionByName(redone)
    table.overwrite(redone)


def customer_history_table(c: Commerce, path: str) -> KeyedTable:
    """Build the customer history table at ``path`` by merging one load year at a time."""
    table = KeyedTable(c.spark, path, "customer_id")
    rows = normalised_arrivals(c, CUSTOMERS).withColumn("_load_year", F.year(utc_date(F.col("loaded_at"))))
    for y in [r[0] for r in rows.select("_load_year").distinct().orderBy("_load_year").collect()]:
        merge_customer_history(table, rows.where(F.col("_load_year") == y).drop("_load_year"))
    return table
