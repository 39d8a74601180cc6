"""Persistent commerce tables: the customer dimension and latest-state tables, kept by merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.contracts import ARRIVAL_ORDER, CUSTOMERS, ORDER_LINES, ORDERS, RETURNS, FeedContract
from ledgerline.functions.parse import utc_date
from ledgerline.plans.commerce import Commerce
from ledgerline.plans.versions import CUSTOMER_VALUES, normalised_arrivals
from ledgerline.sinks.tables import KeyedTable, merge_latest

# Business columns kept per table, besides the key.
TABLE_VALUES = {
    CUSTOMERS.feed: list(CUSTOMER_VALUES),
    ORDERS.feed: ["customer_id", "order_date", "status", "total_amount", "discount_pct", "is_negative_amount"],
    ORDER_LINES.feed: ["order_id", "product_id", "quantity", "unit_price", "category"],
    RETURNS.feed: ["order_id", "return_date", "reason", "refund_amount"],
}


def merge_feed_into(
    spark: SparkSession,
    c: Commerce,
    contract: FeedContract,
    path: str,
    batches_by: str | None = "year",
    count_as: str | None = None,
) -> KeyedTable:
    """Merge a feed's accepted rows into the table at ``path``, batch by batch in load order.

    ``batches_by`` cuts the feed into consecutive loads by the UTC year of
    loaded_at (one merge per year present), or merges it as one batch when None.
    """
    table = KeyedTable(spark, path, contract.key)
    rows = normalised_arrivals(c, contract)
    cols = [contract.key, *TABLE_VALUES[contract.feed], *ARRIVAL_ORDER]
    if batches_by is None:
        merge_latest(table, rows, ARRIVAL_ORDER, cols, count_as=count_as)
        return table
    tagged = rows.withColumn("_load_year", F.year(utc_date(F.col("loaded_at"))))
    years = [r[0] for r in tagged.select("_load_year").distinct().orderBy("_load_year").collect()]
    for y in years:
        merge_latest(table, tagged.where(F.col("_load_year") == y), ARRIVAL_ORDER, cols, count_as=count_as)
    return table


def table_view(table: KeyedTable, contract: FeedContract, extra: tuple[str, ...] = ()) -> DataFrame:
    """The table's current rows with ``updated_at`` (the chosen row's load time)."""
    df = table.read()
    return df.select(contract.key, *TABLE_VALUES[contract.feed], F.col("loaded_at").alias("updated_at"), *extra)
