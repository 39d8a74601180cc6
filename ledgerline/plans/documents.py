"""Orders as nested documents for search, customer service or an API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import net_amount
from ledgerline.plans import versions
from ledgerline.plans.commerce import Commerce

LINE = ("item_id", "product_id", "quantity", "unit_price", "category")
RETURN = ("return_id", "return_date", "reason", "refund_amount")


def _listed(rows: DataFrame, fields: tuple[str, ...], name: str) -> DataFrame:
    """Each order's rows as one list, sorted by the first field, which is unique."""
    return rows.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def order_documents(c: Commerce) -> DataFrame:
    """The latest state of every order, with the latest states of its lines and returns inside; empty lists where there are none."""
    orders = versions.order_status_latest(c)
    orders = orders.select(
        "order_id", "customer_id", "order_date", "status", "total_amount", net_amount(F.col("total_amount"), F.col("discount_pct")).alias("net_amount")
    )
    for rows, fields, name in ((versions.order_line_latest(c), LINE, "lines"), (versions.return_latest(c), RETURN, "returns")):
        orders = orders.join(_listed(rows, fields, name), "order_id", "left").withColumn(name, F.coalesce(name, F.array()))
    return orders


def publish_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per line, and return what the files hold; a damaged line stops the read."""
    documents.write.json(path)
    return documents.sparkSession.read.schema(documents.schema).json(path, mode="FAILFAST")
