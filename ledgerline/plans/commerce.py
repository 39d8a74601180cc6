"""The commerce model: validated feeds, clean tables, the item fact and its order view.

:class:`Commerce` binds the generic operators to the four feed contracts and
exposes every intermediate table as a lazy DataFrame. Building one costs no
Spark job; each report composes the tables it needs into one plan, and
Catalyst prunes the columns and pushes the filters down to the feed scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.contracts import CUSTOMERS, ORDER_LINES, ORDERS, RETURNS, FeedContract
from ledgerline.functions.money import net_amount, round_money
from ledgerline.operators import quality
from ledgerline.operators.conform import conform
from ledgerline.operators.relations import dealt, lookup, orphans, reduce_to_grain
from ledgerline.sources.feeds import read_feed

# Columns of the item fact, in published order.
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "order_year",
    "order_month",
    "status",
    "total_amount",
    "discount_pct",
    "net_amount",
    "is_negative_amount",
    "country",
    "customer_tier",
    "signup_date",
    "email",
    "item_id",
    "product_id",
    "quantity",
    "unit_price",
    "line_item_amount",
    "category",
)

# Columns of the order grain, in the order used to pick one row per order.
ORDER_COLUMNS = FACT_COLUMNS[:14]

# Columns of order-level enrichment, in published order.
ENRICHED_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "total_amount",
    "discount_pct",
    "is_negative_amount",
    "country",
    "customer_tier",
    "signup_date",
    "email",
    "net_amount",
    "order_year",
    "order_month",
)


def clean_orders_from(typed_orders: DataFrame) -> DataFrame:
    """Typed accepted orders → clean orders with the negative-amount flag."""
    return conform(typed_orders, ORDERS).withColumn("is_negative_amount", F.col("total_amount") < 0)


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean orders left-joined to clean customers, with net amount, year and month."""
    joined = lookup(orders, customers, "customer_id")
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "total_amount",
        "discount_pct",
        "is_negative_amount",
        "country",
        "customer_tier",
        "signup_date",
        "email",
        net_amount(F.col("total_amount"), F.col("discount_pct")).alias("net_amount"),
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
    )


def item_rows(enriched_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Enriched orders inner-joined to their clean lines: the twenty fact columns."""
    joined = enriched_orders.join(lines, "order_id", "inner")
    return joined.select(
        *FACT_COLUMNS[:18],
        round_money(F.col("quantity") * F.col("unit_price")).alias("line_item_amount"),
        "category",
    )


def split_by_net(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, suspicious): net ≥ 0 is valid; net < 0 or NULL is suspicious."""
    ok = F.col("net_amount") >= 0
    return rows.where(ok), rows.where(~F.coalesce(ok, F.lit(False)))


def order_view_from(fact: DataFrame) -> DataFrame:
    """The fact reduced to one row per order, least row of the order columns."""
    return reduce_to_grain(fact, "order_id", ORDER_COLUMNS)


class Commerce:
    """Lazy DataFrames of every table of the commerce model over one feed root."""

    def __init__(self, spark: SparkSession, root: str, feeds: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._feeds = feeds or {}

    # raw feeds -----------------------------------------------------------------
    def raw(self, contract: FeedContract) -> DataFrame:
        if contract.table not in self._feeds:
            self._feeds[contract.table] = read_feed(self.spark, self.root, contract)
        return self._feeds[contract.table]

    def quarantine(self, contract: FeedContract) -> DataFrame:
        return quality.quarantined(self.raw(contract), contract)

    def accepted(self, contract: FeedContract) -> DataFrame:
        return quality.accepted(self.raw(contract), contract)

    def typed(self, contract: FeedContract, keep_landing: bool = False) -> DataFrame:
        return quality.typed(self.accepted(contract), contract, keep_landing)

    # clean tables ----------------------------------------------------------------
    @cached_property
    def clean_orders(self) -> DataFrame:
        # Dealt out first, copies are looked for among few orders at a time, not among all that one task reads.
        return clean_orders_from(dealt(self.typed(ORDERS), "order_id"))

    @cached_property
    def clean_lines(self) -> DataFrame:
        # Dealt out by order, copies meet in one task, and so do the lines that are joined to an order next.
        return conform(dealt(self.typed(ORDER_LINES), "order_id"), ORDER_LINES)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return conform(self.typed(CUSTOMERS), CUSTOMERS)

    @cached_property
    def clean_returns(self) -> DataFrame:
        return conform(self.typed(RETURNS), RETURNS)

    def clean(self, contract: FeedContract) -> DataFrame:
        return {
            ORDERS.feed: self.clean_orders,
            ORDER_LINES.feed: self.clean_lines,
            CUSTOMERS.feed: self.clean_customers,
            RETURNS.feed: self.clean_returns,
        }[contract.feed]

    # fact ------------------------------------------------------------------------
    @cached_property
    def enriched_orders(self) -> DataFrame:
        return enrich_orders(self.clean_orders, self.clean_customers)

    @cached_property
    def joined_items(self) -> DataFrame:
        return item_rows(self.enriched_orders, self.clean_lines)

    @cached_property
    def fact(self) -> DataFrame:
        return split_by_net(self.joined_items)[0]

    @cached_property
    def negative_net(self) -> DataFrame:
        return split_by_net(self.joined_items)[1]

    @cached_property
    def orphaned_lines(self) -> DataFrame:
        # Cleaning keeps every order id, so the accepted rows' ids do, without removing whole copies first.
        return orphans(self.clean_lines, self.typed(ORDERS), "order_id")

    @cached_property
    def order_view(self) -> DataFrame:
        return order_view_from(self.fact)
