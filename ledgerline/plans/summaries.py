"""The seven published summaries of the batch job.

Each takes the tables it needs from :class:`~ledgerline.plans.commerce.Commerce`
(or any frames with the same columns) and returns one DataFrame. Order values
are always taken from the order view, never summed over item rows, so an
order's amount counts once however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import round_money
from ledgerline.operators.measures import incidence_rate, share_of_total, top_k, trailing_count
from ledgerline.operators.sequence import dense_ranks


def customer_lifetime_rankings(order_view: DataFrame) -> DataFrame:
    """Customers ranked within their country by lifetime net spend.

    Dense rank by spend descending, then customer id ascending, so equal spend
    still ranks by id. The ranking is computed with a distributed sort rather
    than one window task per country.
    """
    lifetime = order_view.groupBy("country", "customer_id", "customer_tier").agg(
        round_money(F.sum("net_amount")).alias("lifetime_net_spend")
    )
    ranked = dense_ranks(
        lifetime,
        ["country"],
        ["lifetime_net_spend", "customer_id"],
        [True, False],
        name="country_rank",
    )
    return ranked.select("country", "customer_id", "customer_tier", "lifetime_net_spend", "country_rank")


def customer_7_day_rolling_orders(order_view: DataFrame, days_back: int = 7) -> DataFrame:
    """For each order, its customer's orders from ``days_back`` days before through its day."""
    counted = trailing_count(order_view, "customer_id", "order_date", days_back, "rolling_7_day_order_count")
    return counted.select("customer_id", "order_id", "order_date", "rolling_7_day_order_count")


def category_monthly_revenue_share(fact: DataFrame) -> DataFrame:
    """Gross line revenue per (year, month, category) and its share of the month."""
    monthly = fact.groupBy("order_year", "order_month", "category").agg(
        round_money(F.sum("line_item_amount")).alias("category_revenue")
    )
    shared = share_of_total(
        monthly,
        ["order_year", "order_month"],
        "category",
        "category_revenue",
        "monthly_total_revenue",
        "category_revenue_share",
    )
    return shared.select(
        "order_year",
        "order_month",
        "category",
        "category_revenue",
        "monthly_total_revenue",
        "category_revenue_share",
    )


def return_rate_by_category(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of orders containing each category that had at least one return."""
    out = incidence_rate(fact, ["category"], "order_id", returns)
    return out.select("category", "total_orders", "returned_orders", "return_rate")


def return_rate_by_customer_tier(order_view: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of orders per customer tier that had at least one return."""
    out = incidence_rate(order_view, ["customer_tier"], "order_id", returns)
    return out.select("customer_tier", "total_orders", "returned_orders", "return_rate")


def refund_totals(order_view: DataFrame, returns: DataFrame) -> DataFrame:
    """Refund sum and return count per (customer, country, tier) over matched returns."""
    matched = returns.select("order_id", "refund_amount").join(
        order_view.select("order_id", "customer_id", "country", "customer_tier"), "order_id", "inner"
    )
    return matched.groupBy("customer_id", "country", "customer_tier").agg(
        round_money(F.sum("refund_amount")).alias("total_refund_amount"),
        F.count(F.lit(1)).alias("refund_count"),
    )


def top_10_refund_customers(order_view: DataFrame, returns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest refund totals on orders in the fact."""
    totals = refund_totals(order_view, returns)
    best = top_k(totals, [F.col("total_refund_amount").desc_nulls_last(), F.col("customer_id").asc()], k)
    return best.select("customer_id", "country", "customer_tier", "total_refund_amount", "refund_count")


def refund_anomalies(order_view: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns whose refund alone is strictly greater than their order's net amount."""
    matched = returns.join(order_view.select("order_id", "customer_id", "net_amount"), "order_id", "inner")
    return matched.where(F.col("refund_amount") > F.col("net_amount")).select(
        "return_id",
        "order_id",
        "customer_id",
        "refund_amount",
        "net_amount",
        F.lit(True).alias("refund_exceeds_order"),
        "reason",
        "return_date",
    )
