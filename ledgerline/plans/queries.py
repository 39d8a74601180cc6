"""Every named query of the library as a function of (spark, root).

``root`` is the folder holding the landed feed tables
(``order_feed.parquet``, ``order_line_feed.parquet``,
``customer_feed.parquet`` and ``return_feed.parquet``). Each function returns
a DataFrame. Quarantines, suspicious rows and summaries are written as CSV under
a fresh folder in the session's shared checkpoint folder, and the item fact as
partitioned Parquet; these queries return what was written. Jobs that keep tables
return a report of what they did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.contracts import CUSTOMERS, ORDER_LINES, ORDERS, RETURNS
from ledgerline.plans import analytics, documents, erasure, events, identity, job, ledger, models, summaries, tables, versions
from ledgerline.plans.commerce import ENRICHED_ORDER_COLUMNS, FACT_COLUMNS, Commerce
from ledgerline.sinks.writers import publish_csv
from ledgerline.sources.feeds import shared_dir


def _c(spark: SparkSession, root: str) -> Commerce:
    return Commerce(spark, root)


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as published: written as CSV into a fresh shared folder, and read back."""
    return publish_csv(df, shared_dir(df.sparkSession, name))


# validated ingest -------------------------------------------------------------
def quarantine_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order feed rows failing any rule, as read, with all their reasons."""
    return _written(_c(spark, root).quarantine(ORDERS), "quarantine-orders")


def quarantine_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order line feed rows failing any rule, as read, with all their reasons."""
    return _written(_c(spark, root).quarantine(ORDER_LINES), "quarantine-order-lines")


def quarantine_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer feed rows failing any rule, as read, with all their reasons."""
    return _written(_c(spark, root).quarantine(CUSTOMERS), "quarantine-customers")


def quarantine_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return feed rows failing any rule, as read, with all their reasons."""
    return _written(_c(spark, root).quarantine(RETURNS), "quarantine-returns")


# clean tables ------------------------------------------------------------------
def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Accepted orders typed, de-duplicated, dated, with discount default and negative flag."""
    return _c(spark, root).clean_orders


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted order lines typed, de-duplicated, with folded categories."""
    return _c(spark, root).clean_lines


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Accepted customers de-duplicated, with parsed signup dates and folded tiers."""
    return _c(spark, root).clean_customers


def clean_returns(spark: SparkSession, root: str) -> DataFrame:
    """Accepted returns typed, de-duplicated, with parsed return dates."""
    return _c(spark, root).clean_returns


# fact --------------------------------------------------------------------------
def enrich_orders_with_customers(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders left-joined to customers, with net amount, year and month."""
    return _c(spark, root).enriched_orders.select(*ENRICHED_ORDER_COLUMNS)


def enriched_item_fact(spark: SparkSession, root: str) -> DataFrame:
    """The item-level fact: non-negative net rows of orders joined to customers and lines."""
    return job.publish_fact(_c(spark, root), shared_dir(spark, "item-fact"))[0]


def negative_net_rows(spark: SparkSession, root: str) -> DataFrame:
    """Joined item rows whose net amount is negative or missing."""
    return _written(_c(spark, root).negative_net.select(*FACT_COLUMNS), "negative-net-rows")


def orphaned_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines whose order is not among the clean orders."""
    return _written(_c(spark, root).orphaned_lines, "orphaned-order-lines")


def order_level_view(spark: SparkSession, root: str) -> DataFrame:
    """The fact reduced to one row per order."""
    return _c(spark, root).order_view


# summaries ---------------------------------------------------------------------
def customer_lifetime_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked within their country by lifetime net spend."""
    return _written(summaries.customer_lifetime_rankings(_c(spark, root).order_view), "customer-lifetime-rankings")


def customer_7_day_rolling_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the customer's orders in the seven days up to and including its date."""
    return _written(summaries.customer_7_day_rolling_orders(_c(spark, root).order_view), "customer-7-day-rolling-orders")


def category_monthly_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Gross line revenue per category and month, and its share of the month."""
    return _written(summaries.category_monthly_revenue_share(_c(spark, root).fact), "category-monthly-revenue-share")


def return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders containing each category that had a return."""
    c = _c(spark, root)
    return _written(summaries.return_rate_by_category(c.fact, c.clean_returns), "return-rate-by-category")


def return_rate_by_customer_tier(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders per customer tier that had a return."""
    c = _c(spark, root)
    return _written(summaries.return_rate_by_customer_tier(c.order_view, c.clean_returns), "return-rate-by-customer-tier")


def top_10_refund_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest refund totals on fact orders."""
    c = _c(spark, root)
    return _written(summaries.top_10_refund_customers(c.order_view, c.clean_returns), "top-10-refund-customers")


def refund_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Returns whose refund alone exceeds their order's net amount."""
    c = _c(spark, root)
    return _written(summaries.refund_anomalies(c.order_view, c.clean_returns), "refund-anomalies")


# analytics ---------------------------------------------------------------------
def monthly_net_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue, orders, buyers and average order value per country and month."""
    return analytics.monthly_net_revenue_by_country(_c(spark, root))


def approx_buyers_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per country and month (HLL sketches)."""
    return analytics.approx_buyers_by_country_month(_c(spark, root))


def approx_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per product (HLL sketches)."""
    return analytics.approx_buyers_per_product(_c(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order net value quantiles per year."""
    return analytics.approx_order_value_quantiles(_c(spark, root))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least one percent of clean lines, from a frequent-items sketch."""
    return analytics.approx_heavy_products(_c(spark, root))


def stratified_order_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of orders from every country."""
    return analytics.stratified_order_sample(_c(spark, root))


def customer_360_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per buying customer: orders, spend, dates, returns, refunds."""
    return analytics.customer_360_summary(_c(spark, root))


def category_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Category revenue per month against the same month a year earlier."""
    return analytics.category_yoy_growth(_c(spark, root))


def return_reason_mix_by_category(spark: SparkSession, root: str) -> DataFrame:
    """How each category's returned orders split across reasons."""
    return analytics.return_reason_mix_by_category(_c(spark, root))


def return_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders containing each product that had a return."""
    return analytics.return_rate_by_product(_c(spark, root))


def return_lag_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to return per reason: count, mean, median, maximum."""
    return analytics.return_lag_by_reason(_c(spark, root))


def refunds_by_reason_month(spark: SparkSession, root: str) -> DataFrame:
    """Refund totals and counts per return month and reason."""
    return analytics.refunds_by_reason_month(_c(spark, root))


def order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank order net value percentiles per year."""
    return analytics.order_value_percentiles(_c(spark, root))


def basket_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least ten orders."""
    return analytics.basket_product_pairs(_c(spark, root))


def first_order_after_signup(spark: SparkSession, root: str) -> DataFrame:
    """Days from signup to first order per customer."""
    return analytics.first_order_after_signup(_c(spark, root))


def product_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and lines per product per day."""
    return analytics.product_daily_sales(_c(spark, root))


def category_backfill_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Missing line categories filled from the product's usual category."""
    return analytics.category_backfill_by_product(_c(spark, root))


def purchase_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Buying sessions per customer, split by more than 30 quiet days."""
    return analytics.purchase_sessions(_c(spark, root))


def revenue_rollup_country_tier(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue and orders by country and tier with subtotals and total."""
    return analytics.revenue_rollup_country_tier(_c(spark, root))


def order_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-status matrix of orders by latest status."""
    c = _c(spark, root)
    return analytics.order_status_by_month(c, versions.order_status_latest(c))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return analytics.customer_rfm(_c(spark, root))


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyers per signup cohort ordering in each month after signup."""
    return analytics.signup_cohort_retention(_c(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of buying customers per country who ordered more than once."""
    return analytics.repeat_purchase_rate(_c(spark, root))


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    """Previous order and days since it, for every dated order of a customer."""
    return analytics.days_between_orders(_c(spark, root))


def customer_spend_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Customers in ten equal-count lifetime spend deciles."""
    return analytics.customer_spend_deciles(_c(spark, root))


def top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling products by gross revenue per category."""
    return analytics.top_products_by_category(_c(spark, root))


def discount_band_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Gross, net and discount given per discount band."""
    return analytics.discount_band_revenue(_c(spark, root))


def unmatched_returns(spark: SparkSession, root: str) -> DataFrame:
    """Clean returns of orders absent from the fact."""
    return analytics.unmatched_returns(_c(spark, root))


def order_total_line_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose total differs from their lines by other than 0 or the shipping fee."""
    return analytics.order_total_line_mismatch(_c(spark, root))


def weekly_revenue_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Weekly net revenue with a trailing four-week moving average."""
    return analytics.weekly_revenue_moving_average(_c(spark, root))


# versions ----------------------------------------------------------------------
def order_status_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest accepted version of every order, upserted into a fresh orders table one load year at a time."""
    table = tables.merge_feed_into(spark, _c(spark, root), ORDERS, shared_dir(spark, "order-status-latest"), count_as="versions")
    return tables.table_view(table, ORDERS, extra=("versions",))


def order_line_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest accepted version of every order line, upserted into a fresh lines table one load year at a time."""
    table = tables.merge_feed_into(spark, _c(spark, root), ORDER_LINES, shared_dir(spark, "order-line-latest"))
    return tables.table_view(table, ORDER_LINES)


def return_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest accepted version of every return, upserted into a fresh returns table one load year at a time."""
    table = tables.merge_feed_into(spark, _c(spark, root), RETURNS, shared_dir(spark, "return-latest"))
    return tables.table_view(table, RETURNS)


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Customer profile versions, merged one load year at a time into a fresh history table."""
    table = versions.customer_history_table(_c(spark, root), shared_dir(spark, "customer-history"))
    return table.read().select(*versions.HISTORY_COLUMNS)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status changes between consecutive order versions."""
    return versions.order_status_transitions(_c(spark, root))


def tier_migrations(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between tiers across consecutive profile versions."""
    return versions.tier_migrations(_c(spark, root))


def cumulative_refund_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose latest-version refunds together exceed the order's net amount."""
    c = _c(spark, root)
    return analytics.cumulative_refund_anomalies(c, versions.return_latest(c))


def revenue_as_reported(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue of every order month as it was known at each month's end."""
    return ledger.revenue_as_reported(_c(spark, root))


def orders_with_profile_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the customer profile known on its day."""
    return ledger.orders_with_profile_at_purchase(_c(spark, root))


def net_sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each order's net amount and refunds spread over its current lines, to the cent."""
    return ledger.net_sales_ledger(_c(spark, root))


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every order as one JSON document with its lines and returns, as written and read back."""
    return documents.publish_documents(documents.order_documents(_c(spark, root)), shared_dir(spark, "order-documents"))


def inactive_customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed and masked in each feed file when long-inactive customers are erased from copies of the feeds."""
    return erasure.erase_inactive(_c(spark, root))[2]


# graph and models ----------------------------------------------------------------
def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids grouped into persons through shared e-mail addresses."""
    return identity.customer_identity_resolution(_c(spark, root))


def person_master_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per person over all their accounts, with the orders of every account."""
    return identity.person_master_records(_c(spark, root))


def return_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Return probabilities of held-out orders from a model fitted on the rest."""
    return models.return_propensity_model(_c(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers clustered into behaviour segments."""
    return models.customer_segments(_c(spark, root))


def net_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next quarter's monthly net revenue per country."""
    return models.net_revenue_forecast(_c(spark, root))


# events --------------------------------------------------------------------------
def events_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with what its user did in the half hour before."""
    return events.events_before_purchase(spark.read.parquet(f"{root}/events.parquet"))


def event_props_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every value in the events' JSON properties, in the type that its field turns out to have."""
    return events.json_fields(spark.read.parquet(f"{root}/events.parquet"), "event_id", "props")


# jobs ----------------------------------------------------------------------------
def commerce_batch_etl(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch job into a fresh output folder; one report row per output.

    When the publication gate fails the job stops after its diagnostics; the
    report then shows the fact and summaries as not written.
    """
    output_root = shared_dir(spark, "commerce-batch")
    try:
        return job.run_batch_job(spark, _c(spark, root), output_root)
    except job.JobGateFailed as failed:
        return failed.report


def customer_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the customer feed, one load year at a time, into a fresh dimension table."""
    table = tables.merge_feed_into(spark, _c(spark, root), CUSTOMERS, shared_dir(spark, "customer-dimension"))
    return tables.table_view(table, CUSTOMERS)
