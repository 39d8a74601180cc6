"""Commerce analytics over the order view, the item fact and the clean returns.

Revenue, customer, product and return reports beyond the published
summaries. Each function takes a :class:`~ledgerline.plans.commerce.Commerce`
and returns one DataFrame. Order values come from the order view (one row per
order); line values from the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import ratio, round_money
from ledgerline.functions.text import fold, label_key
from ledgerline.operators.measures import incidence_rate
from ledgerline.operators.relations import dealt, join_null_safe
from ledgerline.operators.sequence import materialise, positions, previous_row
from ledgerline.plans import summaries
from ledgerline.plans.commerce import Commerce

# Order statuses reported as their own columns, in column order.
STATUSES = ("shipped", "delivered", "cancelled", "pending", "processing", "returned")


def monthly_net_revenue_by_country(c: Commerce) -> DataFrame:
    """Net revenue, orders, buyers and average order value per country and month."""
    out = c.order_view.groupBy("country", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        round_money(F.sum("net_amount")).alias("net_revenue"),
    )
    return out.withColumn(
        "avg_order_value", round_money(F.try_divide(F.col("net_revenue"), F.col("orders").cast("decimal(20,0)")))
    )


def approx_buyers_by_country_month(c: Commerce, lg_k: int = 14) -> DataFrame:
    """Approximate distinct buyers per country and month from mergeable HLL sketches."""
    return c.order_view.groupBy("country", "order_year", "order_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_buyers")
    )


def approx_buyers_per_product(c: Commerce, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers per product from HLL sketches."""
    rows = c.fact.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_buyers")
    )


def approx_order_value_quantiles(c: Commerce, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order net value per year.

    Greenwald-Khanna summaries of bounded size per group; the rank error is at
    most 1 / accuracy of the group's orders.
    """
    out = c.order_view.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("net_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "order_year",
        "orders",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50_net", "p90_net", "p99_net"])],
    )


def approx_heavy_products(c: Commerce, support: float = 0.01, max_tracked: int = 10_000) -> DataFrame:
    """Products on at least ``support`` of all clean lines, from one frequent-items sketch pass.

    The sketch tracks at most ``max_tracked`` items per task and estimates
    each count within about 3.5 / (0.75 × max_tracked) of the line count, so
    keeping estimates at or above three quarters of the support keeps every
    product above the support and none below half of it.
    """
    k = int(2 / support)
    summary = c.clean_lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(product_id, {k}, {max_tracked})").alias("_top"),
    )
    items = summary.select("n", F.explode("_top").alias("_t")).select(
        "n", F.col("_t.item").alias("product_id"), F.col("_t.count").cast("bigint").alias("est_lines")
    )
    items = items.where(F.col("product_id").isNotNull() & (F.col("est_lines") >= F.col("n") * (0.75 * support)))
    return items.select("product_id", "est_lines", (F.col("est_lines") / F.col("n")).alias("share"))


def stratified_order_sample(c: Commerce, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``fraction`` of the orders of every country.

    Orders are put in a pseudo-random order within their country by a seeded
    hash of the order id, and the first round(fraction × n) of each country are
    kept, so every order of a stratum has the same chance and the sample size
    per stratum is exact.
    """
    ov = c.order_view.withColumn("_draw", F.xxhash64(F.lit(seed), F.col("order_id")))
    ranked = positions(ov, ["country"], [F.col("_draw").asc(), F.col("order_id").asc()], name="_pos", size_name="_n")
    keep = F.col("_pos") <= F.round(F.col("_n") * F.lit(fraction))
    return ranked.where(keep).select(*c.order_view.columns)


def customer_360_summary(c: Commerce) -> DataFrame:
    """One row per buying customer: orders, spend, dates, returns and refunds."""
    ov = c.order_view.where(F.col("customer_id").isNotNull())
    orders = ov.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        round_money(F.sum("net_amount")).alias("net_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    matched = c.clean_returns.select("order_id", "refund_amount").join(ov.select("order_id", "customer_id"), "order_id")
    rets = matched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_distinct("order_id").alias("returned_orders"),
        round_money(F.sum("refund_amount")).alias("refund_total"),
    )
    out = orders.join(rets, "customer_id", "left").select(
        "customer_id",
        "orders",
        "net_spend",
        "first_order_date",
        "last_order_date",
        F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
        F.coalesce("returned_orders", F.lit(0)).cast("bigint").alias("returned_orders"),
        F.coalesce("refund_total", F.lit(0).cast("decimal(18,2)")).alias("refund_total"),
    )
    return out.withColumn("refund_ratio", ratio(F.col("refund_total"), F.col("net_spend")))


def category_yoy_growth(c: Commerce) -> DataFrame:
    """Category revenue per month against the same month a year earlier."""
    share = summaries.category_monthly_revenue_share(c.fact).where(
        F.col("order_year").isNotNull() & F.col("order_month").isNotNull()
    )
    cur = share.select("order_year", "order_month", "category", F.col("category_revenue").alias("revenue"))
    prior = share.select(
        (F.col("order_year") + 1).alias("order_year"),
        "order_month",
        "category",
        F.col("category_revenue").alias("prior_revenue"),
    )
    out = join_null_safe(cur, prior, ["order_year", "order_month", "category"], "left")
    return out.withColumn("growth", ratio(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")))


def return_reason_mix_by_category(c: Commerce) -> DataFrame:
    """How each category's returned orders split across return reasons."""
    pairs = c.fact.select("category", "order_id").distinct()
    rets = c.clean_returns.select("order_id", label_key(F.col("reason"), "unspecified").alias("reason_key"))
    counts = pairs.join(rets, "order_id").groupBy("category", "reason_key").agg(F.count(F.lit(1)).alias("returns"))
    total = F.sum("returns").over(Window.partitionBy("category"))
    return counts.withColumn("share", ratio(F.col("returns"), total))


def return_rate_by_product(c: Commerce) -> DataFrame:
    """For every product, the share of orders containing it that had a return."""
    rows = c.fact.where(F.col("product_id").isNotNull())
    return incidence_rate(rows, ["product_id"], "order_id", c.clean_returns, total_name="orders").select(
        "product_id", "orders", "returned_orders", "return_rate"
    )


def return_lag_by_reason(c: Commerce) -> DataFrame:
    """Days from order to return per reason: count, mean, median and maximum."""
    matched = c.clean_returns.join(c.order_view.select("order_id", "order_date"), "order_id").where(
        F.col("return_date").isNotNull() & F.col("order_date").isNotNull()
    )
    lags = matched.select(
        label_key(F.col("reason"), "unspecified").alias("reason_key"),
        F.datediff("return_date", "order_date").alias("lag"),
    )
    ranked = positions(lags, ["reason_key"], [F.col("lag").asc()], name="_pos", size_name="_n")
    return ranked.groupBy("reason_key").agg(
        F.count(F.lit(1)).alias("returns"),
        ratio(F.sum("lag"), F.count(F.lit(1)), 2).alias("avg_lag_days"),
        F.min(F.when(F.col("_pos") == F.floor((F.col("_n") + 1) / 2), F.col("lag"))).cast("int").alias("median_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def refunds_by_reason_month(c: Commerce) -> DataFrame:
    """Refund totals and counts by month of return and reason, faulty refunds included."""
    r = c.clean_returns.select(
        F.trunc("return_date", "month").alias("return_month"),
        label_key(F.col("reason"), "unspecified").alias("reason_key"),
        "refund_amount",
    )
    return r.groupBy("return_month", "reason_key").agg(
        F.count(F.lit(1)).alias("returns"),
        round_money(F.sum("refund_amount")).alias("refund_total"),
        F.count_if(F.col("refund_amount").isNull()).alias("null_refunds"),
        F.count_if(F.col("refund_amount") < 0).alias("negative_refunds"),
    )


def order_value_percentiles(c: Commerce) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of order net value per year."""
    ranked = positions(c.order_view, ["order_year"], [F.col("net_amount").asc()], name="_pos", size_name="_n")
    picks = []
    for name, num, den in (("p50_net", 1, 2), ("p90_net", 9, 10), ("p99_net", 99, 100)):
        target = F.floor((F.col("_n") * num + (den - 1)) / den)
        picks.append(F.min(F.when(F.col("_pos") == target, F.col("net_amount"))).alias(name))
    return ranked.groupBy("order_year").agg(F.count(F.lit(1)).alias("orders"), *picks)


def basket_product_pairs(c: Commerce, min_orders: int = 10) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` distinct orders.

    Only products themselves in at least ``min_orders`` orders can form such a
    pair, so baskets are first pruned to those products; each order then
    contributes the pairs of its remaining distinct products.
    """
    baskets = c.fact.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    baskets = materialise(baskets, "baskets")
    frequent = (
        baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_support")).where(F.col("_support") >= min_orders)
    )
    kept = dealt(baskets.join(frequent.select("product_id"), "product_id", "left_semi"), "order_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )


def first_order_after_signup(c: Commerce) -> DataFrame:
    """Days each customer took from signing up to the first order."""
    out = (
        c.order_view.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"), F.min("order_date").alias("first_order_date"))
    )
    return out.withColumn("days_to_first_order", F.datediff("first_order_date", "signup_date"))


def product_daily_sales(c: Commerce) -> DataFrame:
    """Units, gross revenue and lines per product per day.

    A hash aggregate with map-side partial aggregation, so the hot product is
    summed inside each map task before the shuffle.
    """
    rows = c.fact.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    return rows.groupBy("order_date", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        round_money(F.sum("line_item_amount")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def category_backfill_by_product(c: Commerce) -> DataFrame:
    """Fill missing line categories from the product's most frequent known category."""
    lines = c.clean_lines
    known = lines.where(F.col("product_id").isNotNull() & ~F.col("category").isin("unknown", ""))
    counts = known.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("product_id").agg(F.min(F.struct((-F.col("_n")).alias("_neg"), "category")).alias("_b"))
    best = best.select("product_id", F.col("_b.category").alias("category_after"))
    missing = lines.where(F.col("product_id").isNotNull() & F.col("category").isin("unknown", ""))
    return missing.join(best, "product_id", "left").select(
        "item_id", "order_id", "product_id", F.col("category").alias("category_before"), "category_after"
    )


def purchase_sessions(c: Commerce, gap_days: int = 30) -> DataFrame:
    """Each customer's orders grouped into sessions split by more than ``gap_days`` quiet days.

    Orders are first summed per customer and day, so the session window holds
    one row per distinct order day of a customer, not one per order.
    """
    ov = c.order_view.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    daily = ov.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("net_amount").alias("_net")
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gap = F.datediff("order_date", F.lag("order_date").over(w))
    daily = daily.withColumn("_new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    daily = daily.withColumn("session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return daily.groupBy("customer_id", "session_no").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("_orders").cast("bigint").alias("orders"),
        round_money(F.sum("_net")).alias("net_revenue"),
    )


def rollup_level(gid: F.Column) -> F.Column:
    """The rollup level of a row from its grouping id over (country, customer_tier)."""
    return F.when(gid == 0, "country_tier").when(gid == 1, "country").otherwise("total")


def revenue_rollup_country_tier(c: Commerce) -> DataFrame:
    """Net revenue and orders by country and tier, with country subtotals and a grand total."""
    out = c.order_view.rollup("country", "customer_tier").agg(
        F.count(F.lit(1)).alias("orders"),
        round_money(F.sum("net_amount")).alias("net_revenue"),
        F.grouping_id().alias("_gid"),
    )
    return out.select(rollup_level(F.col("_gid")).alias("level"), "country", "customer_tier", "orders", "net_revenue")


def order_status_by_month(c: Commerce, latest: DataFrame) -> DataFrame:
    """Month-by-status counts of orders by their latest status."""
    key = fold(F.col("status"))
    rows = latest.select(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"), key.alias("_k")
    )
    counts = [F.count_if(F.col("_k") == s).alias(s) for s in STATUSES]
    out = rows.groupBy("order_year", "order_month").agg(F.count(F.lit(1)).alias("_all"), *counts)
    other = F.col("_all")
    for s in STATUSES:
        other = other - F.col(s)
    return out.select("order_year", "order_month", *STATUSES, other.alias("other"))


def customer_rfm(c: Commerce, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary value per customer as of ``as_of``."""
    out = c.order_view.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        round_money(F.sum("net_amount")).alias("monetary"),
    )
    return out.select(
        "customer_id",
        "last_order_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def signup_cohort_retention(c: Commerce) -> DataFrame:
    """Per signup-month cohort, buyers ordering in each month after signup."""
    rows = c.order_view.where(F.col("signup_date").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id",
        F.trunc("signup_date", "month").alias("cohort_month"),
        (
            (F.year("order_date") * 12 + F.month("order_date")) - (F.year("signup_date") * 12 + F.month("signup_date"))
        ).alias("month_offset"),
    )
    active = rows.groupBy("cohort_month", "month_offset").agg(F.count_distinct("customer_id").alias("active_customers"))
    cohort = rows.groupBy("cohort_month").agg(F.count_distinct("customer_id").alias("cohort_buyers"))
    out = active.join(cohort, "cohort_month")
    return out.select(
        "cohort_month",
        F.col("month_offset").cast("int"),
        "active_customers",
        "cohort_buyers",
        ratio(F.col("active_customers"), F.col("cohort_buyers")).alias("retention"),
    )


def repeat_purchase_rate(c: Commerce) -> DataFrame:
    """Per country, the share of buying customers who ordered more than once."""
    per = c.order_view.groupBy("country", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    out = per.groupBy("country").agg(
        F.count("customer_id").alias("buyers"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("_n") >= 2)).alias("repeat_buyers"),
    )
    return out.withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers")))


def days_between_orders(c: Commerce) -> DataFrame:
    """For every order, the customer's previous order and the days since it."""
    ov = c.order_view.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "order_date"
    )
    prev = previous_row(ov, ["customer_id"], [F.col("order_date").asc(), F.col("order_id").asc()], ["order_id", "order_date"])
    return prev.select(
        "order_id",
        "customer_id",
        "order_date",
        "previous_order_id",
        "previous_order_date",
        F.datediff("order_date", "previous_order_date").alias("days_since_previous"),
    )


def customer_spend_deciles(c: Commerce) -> DataFrame:
    """Customers in ten equal-count deciles of lifetime net spend, decile 1 the top."""
    spend = (
        c.order_view.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(round_money(F.sum("net_amount")).alias("net_spend"))
    )
    ranked = positions(
        spend, [], [F.col("net_spend").desc_nulls_last(), F.col("customer_id").asc()], name="_pos", size_name="_n"
    )
    decile = F.floor((F.col("_pos") * 10 + F.col("_n") - 1) / F.col("_n")).cast("int")
    return ranked.select("customer_id", "net_spend", decile.alias("spend_decile"))


def top_products_by_category(c: Commerce, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by gross line revenue in each category.

    Ranks run over one row per (category, product), bounded by the product
    catalog, not by the number of lines.
    """
    sales = c.fact.where(F.col("product_id").isNotNull()).groupBy("category", "product_id").agg(
        round_money(F.sum("line_item_amount")).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    ranked = sales.withColumn("product_rank", F.row_number().over(w)).where(F.col("product_rank") <= k)
    return ranked.select("category", "product_rank", "product_id", "revenue", "units")


def discount_band_revenue(c: Commerce) -> DataFrame:
    """Gross, net and discount given per discount band."""
    d = F.col("discount_pct")
    band = (
        F.when(d == 0, "none").when((d > 0) & (d <= 10), "up_to_10").when(d <= 25, "up_to_25").otherwise("over_25")
    )
    out = c.order_view.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"),
        round_money(F.sum("total_amount")).alias("gross"),
        round_money(F.sum("net_amount")).alias("net"),
    )
    return out.withColumn("discount_given", (F.col("gross") - F.col("net")).cast("decimal(18,2)"))


def unmatched_returns(c: Commerce) -> DataFrame:
    """Clean returns whose order is not in the fact, which refund reports ignore, and why it isn't."""
    columns = c.clean_returns.columns
    unmatched = c.clean_returns.join(c.order_view.select("order_id"), "order_id", "left_anti")
    known = c.clean_orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    cause = F.when(F.col("_known"), "order_not_in_fact").otherwise("unknown_order")
    return unmatched.join(known, "order_id", "left").select(*columns, cause.alias("cause"))


def order_total_line_mismatch(c: Commerce, shipping_fee: str = "4.99") -> DataFrame:
    """Orders whose header total differs from their line sum by other than 0 or the shipping fee."""
    per_item = c.fact.groupBy("order_id", "item_id").agg(F.min("line_item_amount").alias("_amt"))
    lines = per_item.groupBy("order_id").agg(round_money(F.sum("_amt")).alias("lines_amount"))
    out = c.order_view.select("order_id", "total_amount").join(lines, "order_id", "left")
    out = out.withColumn("difference", (F.col("total_amount") - F.col("lines_amount")).cast("decimal(18,2)"))
    fee = F.lit(shipping_fee).cast("decimal(18,2)")
    return out.where(F.col("difference").isNull() | ~F.col("difference").isin(F.lit(0).cast("decimal(18,2)"), fee))


def weekly_revenue_moving_average(c: Commerce, weeks: int = 4) -> DataFrame:
    """Weekly net revenue (weeks from Monday) with a trailing ``weeks``-week moving average.

    Every week from the first to the last with orders has a row. The moving
    average is the mean over the current week and up to ``weeks - 1`` before it.
    The window runs over one row per week, bounded by the time span of the data.
    """
    ov = c.order_view.where(F.col("order_date").isNotNull())
    weekly = ov.groupBy(F.date_trunc("week", "order_date").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("orders"), round_money(F.sum("net_amount")).alias("net_revenue")
    )
    span = weekly.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).where("first IS NOT NULL")
    every = span.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    weekly = every.join(weekly, "week_start", "left").select(
        "week_start",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("net_revenue", F.lit(0)).cast("decimal(18,2)").alias("net_revenue"),
    )
    w = Window.orderBy("week_start").rowsBetween(-(weeks - 1), 0)
    mean = F.sum("net_revenue").over(w) / F.count(F.lit(1)).over(w)
    return weekly.withColumn("moving_avg_4w", round_money(mean))


def cumulative_refund_anomalies(c: Commerce, latest_returns: DataFrame) -> DataFrame:
    """Orders whose refunds together, each return in its latest version, exceed the net amount."""
    matched = latest_returns.select("order_id", "refund_amount").join(
        c.order_view.select("order_id", "customer_id", "net_amount"), "order_id"
    )
    per = matched.groupBy("order_id", "customer_id", "net_amount").agg(
        F.count(F.lit(1)).alias("returns"), round_money(F.sum("refund_amount")).alias("total_refund")
    )
    per = per.where(F.col("total_refund").isNotNull() & (F.col("total_refund") > F.col("net_amount")))
    return per.withColumn("excess", (F.col("total_refund") - F.col("net_amount")).cast("decimal(18,2)"))
