"""Money seen over time and split over lines: revenue as it was reported, purchases with their profile, and the line ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.contracts import ARRIVAL_ORDER, ORDERS
from ledgerline.functions.money import MONEY, net_amount, round_money
from ledgerline.functions.parse import utc_date
from ledgerline.operators.asof import known_at
from ledgerline.operators.relations import latest_by_key
from ledgerline.operators.sequence import running_totals
from ledgerline.plans import versions
from ledgerline.plans.commerce import Commerce


def _net() -> Column:
    return net_amount(F.col("total_amount"), F.col("discount_pct")).alias("net_amount")


def revenue_as_reported(c: Commerce) -> DataFrame:
    """Orders and net revenue of each order month as known at the end of each load month in which they changed.

    An order counts in its latest known version. So each load month's version
    cancels the one before and adds itself; the sums of these changes are small,
    and running over them gives what a report showed at the time.
    """
    month = F.trunc(utc_date(F.col("loaded_at")), "month")
    rows = versions.normalised_arrivals(c, ORDERS).withColumn("load_month", month)
    # The latest version per order and load month; then at most one row per month is compared for any order.
    rows = rows.select(F.struct("order_id", "load_month").alias("known"), F.trunc("order_date", "month").alias("order_month"), _net(), *ARRIVAL_ORDER)
    rows = latest_by_key(rows, "known", ARRIVAL_ORDER, ["order_month", "net_amount"]).select("known.*", "order_month", "net_amount")
    before = Window.partitionBy("order_id").orderBy("load_month")
    version = F.struct(F.col("order_month"), F.col("net_amount"))
    rows = rows.select("load_month", version.alias("now"), F.lag(version).over(before).alias("cancelled"))
    signed = [F.struct(F.lit(sign).alias("sign"), F.col(v).alias("v")) for v, sign in (("now", 1), ("cancelled", -1))]
    steps = rows.select("load_month", F.explode(F.array(*signed)).alias("s"))
    counted = steps.where("s.v.net_amount >= 0").groupBy(F.col("s.v.order_month").alias("order_month"), "load_month")
    changes = counted.agg(F.sum("s.sign").alias("order_change"), F.sum(F.col("s.v.net_amount") * F.col("s.sign")).alias("revenue_change"))
    so_far = Window.partitionBy("order_month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.withColumns({"orders": F.sum("order_change").over(so_far), "net_revenue": F.sum("revenue_change").over(so_far)})
        .where("order_change <> 0 or revenue_change <> 0")
        .select("order_month", "load_month", F.col("orders").cast("bigint"), F.col("net_revenue").cast(MONEY), F.col("revenue_change").cast(MONEY))
    )


def orders_with_profile_at_purchase(c: Commerce) -> DataFrame:
    """Each order's latest state with the customer profile that was known on its day.

    Where none was known yet, or the order has no date, the first profile stands
    in and ``known_then`` is false.
    """
    orders = versions.order_status_latest(c).select("order_id", "customer_id", "order_date", _net())
    history = versions.customer_history_scd2(c)
    profiles = history.select("customer_id", utc_date(F.col("valid_from")).alias("order_date"), F.struct("version", "country", "customer_tier").alias("profile"))
    found = known_at(orders, profiles, "customer_id", "order_date", F.col("profile"), "then", "first")
    known = F.col("then").isNotNull() & F.col("order_date").isNotNull()
    profile = F.when(known, F.col("then")).otherwise(F.col("first"))
    return found.select(
        "order_id", "customer_id", "order_date", "net_amount", *[profile[f].alias(f) for f in ("version", "country", "customer_tier")], known.alias("known_then")
    )


def _part_due(amount: Column, weight: Column, total: Column) -> Column:
    """amount × weight / total in cents, rounded half away from zero, from whole numbers of cents."""
    whole = lambda x, digits: x.cast(f"decimal({digits},0)")
    twice = whole(F.abs(amount), 18) * whole(weight, 18) * whole(F.lit(2), 1) + whole(total, 18)
    return F.signum(amount).cast("int") * F.call_function("div", twice, whole(total, 18) * whole(F.lit(2), 1))


def net_sales_ledger(c: Commerce) -> DataFrame:
    """Every order's net amount and refunds spread over its current lines in proportion to their amounts, to the cent.

    The first k lines by id together get the exact part due to them, rounded;
    a line gets what its addition changes. So the shares add up to the order's
    amounts, whatever is rounded. Lines without a positive amount weigh nothing;
    if all of an order's lines do, they share evenly.
    """
    orders = versions.order_status_latest(c).select("order_id", "customer_id", "order_date", _net()).where("net_amount >= 0")
    refunds = versions.return_latest(c).groupBy("order_id").agg(F.sum("refund_amount").alias("refunds"))
    orders = orders.join(refunds, "order_id", "left").withColumn("refunds", F.coalesce("refunds", F.lit(0)).cast(MONEY))
    lines = versions.order_line_latest(c).select("order_id", "item_id", "product_id", "category", round_money(F.col("quantity") * F.col("unit_price")).alias("line_amount"))
    cents = lambda x: (F.col(x) * 100).cast("decimal(20,0)")
    lines = lines.withColumns({"weight": F.coalesce(F.greatest(cents("line_amount"), F.lit(0)), F.lit(0)).cast("decimal(20,0)"), "line": F.lit(1).cast("bigint")})
    lines = running_totals(lines, ["order_id"], [F.col("item_id")], ["weight", "line"])
    even = F.col("total_weight") == 0
    lines = lines.withColumns(
        {
            "upto": F.when(even, F.col("running_line")).otherwise(F.col("running_weight")),
            "own": F.when(even, F.col("line")).otherwise(F.col("weight")),
            "total": F.when(even, F.col("total_line")).otherwise(F.col("total_weight")),
        }
    )
    rows = orders.join(lines, "order_id", "left")

    def share(amount: str) -> Column:
        part = lambda weight: _part_due(cents(amount), weight, F.col("total"))
        return F.when(F.col("item_id").isNull(), F.col(amount)).otherwise((part(F.col("upto")) - part(F.col("upto") - F.col("own"))).cast("decimal(20,0)") / 100)

    return rows.select(
        "order_id", "item_id", "customer_id", "order_date", "product_id", "category", "line_amount",
        share("net_amount").cast(MONEY).alias("net_share"), share("refunds").cast(MONEY).alias("refund_share"),
    )
