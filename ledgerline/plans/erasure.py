"""Removing the personal data of customers who have long been inactive from the landed feeds."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.contracts import CUSTOMERS, ORDERS
from ledgerline.functions.parse import parse_date
from ledgerline.operators.sequence import materialise
from ledgerline.plans.commerce import Commerce

#: Every pseudonym begins so; rows that hold one were treated before and stay as they are.
PSEUDONYM = "erased-"


def _person() -> Column:
    """The customer's id without outer spaces; NULL if it is blank."""
    return F.nullif(F.trim("customer_id"), F.lit(""))


def erase_inactive(c: Commerce, as_of: str = "2025-01-01", keep_days: int = 730) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write treated copies of the customer and order feeds; return both, and what changed in each file.

    A customer is erased if the last valid date among their orders and sign-ups
    is more than ``keep_days`` before ``as_of``. Their profiles are removed, and
    their orders name a pseudonym instead. It is a hash of the id with a random
    key that nobody keeps, so no list leads back to the id, and a task that runs
    again gives the same one. Profiles without an id are judged by their own
    sign-up date. Customers without any valid date stay. Faulty rows are treated
    like others. Treating the copies again changes nothing.
    """
    customers = c.raw(CUSTOMERS).withColumns({"_person": _person(), "_day": parse_date(F.col("signup_date"))})
    orders = c.raw(ORDERS).withColumns({"_person": _person(), "_day": parse_date(F.col("order_date"))})
    old = lambda day: F.coalesce(day < F.date_sub(F.lit(as_of).cast("date"), keep_days), F.lit(False))
    days = customers.select("_person", "_day").unionByName(orders.select("_person", "_day"))
    days = days.where(F.col("_person").isNotNull() & ~F.startswith("_person", F.lit(PSEUDONYM)))
    erased = days.groupBy("_person").agg(F.max("_day").alias("_last")).where(old(F.col("_last"))).select("_person", F.lit(True).alias("_erased"))

    # The key is data, not part of the plan, so that it is in no log of plans.
    key = c.spark.createDataFrame([(secrets.token_hex(32),)], "key string").scalar()
    marked = lambda rows: rows.join(erased, "_person", "left").withColumn("_erased", F.coalesce("_erased", F.lit(False)))
    gone = F.col("_erased") | (F.col("_person").isNull() & old(F.col("_day")))
    customers = marked(customers).withColumn("_erased", gone)
    pseudonym = F.concat(F.lit(PSEUDONYM), F.sha2(F.concat(key, F.lit(":"), F.col("_person")), 256))
    orders = marked(orders).withColumn("customer_id", F.when(F.col("_erased"), pseudonym).otherwise(F.col("customer_id")))

    count = lambda rows, feed, removed, masked: (
        rows.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_erased")).alias("_n"))
        .where("_n > 0")
        .select(F.lit(feed).alias("feed"), "source_file", "rows", (F.col("_n") * removed).alias("removed"), (F.col("_n") * masked).alias("masked"))
    )
    report = materialise(count(customers, "customers", 1, 0).unionByName(count(orders, "orders", 0, 1)), "erasure-report")
    kept = materialise(customers.where(~F.col("_erased")).select(*c.raw(CUSTOMERS).columns), "erased-customers")
    return kept, materialise(orders.select(*c.raw(ORDERS).columns), "erased-orders"), report
