"""The batch job: four raw feeds in; quarantines, diagnostics, a gated fact and seven summaries out.

Order of work, so that a failed run still explains itself:

1. the four quarantines, the orphaned lines and the negative-net rows are
   written (diagnostics, always);
2. the publication gate is evaluated in one pass over the fact, which, like the
   negative-net rows, is a filter of the joined item rows staged once;
3. only if the gate passes, the fact is published as Parquet partitioned by
   order year and month, and the seven summaries are computed from the
   published copy (partition-pruned, column-pruned reads) and written.

Every output replaces its folder whole, so a rerun leaves nothing stale. The
job returns one row per output: its path, its row count and whether it was
written; when the gate fails it raises :class:`JobGateFailed`, which carries
that report, with the gated outputs' would-be counts marked unwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.contracts import CUSTOMERS, ORDER_LINES, ORDERS, RETURNS
from ledgerline.operators import quality
from ledgerline.operators.sequence import materialise
from ledgerline.plans import summaries
from ledgerline.plans.commerce import FACT_COLUMNS, Commerce, order_view_from, split_by_net
from ledgerline.sinks.writers import write_csv, write_partitioned_parquet, write_quarantine
from ledgerline.sources.feeds import read_csv

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("output", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("written", T.BooleanType(), False),
    ]
)

FACT_OUTPUT = "enriched_orders"


class JobGateFailed(quality.GateFailed):
    """The publication gate failed; ``report`` lists every output and whether it was written."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def summary_frames(fact: DataFrame, returns: DataFrame) -> dict[str, DataFrame]:
    """The seven summaries over a fact and the clean returns, by output path; five of them share one order view, which is written once."""
    ov = materialise(order_view_from(fact), "order-view")
    return {
        "summaries/customer_lifetime_rankings": summaries.customer_lifetime_rankings(ov),
        "summaries/customer_7_day_rolling_orders": summaries.customer_7_day_rolling_orders(ov),
        "summaries/category_monthly_revenue_share": summaries.category_monthly_revenue_share(fact),
        "summaries/return_rate_by_category": summaries.return_rate_by_category(fact, returns),
        "summaries/return_rate_by_customer_tier": summaries.return_rate_by_customer_tier(ov, returns),
        "summaries/top_10_refund_customers": summaries.top_10_refund_customers(ov, returns),
        "summaries/refund_anomalies": summaries.refund_anomalies(ov, returns),
    }


def read_published_fact(fact: DataFrame, path: str) -> DataFrame:
    """The fact as published at ``path``, with the columns of ``fact``, also if it has no rows."""
    return fact.sparkSession.read.schema(fact.schema).parquet(path).select(*FACT_COLUMNS)


def publish_fact(feeds: Commerce, path: str) -> tuple[DataFrame, DataFrame]:
    """Stage the fact, run its gate, then publish it partitioned by month: (the published fact, the gate's report).

    The gate is reported, not enforced; callers that must not publish a failing
    fact use :func:`run_batch_job`.
    """
    fact = materialise(feeds.fact.select(*FACT_COLUMNS), "staged-fact")
    report = materialise(quality.gate_report(fact, quality.fact_gate_checks()), "gate-report")
    write_partitioned_parquet(fact, path)
    return read_published_fact(fact, path), report


def run_batch_job(spark: SparkSession, feeds: Commerce, output_root: str, enforce_gate: bool = True) -> DataFrame:
    """Run the whole job over ``feeds`` into ``output_root`` and return the output report."""
    out = output_root.rstrip("/")
    report: list[tuple[str, int, bool]] = []

    def write_counted(df: DataFrame, writer, path: str) -> int:
        """Write ``df``, then count the rows that were written by reading them back."""
        writer(df, path)
        return read_csv(spark, path, df.schema).count()

    # The joined item rows feed both the suspicious output and the fact. They
    # are staged as a table, so the joins run once and no executor has to hold them.
    joined = materialise(feeds.joined_items.select(*FACT_COLUMNS), "staged-items")
    fact, negative = split_by_net(joined)
    diagnostics = {
        "rejected/orders": (feeds.quarantine(ORDERS), write_quarantine),
        "rejected/order_items": (feeds.quarantine(ORDER_LINES), write_quarantine),
        "rejected/customers": (feeds.quarantine(CUSTOMERS), write_quarantine),
        "rejected/returns": (feeds.quarantine(RETURNS), write_quarantine),
        "orphaned_order_items": (feeds.orphaned_lines, write_csv),
        "rejected/negative_net_amount": (negative, write_quarantine),
    }
    for name, (df, writer) in diagnostics.items():
        report.append((name, write_counted(df, writer, f"{out}/{name}"), True))
    checks = quality.fact_gate_checks()
    gate = quality.gate_report(fact, checks).first()
    if not gate["passed"]:
        pending = summary_frames(fact, feeds.clean_returns)
        report.append((FACT_OUTPUT, gate["fact_rows"], False))
        report.extend((name, df.count(), False) for name, df in pending.items())
        frame = spark.createDataFrame(report, REPORT_SCHEMA)
        try:
            quality.enforce(gate, checks)
        except quality.GateFailed as failed:
            if enforce_gate:
                raise JobGateFailed(str(failed), frame) from failed
        return frame
    write_partitioned_parquet(fact, f"{out}/{FACT_OUTPUT}")

    published = read_published_fact(fact, f"{out}/{FACT_OUTPUT}")
    report.append((FACT_OUTPUT, published.count(), True))
    for name, df in summary_frames(published, feeds.clean_returns).items():
        report.append((name, write_counted(df, write_csv, f"{out}/{name}"), True))
    return spark.createDataFrame(report, REPORT_SCHEMA)
