"""Validation against a feed contract, and the publication gate.

Every rule of a contract becomes one ``CASE WHEN`` producing its label; the
labels of a row are gathered into one array in rule order. A row with an empty
array is accepted, any other row is quarantined, so each input row lands on
exactly one side without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.contracts import LANDING_COLUMNS, FeedContract

REASONS = "_reasons"


def rejection_reasons(contract: FeedContract) -> Column:
    """Array of the labels of every rule the row fails, in rule order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in contract.rules()]))


def with_reasons(raw: DataFrame, contract: FeedContract) -> DataFrame:
    """The raw rows with their array of failure labels."""
    return raw.withColumn(REASONS, rejection_reasons(contract))


def quarantined(raw: DataFrame, contract: FeedContract) -> DataFrame:
    """Rows failing any rule, exactly as read, plus ``rejection_reason``.

    rejection_reason joins the labels of all failed rules with '; '.
    """
    cols = [c for c in raw.columns if c != REASONS]
    return (
        with_reasons(raw, contract)
        .where(F.size(REASONS) > 0)
        .select(*cols, F.array_join(REASONS, "; ").alias("rejection_reason"))
    )


def accepted(raw: DataFrame, contract: FeedContract) -> DataFrame:
    """Rows passing every rule, still as text."""
    cols = [c for c in raw.columns if c != REASONS]
    return with_reasons(raw, contract).where(F.size(REASONS) == 0).select(*cols)


def typed(
    accepted_rows: DataFrame, contract: FeedContract, keep_landing: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Accepted rows with numbers typed, and the columns ``carry``; dates remain text until normalised."""
    extra = [c for c in LANDING_COLUMNS if keep_landing and c in accepted_rows.columns] + list(carry)
    return accepted_rows.select(*contract.typed_columns(), *extra)


@dataclass(frozen=True)
class GateCheck:
    """One publication check: its name and the condition a failing row meets."""

    name: str
    condition: Column


def fact_gate_checks() -> list[GateCheck]:
    """The item fact's publication checks, in enforcement order."""
    return [
        GateCheck(
            "missing_customer_info",
            F.col("country").isNull() | F.col("customer_tier").isNull() | F.col("email").isNull(),
        ),
        GateCheck("null_net_amount", F.col("net_amount").isNull()),
        GateCheck("negative_net_amount", F.col("net_amount") < 0),
    ]


def gate_report(df: DataFrame, checks: list[GateCheck], rows_name: str = "fact_rows") -> DataFrame:
    """One row: the row count, the count of rows failing each check, and passed.

    All checks are evaluated in a single pass over ``df``.
    """
    counts = [F.count_if(F.coalesce(ch.condition, F.lit(False))).alias(ch.name) for ch in checks]
    passed = F.lit(True)
    for ch in checks:
        passed = passed & (F.col(ch.name) == 0)
    return df.agg(F.count(F.lit(1)).alias(rows_name), *counts).withColumn("passed", passed)


def gate_violations(df: DataFrame, checks: list[GateCheck], columns: list[str]) -> DataFrame:
    """One row per (row, failed check): ``check`` then the chosen columns."""
    failed = F.array_compact(
        F.array(*[F.when(F.coalesce(ch.condition, F.lit(False)), F.lit(ch.name)) for ch in checks])
    )
    return df.select(F.explode(failed).alias("check"), *columns)


class GateFailed(ValueError):
    """Raised when a publication check fails in enforcing mode."""


def enforce(report_row, checks: list[GateCheck]) -> None:
    """Raise :class:`GateFailed` naming the first failed check, in check order."""
    for ch in checks:
        n = report_row[ch.name]
        if n:
            raise GateFailed(f"quality gate failed: {ch.name} ({n} rows)")
