"""Contract-driven cleaning: exact de-duplication, then normalisation.

Exact duplicates are removed after numbers are typed but before dates are
parsed and labels folded, so '10.0' and '10.00' collapse while one day written
in two layouts, or one tier in two spellings, stays twice. De-duplication is a
hash aggregate with map-side partial aggregation: copies of a hot record
collapse inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.contracts import FeedContract


def dedup_exact(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column."""
    return df.distinct()


def normalise(df: DataFrame, contract: FeedContract) -> DataFrame:
    """Parse dates, fold labels and fill defaults as the contract says."""
    return df.select(*contract.normalised_columns())


def conform(typed_rows: DataFrame, contract: FeedContract) -> DataFrame:
    """Typed accepted rows → de-duplicated, normalised clean rows."""
    return normalise(dedup_exact(typed_rows.select(*contract.names)), contract)
