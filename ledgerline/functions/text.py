"""Text normalisation for labels such as tiers, categories and reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column) -> Column:
    """Trim spaces and lower-case; NULL stays NULL and only spaces becomes ''."""
    return F.lower(F.trim(c))


def label_key(c: Column, missing: str) -> Column:
    """Folded label, with ``missing`` for NULL or empty values."""
    folded = fold(c)
    return F.when(folded.isNull() | (folded == ""), F.lit(missing)).otherwise(folded)
