"""The streaming jobs as queries of (spark, root): stream the landed feeds, then read the results.

``root`` is a folder of landed feed tables (``<table>*.parquet``, files or
folders of files); each job streams the rows of its feeds in load order, stops
and continues after each part, and returns what it wrote. Checkpoints and outputs go to a fresh folder in the
session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.contracts import CUSTOMERS, FEEDS, ORDERS, RETURNS, FeedContract
from ledgerline.plans.tables import table_view
from ledgerline.sources.feeds import shared_dir


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = shared_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"
