"""Idempotent writers: each call replaces its output folder whole.

The fact is written as Parquet partitioned by order year and month with a
static overwrite, so a rewrite never leaves a stale month behind even when
the session is set to dynamic partition overwrite. CSV outputs carry a header;
the quarantine writer keeps leading and trailing spaces, because a padded
value may be exactly why the row was rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.sequence import materialise
from ledgerline.sources.feeds import CSV_TIMESTAMP, read_csv

FACT_PARTITIONS = ("order_year", "order_month")


def write_partitioned_parquet(df: DataFrame, path: str, partition_by=FACT_PARTITIONS) -> None:
    """Replace ``path`` with ``df`` as Parquet partitioned by ``partition_by``.

    Each task that works out rows first writes them aside by partition. Tasks that
    each read many of these small files, which lie together by partition, then
    write few files per partition, and share a large one. So rows aren't shuffled.
    """
    (
        materialise(df, "partitioned-rows", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as CSV part files with a header; values keep their spaces, and quotes are doubled."""
    (
        df.write.mode("overwrite")
        .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, timestampFormat=CSV_TIMESTAMP)
        .csv(path)
    )


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as :func:`write_csv` does, and return what the files hold."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


#: Rejected rows are written like any others.
write_quarantine = write_csv
