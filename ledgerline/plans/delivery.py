"""Validated ingest straight from delivered CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.contracts import FEEDS
from ledgerline.operators import quality
from ledgerline.sinks.writers import write_quarantine
from ledgerline.sources.feeds import read_records

#: The reason given for a record with too few or too many fields.
MALFORMED = "malformed_record"


def ingest_delivery(spark: SparkSession, deliveries: Mapping[str, str], output_root: str, named_by: str | None = None) -> DataFrame:
    """Read every feed's delivered files, and write its accepted and its quarantined records.

    ``deliveries`` maps feeds to the folders of their files. Accepted records
    become typed Parquet rows in ``accepted/<feed>``; all others are written as
    CSV with their reasons, untrimmed, to ``rejected/<feed>``. Returns one row
    per record: where it stands, its values as read, and its reasons, NULL if it
    was accepted. Each record is on exactly one side.
    """
    out, reports = output_root.rstrip("/"), []
    for contract in FEEDS:
        if contract.feed not in deliveries:
            continue
        rules = [*contract.rules(), (MALFORMED, F.col("malformed").isNotNull())]
        reason = F.nullif(F.concat_ws("; ", *[F.when(failed, F.lit(label)) for label, failed in rules]), F.lit(""))
        records = read_records(spark, deliveries[contract.feed], contract, named_by, {"rejection_reason": reason})
        place = ["source_file", "record"]
        good = records.where("rejection_reason is null")
        quality.typed(good, contract, carry=place).write.mode("overwrite").parquet(f"{out}/accepted/{contract.feed}")
        bad = records.where("rejection_reason is not null").select(*contract.names, "malformed", *place, "rejection_reason")
        write_quarantine(bad, f"{out}/rejected/{contract.feed}")
        reports.append(records.select(F.lit(contract.feed).alias("feed"), *place, F.array(*contract.names).alias("fields"), "rejection_reason"))
    return reduce(DataFrame.union, reports)
