"""Visits of users, grouped from the stream of their events as they happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.clock import micros_ntz, ntz_micros
from ledgerline.plans.events import PURCHASE

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)


def stream_activity_sessions(stream: DataFrame, out: str, checkpoint: str, gap_minutes: int = 30, delay: str = "10 minutes") -> None:
    """Process all events that have arrived, and write each finished session once to ``out``.

    A session ends when its user does nothing for more than ``gap_minutes``. It
    is written when the watermark, ``delay`` behind the latest event, has passed that gap; then
    its state is forgotten. Open sessions and progress stay in ``checkpoint``,
    so the next run continues where this one stopped. Events equal in all
    columns count once; those without a time or user are left out. An event
    that arrives later than ``delay`` may be dropped.
    """
    at = F.timestamp_micros(ntz_micros("ts"))
    # One condition on the event time, which Spark doesn't check before it has moved the watermark:
    # events without a user, such as the closing one, move it too.
    whose = F.when(F.col("user_id").isNotNull(), F.col("at")).isNotNull()
    events = stream.withColumn("at", at).withWatermark("at", delay).where(whose)
    events = events.dropDuplicates(["at", *[c for c in stream.columns if c != "ts"]])
    visits = events.groupBy("user_id", F.session_window("at", f"{gap_minutes} minutes").alias("visit")).agg(
        F.max(F.unix_micros("at")).alias("last"), F.count(F.lit(1)).alias("events"), F.count_if(F.coalesce(F.col("event_type") == PURCHASE, F.lit(False))).alias("purchases")
    )
    visits = visits.select("user_id", F.unix_micros("visit.start").alias("first"), "last", "events", "purchases")
    query = visits.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def closing_event(spark: SparkSession, last_micros: int, gap_minutes: int = 30, delay_minutes: int = 10) -> DataFrame:
    """An event of nobody, late enough after the last one that all open sessions end. It closes a stream for good."""
    at = spark.createDataFrame([(last_micros + (gap_minutes + delay_minutes + 1) * 60_000_000,)], "at bigint").select(micros_ntz("at").alias("ts"))
    return at.select(*[F.col("ts") if f.name == "ts" else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENTS])


def sessions_written(spark: SparkSession, out: str) -> DataFrame:
    """The sessions that have been written to ``out``."""
    rows = spark.read.schema("user_id bigint, first bigint, last bigint, events bigint, purchases bigint").parquet(out)
    return rows.select("user_id", micros_ntz("first").alias("session_start"), micros_ntz("last").alias("session_end"), "events", "purchases")
