"""Reading raw feeds.

Feeds are all-text tables plus landing columns (source file, line, load time).
They are read either from a landed Parquet table per feed, or straight from
delivered CSV files, in which case the landing columns come from Spark's file
metadata. Every business column is read as text so that bad values survive
for validation.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerline.contracts import FeedContract

#: Timestamps in CSV files, to the microsecond and with their zone.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_feed(spark: SparkSession, root: str, contract: FeedContract) -> DataFrame:
    """Read a landed feed table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{contract.table}.parquet")


def read_landing_csv(spark: SparkSession, path: str, contract: FeedContract) -> DataFrame:
    """Read delivered CSV files of one feed with every business column as text.

    Columns bind by position to the contract's names. Values are not trimmed,
    so leading and trailing spaces survive for validation. source_file is the
    file path, loaded_at the file's modification time, and source_line the
    row's line number, counting the header as line 1. Line numbers assume each
    file is read by one task, which holds for files below
    ``spark.sql.files.maxPartitionBytes``, the usual size of a shard's daily file.
    """
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in contract.names])
    df = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
        .select(*contract.names, "_metadata")
    )
    line = F.row_number().over(
        Window.partitionBy(F.col("_metadata.file_path")).orderBy(F.monotonically_increasing_id())
    )
    return df.select(
        *contract.names,
        F.col("_metadata.file_path").alias("source_file"),
        (line + 1).cast("bigint").alias("source_line"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: object) -> DataFrame:
    """Read CSV files with a header, keeping every value as it was written.

    Commas, doubled quotes, line breaks and outer spaces inside quotes stay. An
    empty field is NULL, and ``""`` is empty text.
    """
    null = uuid.uuid4().hex  # stands for NULL while reading; no value can be equal to it
    return (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, lineSep="\n", escape='"', nullValue=null, emptyValue="")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, timestampFormat=CSV_TIMESTAMP, **options)
        .csv(path)
    )


def read_records(
    spark: SparkSession, path: str, contract: FeedContract, named_by: str | None = None, derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """Read delivered CSV files of one feed without losing anything: (source_file, record, <columns>, malformed, <derived>).

    Values come back character for character, as :func:`read_csv` does. ``record`` is the position in the file, 1 for the first after
    the header, so line breaks in values don't shift it. ``malformed`` holds the
    raw text of records with too few or too many fields, and is NULL otherwise.
    source_file is the file's path, or, if each delivered file has a folder
    ``<named_by>=<name>`` of its own, that name. The columns ``derived`` from a
    record's values are worked out once, as it is read, however often the result is used.

    A file with line breaks in its values can't be split, so one task reads it
    from start to end. Ids that rise in reading order are written with the
    records; each file's smallest one then turns them into positions. These are
    sent to every task, one short row per file, so that records aren't shuffled.
    """
    names = [*contract.names, "malformed", *([named_by] if named_by else [])]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    rows = read_csv(spark, path, schema, columnNameOfCorruptRecord="malformed")
    name = F.col(named_by) if named_by else F.col("_metadata.file_path")
    path = shared_dir(spark, f"records-{contract.feed}")
    values = [*contract.names, "malformed"]
    more = {k: c.alias(k) for k, c in (derived or {}).items()}
    rows.select(name.alias("source_file"), *values, *more.values(), F.monotonically_increasing_id().alias("_id")).write.parquet(path)
    rows = spark.read.parquet(path)
    first = rows.groupBy("source_file").agg(F.min("_id").alias("_first"))
    record = (F.col("_id") - F.col("_first") + 1).alias("record")
    return rows.join(F.broadcast(first), "source_file").select("source_file", record, *values, *more)


def read_typed_csv(spark: SparkSession, path: str, contract: FeedContract) -> DataFrame:
    """Read delivered CSV files with the contract's types applied by the CSV reader.

    Columns bind by position; dates stay text, numbers are read as DECIMAL or
    INT, and values the reader cannot parse become NULL (permissive mode).
    Useful to look at a delivery quickly; validation uses the text read,
    because this one cannot tell a bad value from a missing one.
    """
    kinds = {"decimal": None, "whole": T.IntegerType(), "date": T.StringType(), "text": T.StringType()}
    fields = []
    for c in contract.columns:
        t = T.DecimalType(c.precision, c.scale) if c.kind == "decimal" else kinds[c.kind]
        fields.append(T.StructField(c.name, t, True))
    return spark.read.option("header", True).option("mode", "PERMISSIVE").schema(T.StructType(fields)).csv(path)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the cluster's shared checkpoint folder.

    The folder comes from the session's ``spark.checkpoint.dir`` setting (or
    the checkpoint directory set on the SparkContext), which on a cluster names
    storage every executor can reach. Each call returns a new, unused path.
    A session in local mode without either uses a folder in the machine's
    temporary directory, the one disk all its tasks share; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        ckpt = sc.getCheckpointDir()
        base = ckpt.rsplit("/", 1)[0] if ckpt else None
    if not base and sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="ledgerline-")
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; ledgerline needs a shared folder for its tables")
    return f"{base.rstrip('/')}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"
