"""Ingest of delivered CSV files: nothing is lost or changed, and every record is on one side. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.contracts import CUSTOMERS, RETURNS
from ledgerline.plans.delivery import ingest_delivery
from ledgerline.sources.feeds import read_csv, read_records

HEADER = "customer_id,signup_date,country,customer_tier,email\n"
ROWS = [
    ["C1", "2024-01-05", 'Cote "d\'Or", FR', " gold ", "a@example.com"],
    ["C2", "31/12/2023", "two\nlines\r\n\rand more", "", None],
    [None, "not-a-date", "#tag\\", '"', "\t"],
    ["", None, None, None, None],
    [None] * 5,
    ["C3", None, "x" * 50_000, "é😀", ",\n,"],
]


def line(values, end="\n"):
    return ",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in values) + end


@pytest.fixture
def folder(tmp_path):
    files = tmp_path / "customers"
    files.mkdir()
    (files / "one.csv").write_text(HEADER + "".join(map(line, ROWS)), newline="")
    (files / "two.csv").write_text(HEADER + line(ROWS[0], ""), newline="")
    (files / "empty.csv").write_text(HEADER, newline="")
    return files


def test_values_come_back_unchanged(spark, folder):
    found = read_records(spark, str(folder), CUSTOMERS).collect()
    by_place = {(r["source_file"].rsplit("/", 1)[1], r["record"]): list(r)[2:] for r in found}
    assert by_place == {("one.csv", i + 1): [*row, None] for i, row in enumerate(ROWS)} | {("two.csv", 1): [*ROWS[0], None]}


def test_records_are_numbered_without_a_shuffle(spark, folder):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = read_records(spark, str(folder), CUSTOMERS, derived={"size": F.length("country")})
        plan = records._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert all(r["size"] == (None if r["country"] is None else len(r["country"])) for r in records.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_each_record_is_accepted_or_quarantined(spark, folder, tmp_path):
    with (folder / "ragged.csv").open("w", newline="") as file:
        file.write(HEADER + '"C4","2024-01-05"\n' + line(["C5", None, "a", "b", "c", "one too many"]) + line(["C6", None, None, None, None]))
    (tmp_path / "returns").mkdir()
    found = ingest_delivery(spark, {"customers": str(folder), "returns": str(tmp_path / "returns")}, str(tmp_path / "out")).collect()
    reasons = {(r["source_file"].rsplit("/", 1)[1], r["record"]): r["rejection_reason"] for r in found}
    missing = "missing_required_customer_id"
    assert reasons == {
        ("one.csv", 1): None, ("one.csv", 2): None, ("one.csv", 3): f"{missing}; invalid_signup_date", ("one.csv", 4): missing, ("one.csv", 5): missing, ("one.csv", 6): None,
        ("two.csv", 1): None, ("ragged.csv", 1): "malformed_record", ("ragged.csv", 2): "malformed_record", ("ragged.csv", 3): None,
    }
    accepted = spark.read.parquet(str(tmp_path / "out/accepted/customers"))
    columns = [*CUSTOMERS.names, "malformed", "source_file", "record", "rejection_reason"]
    rejected = read_csv(spark, str(tmp_path / "out/rejected/customers"), StructType([StructField(c, StringType()) for c in columns]))
    assert {tuple(r)[:5] for r in rejected.where("malformed is null").collect()} == {tuple(ROWS[i]) for i in (2, 3, 4)}
    assert accepted.count() == sum(r is None for r in reasons.values()) and rejected.count() == sum(r is not None for r in reasons.values())
    assert "one too many" in "".join(r["malformed"] or "" for r in rejected.collect())
    assert spark.read.parquet(str(tmp_path / "out/accepted/returns")).columns[0] == RETURNS.key
