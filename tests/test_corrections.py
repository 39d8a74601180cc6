"""Expected values for rounding, number syntax, missing tables and late rows within one batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.money import ratio
from ledgerline.functions.parse import DECIMAL_TEXT, WHOLE_TEXT
from ledgerline.sinks.writers import write_csv


def test_ratio_rounds_once(spark):
    rows = [("245851.73", "601643.60", 0.408633), ("-1", "3", -0.333333), ("2", "3", 0.666667), ("1", "0", None), ("0", "5", 0.0), (None, "1", None)]
    df = spark.createDataFrame(rows, "a string, b string, want double")
    num = lambda c: F.col(c).cast("decimal(18,2)")
    assert all(r[0] == r[1] for r in df.select(ratio(num("a"), num("b")), "want").collect())


def test_numbers_end_with_the_text(spark):
    df = spark.createDataFrame([("10\n",), ("10",)], "x string")
    assert [tuple(r) for r in df.select(F.col("x").rlike(DECIMAL_TEXT), F.col("x").rlike(WHOLE_TEXT)).collect()] == [(False, False), (True, True)]


def test_csv_keeps_spaces(spark, scratch_dir):
    write_csv(spark.createDataFrame([(" C1", "Kenya ")], "a string, b string"), f"{scratch_dir}/csv")
    assert tuple(spark.read.option("header", True).csv(f"{scratch_dir}/csv").first()) == (" C1", "Kenya ")
