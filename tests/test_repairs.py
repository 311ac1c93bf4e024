"""Ties, many cut points, changed inputs, overflow, time zones and other edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from solvency import session
from solvency.functions.numeric import safe_ratio
from solvency.operators import quantiles, scan
from solvency.plans import model
from solvency.sources import extract


def test_quantiles_of_heavily_tied_values(spark):
    df = spark.range(4000).select((F.col("id") % 2).cast("double").alias("x"),
                                  F.when(F.col("id") < 3900, 5.0).otherwise(F.col("id")).alias("y"))
    got = quantiles.order_statistics(df, {"x": {0, 1999, 2000, 3999}, "y": {0, 3899, 3900, 3999}},
                                     collect_limit=5)
    assert got == {("x", 0): 0, ("x", 1999): 0, ("x", 2000): 1, ("x", 3999): 1,
                   ("y", 0): 5, ("y", 3899): 5, ("y", 3900): 3900, ("y", 3999): 3999}


def test_block_of_five_thousand_cut_points(spark):
    cuts = [float(i) for i in range(0, 50_000, 10)]
    df = spark.createDataFrame([(-1.0,), (0.0,), (9.9,), (10.0,), (49_990.0,), (1e9,), (None,)], "x double")
    got = [r[0] for r in df.select(scan.block_of("x", cuts)).collect()]
    assert got == [0, 1, 1, 2, 5000, 5000, 0]


def test_memoized_value_follows_its_input(spark, tmp_path):
    folder = str(tmp_path / "tables")

    def count():
        return session.memoized(spark, ("rows", folder),
                                lambda: spark.read.parquet(f"{folder}/t").count())

    spark.range(100).write.parquet(f"{folder}/t")
    assert count() == count() == 100
    spark.range(200).write.mode("append").parquet(f"{folder}/t")
    assert count() == 300


def test_written_tables_can_be_found(spark):
    session.materialize(spark.range(3), "some_table")
    assert spark.read.parquet(session.written_path(spark, "some_table")).count() == 3


def test_overflowing_ratio_is_missing(spark):
    df = spark.createDataFrame([(1e300, 1e-300), (-1e300, 1e-300), (1.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [None, None, 0.5]


def test_rating_grades_at_their_boundaries(spark):
    rows = [(0.0, 1), (0.00029, 1), (0.0003, 2), (0.001, 3), (0.003, 4), (0.0099, 4), (0.01, 5),
            (0.03, 6), (0.1, 7), (1.0, 7), (None, None)]
    df = spark.createDataFrame(rows, "p double, grade int")
    assert df.where(~model.rating_grade(F.col("p")).eqNullSafe(F.col("grade"))).count() == 0


def test_filing_times_are_utc_in_any_session(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/panel_extract.parquet")

    def seconds():
        return {tuple(r) for r in extract.valid_statements(extract.judge_lines(lines)).select(
            "company_id", "fiscal_year", F.unix_timestamp("filed_at")).collect()}

    utc = seconds()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert seconds() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
