"""Data-checking jobs: counts, levels, distribution summaries and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, profiling
from ..schema import AMOUNT_COLUMNS, QUALITATIVE_COLUMNS, RATIO_COLUMNS, TEXT_COLUMNS
from ..sources import tables
from . import panel


def zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros per raw panel column, to tell real zeros from zeros entered for missing."""
    return profiling.zero_counts(tables.read_table(spark, data_dir, "firm_years"))


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, NaNs, zeros and distinct values of every raw panel column."""
    return profiling.quality_report(tables.read_table(spark, data_dir, "firm_years"))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of each text column with its row count, before and after the label fixes."""
    raw = tables.read_table(spark, data_dir, "firm_years").select(*TEXT_COLUMNS)
    fixed = cleaning.canonicalize_labels(raw)
    both = raw.withColumn("stage", F.lit("raw")).unionByName(
        fixed.withColumn("stage", F.lit("cleaned")))
    long = both.unpivot(["stage"], TEXT_COLUMNS, "column_name", "level")
    return long.groupBy("stage", "column_name", "level").agg(
        F.count(F.lit(1)).alias("row_count"))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of each raw amount column."""
    raw = tables.read_table(spark, data_dir, "firm_years").select(*AMOUNT_COLUMNS)
    return profiling.box_stats(raw, AMOUNT_COLUMNS, exact=True)


def amount_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics with sketch quartiles (rank error below 0.1%), exact whiskers."""
    raw = tables.read_table(spark, data_dir, "firm_years").select(*AMOUNT_COLUMNS)
    return profiling.box_stats(raw, AMOUNT_COLUMNS, exact=False)


def category_default_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per level of the fourteen qualitative columns, overall and by default status."""
    p = panel.cleaned_panel(spark, data_dir)
    return profiling.level_counts(p, QUALITATIVE_COLUMNS, keep_null=False, target="is_default") \
        .select("column_name", "level", "row_count", "non_defaults", "defaults")


def ratio_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each ratio."""
    return profiling.describe(panel.ratio_panel_table(spark, data_dir), RATIO_COLUMNS)


def margin_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-years with net margin above one or below zero, by default status."""
    p = panel.ratio_panel_table(spark, data_dir)
    return profiling.threshold_counts(p, {"margin_above_one": F.col("net_margin") > 1,
                                          "margin_below_zero": F.col("net_margin") < 0},
                                      "is_default")


def default_ratio_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of each ratio over defaulted company-years."""
    p = panel.ratio_panel_table(spark, data_dir).where(F.col("is_default") == 1)
    return profiling.equal_width_histograms(p, RATIO_COLUMNS, 20)


def default_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per fiscal year, one statement per company and year."""
    statements = panel.typed_panel(spark, data_dir).select("company_id", "fiscal_year", "row_id", "is_default")
    last = cleaning.last_row_per_key(statements, ["company_id", "fiscal_year"], ["row_id"])
    return last.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("is_default") == 1).alias("defaults")).withColumn(
        "default_rate", F.col("defaults") / F.col("companies"))


