"""Monitoring jobs: feature drift, moves between rating grades, and a back-test of the model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..operators import cleaning, survival
from ..schema import BIN_COLUMNS, CATEGORY_FEATURES, COVARIATES
from ..sources import tables
from . import features, model, panel

BACKTEST_AS_OF = dt.date(2020, 1, 1)


def feature_stability_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature's distribution in a year has drifted from all earlier years.

    The stability index sums (a - b) * ln(a / b) over a feature's levels, where a
    and b are the level's shares of the year's and of the earlier years' rows; a
    level that one side lacks adds nothing.  Years are compared on level counts.
    """
    coded = features.with_bin_codes(spark, data_dir, panel.ratio_panel_table(spark, data_dir))
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level"),
                       F.lit(c in CATEGORY_FEATURES).alias("null_counts"))
              for c in [*CATEGORY_FEATURES, *BIN_COLUMNS]]
    counts = (coded.select("fiscal_year", F.inline(F.array(*values)))
              .where("level is not null or null_counts")
              .groupBy("feature", "level", "fiscal_year").agg(F.count("*").alias("n")))

    def earlier(count: str, *keys: str):
        return F.sum(count).over(Window.partitionBy(*keys).orderBy("fiscal_year")
                                 .rowsBetween(Window.unboundedPreceding, -1))

    years = (counts.groupBy("feature", "fiscal_year").agg(F.sum("n").alias("row_count"))
             .withColumn("earlier_rows", earlier("row_count", "feature")).where("earlier_rows > 0"))
    levels = counts.withColumn("earlier", earlier("n", "feature", "level"))
    a, b = F.col("n") / F.col("row_count"), F.col("earlier") / F.col("earlier_rows")
    return (levels.join(years, ["feature", "fiscal_year"])
            .groupBy("feature", "fiscal_year", "row_count", "earlier_rows")
            .agg(F.coalesce(F.sum((a - b) * F.log(a / b)), F.lit(0.0)).alias("stability_index")))


def rating_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How healthy rated companies move to another grade, or into default, within a year."""
    statements = panel.typed_panel(spark, data_dir).select(
        "row_id", "company_id", "fiscal_year", "is_default")
    yearly = cleaning.last_row_per_key(statements, ["company_id", "fiscal_year"], ["row_id"])
    graded = yearly.join(model.rating_grade_scale(spark, data_dir).select("row_id", "grade"),
                         "row_id", "left")
    state = F.when(F.col("is_default") == 1, "default").otherwise(
        F.coalesce(F.col("grade").cast("string"), F.lit("unrated")))
    later = graded.select("company_id", (F.col("fiscal_year") - 1).alias("fiscal_year"),
                          state.alias("to_state"))
    moves = (graded.where("grade is not null and is_default = 0")
             .join(later, ["company_id", "fiscal_year"])
             .groupBy(F.col("grade").alias("from_grade"), "to_state")
             .agg(F.count("*").alias("transitions")))
    return moves.withColumn("share", F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_grade")))


def past_default_probabilities(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """Each company's default probabilities as a model fitted at ``as_of`` gives them.

    Only statements filed before that day, for years before it, take part in any
    step: imputation, codes, fit and baseline.  Returns ``company_id``,
    ``horizon_years``, ``default_probability`` and the company's ``grade``.
    """
    known = panel.typed_panel(spark, data_dir).where(
        (F.col("filed_at") < F.lit(f"{as_of} 00:00:00+00:00").cast("timestamp"))
        & (F.col("fiscal_year") < as_of.year))
    folder = session.scratch_path(spark, "known_statements")
    known.write.parquet(tables.table_path(folder, "firm_years"))
    frame = session.materialize(model.complete_rows(spark, folder, as_of), "past_model_frame")
    fit = survival.fit_cox(frame, "duration", "event", COVARIATES)
    baseline = session.materialize(survival.baseline_hazard(frame, fit), "past_baseline")
    scored = survival.risk_scores(frame, fit).select(
        "company_id", "fiscal_year", "row_id", "duration", "partial_hazard")
    latest = cleaning.last_row_per_key(scored, ["company_id"], ["fiscal_year", "row_id"])
    within_a_year = F.max(F.when(F.col("horizon_years") == 1, F.col("default_probability"))).over(
        Window.partitionBy("company_id"))
    return survival.default_probabilities(latest, baseline, model.HORIZONS).select(
        "company_id", "horizon_years", "default_probability",
        model.rating_grade(within_a_year).alias("grade"))


def default_probability_backtest(spark: SparkSession, data_dir: str,
                                 as_of: dt.date = BACKTEST_AS_OF) -> DataFrame:
    """Default probabilities of a past date against the defaults observed afterwards.

    One row per horizon and grade.  Companies that had defaulted before, or that
    have no statement within the horizon, are left out.
    """
    year, flag = F.col("fiscal_year"), F.col("is_default")
    horizons = [F.struct(F.lit(h).alias("horizon_years"), F.col(f"within_{h}").alias("defaulted"))
                for h in model.HORIZONS]
    observed = (panel.typed_panel(spark, data_dir).groupBy("company_id")
                .agg(F.max(F.when(year < as_of.year, flag)).alias("before"),
                     *[F.max(F.when(year.between(as_of.year, as_of.year + h - 1), flag))
                       .alias(f"within_{h}") for h in model.HORIZONS])
                .where("coalesce(before, 0) = 0")
                .select("company_id", F.inline(F.array(*horizons))).where("defaulted is not null"))
    return (past_default_probabilities(spark, data_dir, as_of)
            .join(observed, ["company_id", "horizon_years"]).groupBy("horizon_years", "grade")
            .agg(F.count("*").alias("companies"), F.avg("default_probability").alias("mean_probability"),
                 F.sum("defaulted").alias("defaults"))
            .withColumn("default_rate", F.col("defaults") / F.col("companies")))
