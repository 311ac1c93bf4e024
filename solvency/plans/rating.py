"""Rating of the whole portfolio with a saved default model, and comparison with peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import dates
from ..operators import cleaning, features, peers
from ..operators.default_model import DefaultModel
from ..schema import CATEGORY_FEATURES, RATIO_COLUMNS
from . import extract, model, panel
from .features import ratio_edges


def fit_default_model(spark: SparkSession, data_dir: str) -> DefaultModel:
    """The default model fitted on the panel, with everything that scoring needs."""
    return DefaultModel(features.code_table(panel.cleaned_panel(spark, data_dir), CATEGORY_FEATURES),
                        ratio_edges(spark, data_dir), model.full_fit(spark, data_dir),
                        model.full_baseline(spark, data_dir))


def saved_default_model(spark: SparkSession, data_dir: str) -> str:
    """Where the model fitted on the panel is saved; it is fitted once per state of the panel."""
    def build() -> str:
        path = session.scratch_path(spark, "default_model")
        fit_default_model(spark, data_dir).save(path)
        return path
    return session.memoized(spark, ("saved_default_model", data_dir), build)


def rate_companies(statements: DataFrame, fitted: DefaultModel) -> DataFrame:
    """Default probability within a year and grade of each company, from its latest statement.

    ``statements`` holds one statement per company and fiscal year.  They are
    cleaned by the panel's rules, missing amounts being filled from the company's
    other statements here.  Companies that lack a covariate or a positive age stay
    unrated.
    """
    filled = cleaning.fill_from_history(cleaning.canonicalize_labels(statements).withColumn("_seq", F.lit(0)),
                                        seq="_seq")
    latest = cleaning.last_row_per_key(panel.with_ratios(filled), ["company_id"], ["fiscal_year"])
    aged = latest.withColumns({
        "age": dates.round_up_from_half(dates.age_years("founded_on", panel.AGE_AS_OF)), "horizon": F.lit(1)})
    rated = fitted.default_probability(aged, "age", "horizon")
    return rated.select("company_id", "fiscal_year", "source", "age", "default_probability",
                        model.rating_grade(F.col("default_probability")).alias("grade"))


def portfolio_rating_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every company after new statements arrived, with the saved model and without refitting."""
    fitted = DefaultModel.load(spark, saved_default_model(spark, data_dir))
    statements = extract.merge_extract_into_panel(spark, data_dir)
    return session.materialize(rate_companies(statements, fitted), "company_ratings")


def sector_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company-year's ratios among those of its sector in the same year."""
    rows = cleaning.last_row_per_key(
        panel.ratio_panel_table(spark, data_dir).select(
            "row_id", "company_id", "fiscal_year", "sector", *RATIO_COLUMNS),
        ["company_id", "fiscal_year"], ["row_id"])
    return peers.peer_positions(peers.with_shared_text(rows, "sector", "peer_sector"),
                                ["fiscal_year", "peer_sector"], RATIO_COLUMNS)
