"""Model-frame and proportional-hazards jobs: fit, baseline, predictions, diagnostics."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions import dates
from ..operators import cleaning, concordance, lifetimes, scan, survival
from ..schema import CATEGORY_FEATURES, COVARIATES, RATIO_COLUMNS
from . import features, panel

log = logging.getLogger("solvency")

DEFAULT_SEED = 42
TEST_SHARE = 0.2
SURVIVAL_AGES = [5.0, 10.0, 20.0, 40.0]
HORIZONS = [1, 3, 5]
TOP_K = 20


# --- model frame ----------------------------------------------------------

def _computed_once(df: DataFrame, *columns: str | Column) -> DataFrame:
    """These columns, each worked out once per row even where later steps use them several times.

    Spark copies the expressions of a plain ``select`` into every later filter and
    column.  The code for nested ratios, bins and codes then grows too large to be compiled.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def complete_rows(spark: SparkSession, data_dir: str, as_of: dt.date = panel.AGE_AS_OF) -> DataFrame:
    """Company-years with a positive age at ``as_of``, an event flag and all nine covariates."""
    rp = _computed_once(panel.ratio_panel_table(spark, data_dir), "row_id", "company_id", "fiscal_year",
                        "founded_on", "is_default", *CATEGORY_FEATURES, *RATIO_COLUMNS)
    coded = features.with_label_codes(spark, data_dir, features.with_bin_codes(spark, data_dir, rp))
    duration = dates.round_up_from_half(dates.age_years("founded_on", as_of))
    rows = _computed_once(coded, "row_id", "company_id", "fiscal_year", duration.alias("duration"),
                          F.col("is_default").alias("event"), *COVARIATES)
    return rows.where("duration > 0").dropna(subset=["event", *COVARIATES])


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete company-years with duration, event and the nine coded covariates (written once)."""
    def build():
        kept = session.materialize(complete_rows(spark, data_dir), "model_frame")
        total = panel.ratio_panel_table(spark, data_dir).count()
        dropped = total - kept.count()
        log.info("model frame: %d incomplete rows dropped of %d", dropped, total)
        session.memoized(spark, ("model_frame_dropped", data_dir), lambda: dropped)
        return kept
    return session.memoized(spark, ("model_frame", data_dir), build)


def model_frame_dropped(spark: SparkSession, data_dir: str) -> int:
    """Rows of the ratio panel left out of the model frame as incomplete."""
    model_frame(spark, data_dir)
    return session.memoized(spark, ("model_frame_dropped", data_dir), lambda: None)


def split_expression(company: str = "company_id", seed: int = DEFAULT_SEED,
                     test_share: float = TEST_SHARE):
    """'test' or 'train' from a hash of the company and the seed alone."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(company).cast("string"))),
                           1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    return F.when(h < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))


def with_split(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return df.withColumn("split", split_expression(seed=seed))


def company_records(df: DataFrame) -> DataFrame:
    """One survival record per company: its last row's covariates, any event."""
    last = F.max_by(F.struct("row_id", "fiscal_year", "duration", *COVARIATES),
                    F.struct("fiscal_year", "row_id"))
    return df.groupBy("company_id").agg(last.alias("r"), F.max("event").alias("event")).select(
        "company_id", "r.row_id", "r.fiscal_year", "r.duration", "event",
        *[f"r.{c}" for c in COVARIATES])


def duration_bounds(spark: SparkSession, data_dir: str) -> list[float]:
    """Cut points of the model frame's durations, shared by every ordered scan over them."""
    return session.memoized(spark, ("duration_bounds", data_dir), lambda: scan.block_boundaries(
        model_frame(spark, data_dir), "duration", 16))


def full_fit(spark: SparkSession, data_dir: str) -> survival.CoxFit:
    return session.memoized(spark, ("fit", data_dir), lambda: survival.fit_cox(
        model_frame(spark, data_dir), "duration", "event", COVARIATES))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(model_frame(spark, data_dir)).where(F.col("split") == "train")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(model_frame(spark, data_dir)).where(F.col("split") == "test")


def train_fit(spark: SparkSession, data_dir: str) -> survival.CoxFit:
    return session.memoized(spark, ("train_fit", data_dir), lambda: survival.fit_cox(
        train_rows(spark, data_dir), "duration", "event", COVARIATES))


def full_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        b = survival.baseline_hazard(model_frame(spark, data_dir), full_fit(spark, data_dir),
                                     boundaries=duration_bounds(spark, data_dir))
        return session.materialize(b, "baseline_hazard")
    return session.memoized(spark, ("baseline", data_dir), build)


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.risk_scores(model_frame(spark, data_dir), full_fit(spark, data_dir))


# --- jobs -----------------------------------------------------------------

def survival_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input: one record per complete company-year."""
    return model_frame(spark, data_dir)


def company_survival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One survival record per company (last row's covariates, any default)."""
    return company_records(model_frame(spark, data_dir))


def company_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies split about 80/20 into train and test by a seeded hash."""
    return with_split(model_frame(spark, data_dir)).select("row_id", "company_id", "split")


def cox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient, standard error, z, p and 95% interval of each covariate."""
    return survival.summary_frame(spark, full_fit(spark, data_dir))


def cox_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, log-likelihoods, likelihood-ratio test, AIC and concordance of the fit."""
    fit = full_fit(spark, data_dir)
    st = fit.statistics()
    scored = model_frame(spark, data_dir).withColumn("_risk", fit.linear_predictor(centred=False))
    st["concordance"] = concordance.concordance_counts(
        scored, "duration", "event", "_risk")["concordance"]
    return session.rows_frame(spark, 
        [(st["row_count"], st["events"], st["durations"], st["loglik_null"], st["loglik"],
          st["lr_statistic"], st["lr_df"], st["lr_p"], st["aic"], st["concordance"])],
        "row_count long, events long, durations long, loglik_null double, loglik double, "
        "lr_statistic double, lr_df int, lr_p double, aic double, concordance double")


def cox_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """exp(coef) of each covariate with its 95% interval."""
    return cox_fit(spark, data_dir).select(
        "covariate", "coef", F.exp("coef").alias("hazard_ratio"),
        F.exp("lower_95").alias("hr_lower_95"), F.exp("upper_95").alias("hr_upper_95"))


def cox_baseline_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breslow baseline hazard, cumulative hazard and survival per distinct duration."""
    return full_baseline(spark, data_dir)


def cox_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score and partial hazard of every company-year."""
    return scored_rows(spark, data_dir).select("row_id", "risk_score", "partial_hazard")


def cox_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival probability of each company-year's company to ages 5, 10, 20 and 40."""
    h0 = survival.cumulative_hazard_at(full_baseline(spark, data_dir), SURVIVAL_AGES)
    s = scored_rows(spark, data_dir)
    pts = [F.struct(F.lit(a).alias("at_age"),
                    F.exp(-F.lit(h0[a]) * F.col("partial_hazard")).alias("survival"))
           for a in SURVIVAL_AGES]
    return s.select("row_id", F.explode(F.array(*pts)).alias("p")).select(
        "row_id", "p.at_age", "p.survival")


def _lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetimes.expected_lifetimes(scored_rows(spark, data_dir), full_baseline(spark, data_dir))


def cox_expected_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each company-year's predicted survival curve over the duration grid."""
    return _lifetimes(spark, data_dir).select("row_id", "expected_lifetime")


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harrell's concordance of the risk scores with observed default times."""
    counts = concordance.concordance_counts(scored_rows(spark, data_dir), "duration", "event",
                                            "risk_score")
    return concordance.concordance_frame(spark, counts)


def schoenfeld_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and scaled Schoenfeld residuals of every event and covariate."""
    return survival.schoenfeld_residuals(model_frame(spark, data_dir), full_fit(spark, data_dir),
                                         boundaries=duration_bounds(spark, data_dir))


def kaplan_meier_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit survival of the model frame."""
    return survival.kaplan_meier(model_frame(spark, data_dir),
                                 boundaries=duration_bounds(spark, data_dir))


def kaplan_meier_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit survival of the model frame within each sector text."""
    sectors = panel.cleaned_panel(spark, data_dir).select("row_id", "sector")
    mf = model_frame(spark, data_dir).join(sectors, "row_id")
    return survival.kaplan_meier(mf, by=["sector"], boundaries=duration_bounds(spark, data_dir))


def proportional_hazard_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grambsch-Therneau test per covariate under log, km and rank time transforms."""
    fit = full_fit(spark, data_dir)
    bounds = duration_bounds(spark, data_dir)
    res = survival.schoenfeld_residuals(model_frame(spark, data_dir), fit, boundaries=bounds)
    km = kaplan_meier_curve(spark, data_dir)
    return survival.ph_tests(res, km, fit, boundaries=bounds)


def cox_assumption_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariates failing the proportional-hazards test at 0.05 (rank or km)."""
    t = proportional_hazard_test(spark, data_dir)
    return t.groupBy("covariate").agg(
        F.max(F.when(F.col("transform") == "rank", F.col("p"))).alias("p_rank"),
        F.max(F.when(F.col("transform") == "km", F.col("p"))).alias("p_km")).withColumn(
        "fails", F.least("p_rank", "p_km") <= F.lit(0.05))


def default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default within 1, 3 and 5 years given the company's current age."""
    s = scored_rows(spark, data_dir).select("row_id", "duration", "partial_hazard")
    return survival.default_probabilities(s, full_baseline(spark, data_dir), HORIZONS).select(
        "row_id", "horizon_years", "default_probability")


#: Lower boundaries of rating grades 2 to 7, as one-year default probabilities.
GRADE_BOUNDARIES = (0.0003, 0.001, 0.003, 0.01, 0.03, 0.1)


def rating_grade(probability: Column) -> Column:
    """Grade 1 (safest) to 7; a probability on a boundary takes the riskier grade, null stays null."""
    return F.when(probability.isNotNull(), scan.block_of(probability, GRADE_BOUNDARIES) + 1)


def rating_grade_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating grade of each company-year, from its default probability within one year."""
    frame = survival_frame(spark, data_dir).select("row_id", "company_id", "fiscal_year")
    within_a_year = default_probability(spark, data_dir).where("horizon_years = 1").drop("horizon_years")
    return frame.join(within_a_year, "row_id", "left").withColumn(
        "grade", rating_grade(F.col("default_probability")))


def rating_request_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating request answered with the company's default probability over its horizon."""
    from ..sources import tables
    base = full_baseline(spark, data_dir)
    founded = panel.cleaned_panel(spark, data_dir).select("row_id", "founded_on")
    s = scored_rows(spark, data_dir).select("row_id", "company_id", "fiscal_year", "partial_hazard")
    # one candidate per company and year: the highest row id of that year
    per_year = s.groupBy("company_id", "fiscal_year").agg(
        F.max_by(F.struct("row_id", "partial_hazard"), "row_id").alias("r")).select(
        "company_id", "fiscal_year", "r.row_id", "r.partial_hazard")
    req = tables.read_table(spark, data_dir, "rating_requests")
    cand = req.select("request_id", "company_id", F.year("as_of").alias("_y")).join(
        per_year, "company_id").where(F.col("fiscal_year") < F.col("_y"))
    src = cand.groupBy("request_id").agg(
        F.max_by(F.struct("row_id", "partial_hazard"), F.struct("fiscal_year", "row_id"))
        .alias("src")).select("request_id", F.col("src.row_id").alias("source_row_id"),
                              F.col("src.partial_hazard").alias("partial_hazard"))
    j = req.join(src, "request_id", "left").join(
        founded.withColumnRenamed("row_id", "source_row_id"), "source_row_id", "left")
    age = dates.round_up_from_half(dates.age_years("founded_on", F.col("as_of")))
    j = j.withColumn("age", F.when(F.col("source_row_id").isNotNull(), age))
    out = survival.probability_within(j, base, "age", "horizon_years").select(
        "request_id", "company_id", "as_of", "horizon_years", "source_row_id", "age", "default_probability")
    return session.materialize(out, "answered_requests")


def _top_k(df: DataFrame) -> DataFrame:
    top = df.orderBy(F.col("expected_lifetime").asc(), F.col("row_id").asc()).limit(TOP_K)
    w = Window.orderBy(F.col("expected_lifetime").asc(), F.col("row_id").asc())
    return top.withColumn("risk_rank", F.row_number().over(w).cast("int")).select(
        "risk_rank", "row_id", "company_id", "fiscal_year", "expected_lifetime")


def riskiest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty company-years with the shortest expected lifetime."""
    return _top_k(_lifetimes(spark, data_dir))


def cox_fit_company_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hazards model fitted with one record per company."""
    recs = company_records(model_frame(spark, data_dir))
    fit = session.memoized(spark, ("company_fit", data_dir), lambda: survival.fit_cox(
        recs, "duration", "event", COVARIATES))
    return survival.summary_frame(spark, fit)


def company_year_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-years of the model frame as intervals of company age in days, one per company and year.

    An interval covers the fiscal year; ``event`` marks the last year of a company
    that defaulted.  Years that end before the company was founded are left out.
    """
    statements = panel.typed_panel(spark, data_dir).select(
        "row_id", "company_id", "fiscal_year", "founded_on", "is_default")
    last = cleaning.last_row_per_key(cleaning.align_default_to_last_year(statements),
                                     ["company_id", "fiscal_year"], ["row_id"])

    def age_on_new_year(years_later: int) -> Column:
        return dates.age_days("founded_on", F.make_date(F.col("fiscal_year") + years_later, F.lit(1), F.lit(1)))

    intervals = last.select("row_id", age_on_new_year(0).alias("start"), age_on_new_year(1).alias("stop"),
                            F.col("default_flag").alias("event"))
    return (model_frame(spark, data_dir).select("row_id", "company_id", "fiscal_year", *COVARIATES)
            .join(intervals, "row_id").where("stop > 0"))


def cox_counting_process_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hazards model with each company as one subject observed over its years."""
    def build():
        # The fit reads its rows several times; written, they are joined only once.
        intervals = session.materialize(company_year_intervals(spark, data_dir).select(
            "row_id", "start", "stop", "event", *COVARIATES), "company_year_intervals")
        return survival.fit_cox(intervals, "stop", "event", COVARIATES, entry="start")
    return survival.summary_frame(spark, session.memoized(spark, ("counting_process_fit", data_dir), build))


def cox_holdout_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance on train and test companies of the model fitted on train companies."""
    fit = train_fit(spark, data_dir)
    rows = []
    for split in ["train", "test"]:
        part = with_split(model_frame(spark, data_dir)).where(F.col("split") == split) \
            .withColumn("_risk", fit.linear_predictor(centred=False))
        cnt = part.agg(F.count(F.lit(1)).alias("n"), F.sum("event").alias("e")).first()
        c = concordance.concordance_counts(part, "duration", "event", "_risk")
        rows.append((split, int(cnt["n"]), int(cnt["e"] or 0), c["comparable_pairs"],
                     c["concordant_pairs"], c["tied_pairs"], c["concordance"]))
    return session.rows_frame(spark, rows, "split string, row_count long, events long, "
                                       "comparable_pairs long, concordant_pairs long, "
                                       "tied_pairs long, concordance double")


def riskiest_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty test company-years with the shortest expected lifetime (train-fitted model)."""
    fit = train_fit(spark, data_dir)
    base = survival.baseline_hazard(train_rows(spark, data_dir), fit)
    scored = survival.risk_scores(test_rows(spark, data_dir), fit)
    return _top_k(lifetimes.expected_lifetimes(scored, base))


def survival_frame_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the ratio panel, rows kept in the model frame, and rows dropped as incomplete."""
    total = panel.ratio_panel_table(spark, data_dir).count()
    kept = model_frame(spark, data_dir).count()
    return session.rows_frame(spark, [(total, kept, total - kept)],
                                 "ratio_panel_rows long, model_rows long, dropped_rows long")


def default_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted one-year default probability against observed defaults, per predicted decile.

    Deciles are cut at exact quantiles of the predicted probability; each row
    reports the rows of the decile, their mean prediction and the share of them
    flagged as defaults in the same year.
    """
    from ..operators import features as feature_ops
    pd1 = default_probability(spark, data_dir).where(F.col("horizon_years") == 1)
    rows = pd1.join(model_frame(spark, data_dir).select("row_id", "event"), "row_id")
    edges = feature_ops.quantile_edges(rows, ["default_probability"], 10)["default_probability"]
    return rows.withColumn("decile", feature_ops.bin_code("default_probability", edges)).groupBy(
        "decile").agg(F.count(F.lit(1)).alias("row_count"),
                      F.avg("default_probability").alias("mean_predicted"),
                      F.avg(F.col("event").cast("double")).alias("observed_share"))
