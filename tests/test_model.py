"""Survival model: goldens, brute-force checks, laws of the predictions, and reference SQL."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from solvency.operators import  survival
from solvency.plans import model, model_sql
from tests.frames import assert_same_rows, duck

# Remission times of the two treatment groups of the leukaemia trial used by
# Cox (1972); '+' marks a censored time.
LEUKAEMIA = {
    0.0: "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+",
    1.0: "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23",
}


@pytest.fixture(scope="module")
def leukaemia(spark):
    rows, rid = [], 1
    for x, times in LEUKAEMIA.items():
        for t in times.split():
            rows.append((rid, float(t.rstrip("+")), 0 if t.endswith("+") else 1, x))
            rid += 1
    return spark.createDataFrame(rows, "row_id long, duration double, event int, x double")


@pytest.fixture(scope="module")
def leukaemia_fit(leukaemia):
    return survival.fit_cox(leukaemia, "duration", "event", ["x"])


def test_cox_fit_golden(leukaemia_fit):
    (_, _, coef, se, z, p, lo, hi), = leukaemia_fit.summary_rows()
    assert abs(coef - 1.572125) < 1e-6 and abs(se - 0.412397) < 1e-6
    assert abs(np.exp(coef) - 4.816874) < 1e-5
    assert abs(z - 3.812167) < 1e-6 and abs(p - 0.000138) < 1e-6
    assert abs(lo - 0.763842) < 1e-6 and abs(hi - 2.380408) < 1e-6
    st = leukaemia_fit.statistics()
    assert abs(st["loglik_null"] + 93.184270) < 1e-6 and abs(st["loglik"] + 85.008425) < 1e-6
    assert abs(st["lr_statistic"] - 16.351691) < 1e-6 and abs(st["aic"] - 172.016849) < 1e-6


def test_ph_tests_golden(leukaemia, leukaemia_fit):
    res = survival.schoenfeld_residuals(leukaemia, leukaemia_fit)
    assert abs(res.agg(F.sum("residual")).first()[0]) < 1e-9
    km = survival.kaplan_meier(leukaemia)
    got = {r.transform: (r.statistic, r.p) for r in
           survival.ph_tests(res, km, leukaemia_fit).collect()}
    expected = {"log": (0.231513, 0.630404), "rank": (0.012700, 0.910272),
                "km": (0.004312, 0.947643)}
    for t, (s, p) in expected.items():
        assert abs(got[t][0] - s) < 1e-6 and abs(got[t][1] - p) < 1e-6


def _brute(rows):
    comp = conc = tie = 0
    for i, (ti, ei, si) in enumerate(rows):
        for j, (tj, ej, sj) in enumerate(rows):
            if i != j and ei == 1 and (ti < tj or (ti == tj and ej == 0)):
                comp += 1
                conc += si > sj
                tie += si == sj
    return comp, conc, tie


MODEL_SQL = [
    ("survival_frame", model.survival_frame, model_sql.SURVIVAL_FRAME_SQL),
    ("company_survival_records", model.company_survival_records,
     model_sql.COMPANY_SURVIVAL_RECORDS_SQL),
    ("company_train_test_split", model.company_train_test_split,
     model_sql.COMPANY_TRAIN_TEST_SPLIT_SQL),
    ("kaplan_meier_curve", model.kaplan_meier_curve, model_sql.KAPLAN_MEIER_CURVE_SQL),
    ("kaplan_meier_by_sector", model.kaplan_meier_by_sector, model_sql.KAPLAN_MEIER_BY_SECTOR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", MODEL_SQL, ids=[c[0] for c in MODEL_SQL])
def test_model_frame_jobs_match_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck(d, sql), tol=1e-9)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_filter_of_the_model_frame_repeats_no_ratio(spark, small):
    plan = model.complete_rows(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not any("total_assets" in line for line in filters)


def test_fit_gradient_vanishes(spark, small):
    fit = model.full_fit(spark, small)
    frame, xs, means, _, _ = survival.prepare_frame(model.model_frame(spark, small), "duration",
                                                   "event", fit.covariates)
    bounds = survival.scan.block_boundaries(frame, "duration", 4)
    _, grad, _ = survival._efron_sums(frame, "duration", "event", xs, fit.beta, bounds)
    assert np.max(np.abs(grad)) < 1e-6


def test_prediction_laws(spark, small):
    dp = model.default_probability(spark, small).toPandas()
    assert dp.default_probability.between(0, 1).all()
    wide = dp.pivot(index="row_id", columns="horizon_years", values="default_probability")
    assert (wide[3] >= wide[1] - 1e-12).all() and (wide[5] >= wide[3] - 1e-12).all()
    sc = model.cox_survival_curves(spark, small).toPandas()
    assert ((sc.survival > 0) & (sc.survival <= 1)).all()
    wide = sc.pivot(index="row_id", columns="at_age", values="survival")
    assert (np.diff(wide.to_numpy(), axis=1) <= 1e-12).all()
    life = model.cox_expected_lifetime(spark, small).join(
        model.cox_risk_scores(spark, small), "row_id").toPandas().sort_values("partial_hazard")
    assert (np.diff(life.expected_lifetime.to_numpy()) <= 1e-9).all()
    top = model.riskiest_rows(spark, small).orderBy("risk_rank").toPandas()
    assert list(top.risk_rank) == list(range(1, 21))
    assert top.expected_lifetime.is_monotonic_increasing
    assert top.expected_lifetime.max() <= life.expected_lifetime.nsmallest(20).max() + 1e-12


def test_rating_requests_answered_once(spark, small):
    out = model.rating_request_default_probability(spark, small)
    req = spark.read.parquet(f"{small}/rating_requests.parquet")
    assert out.count() == req.count() and out.select("request_id").distinct().count() == req.count()
    vals = out.where(F.col("default_probability").isNotNull()).toPandas()
    assert vals.default_probability.between(0, 1).all() and (vals.age > 0).all()


def test_split_law(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    s = model.company_train_test_split(spark, d)
    per = s.groupBy("company_id").agg(F.count_distinct("split").alias("n"),
                                      F.max(F.col("split") == "test").alias("t")).toPandas()
    assert (per.n == 1).all()
    share = per.t.mean()
    assert abs(share - 0.2) <= 3 * np.sqrt(0.16 / len(per))


def test_estimators(spark, leukaemia):
    from solvency.operators.estimators import CoxPH, QuantileBinner
    m = CoxPH(["x"]).fit(leukaemia)
    assert abs(m.fit_result.beta[0] - 1.572125) < 1e-6
    scored = m.transform(leukaemia)
    assert {"risk_score", "partial_hazard"} <= set(scored.columns)
    assert m.summary().count() == 1
    binned = QuantileBinner(["duration"], numBins=4).fit(leukaemia).transform(leukaemia)
    counts = binned.groupBy("duration_bin").count().collect()
    assert sum(r["count"] for r in counts) == leukaemia.count() and len(counts) >= 3


def test_fit_with_several_duration_blocks(leukaemia):
    fit = survival.fit_cox(leukaemia, "duration", "event", ["x"], n_blocks=4)
    assert abs(fit.beta[0] - 1.572125) < 1e-6 and abs(fit.se[0] - 0.412397) < 1e-6
    assert abs(fit.loglik + 85.008425) < 1e-6


@pytest.mark.parametrize("ranges", [1, 6])
def test_newton_sums_need_no_more_memory_for_more_durations(spark, ranges):
    """A task of a Newton step returns a few sums, whether all durations differ or nearly all are equal."""
    # invented rows: half of them share one duration, the others have their own
    rnd = np.random.default_rng(5)
    rows = [(3.0 if i % 2 else 1 + i / 500, int(rnd.integers(0, 2)), float(rnd.normal())) for i in range(3000)]
    df = spark.createDataFrame(rows, "duration double, event int, x double")
    frame, xs, means, _, _ = survival.prepare_frame(df, "duration", "event", ["x"], n_blocks=ranges)
    assert frame.rdd.getNumPartitions() == ranges
    totals = survival._range_terms("duration", "event", xs, np.array([0.3]), {}, [])
    assert frame.mapInPandas(totals, "task int, duration double, sums array<double>").count() == ranges
    ll, gradient, info = survival._efron_sums(frame, "duration", "event", xs, np.array([0.3]))
    t, e, x = (np.array(c, dtype=float) for c in zip(*rows))
    x, expected, slope = x - means[0], 0.0, 0.0
    w = np.exp(0.3 * x)
    for at in np.unique(t[e == 1]):
        tied = (t == at) & (e == 1)
        expected, slope = expected + 0.3 * x[tied].sum(), slope + x[tied].sum()
        for f in np.arange(tied.sum()) / tied.sum():
            weight = w * ((t >= at) - f * tied)
            expected, slope = expected - np.log(weight.sum()), slope - weight @ x / weight.sum()
    assert abs(ll - expected) < 1e-8 * abs(expected) and abs(gradient[0] - slope) < 1e-7 and info[0, 0] > 0


def test_fit_rejects_degenerate_inputs(spark):
    # made-up frames: no events, a constant covariate, two identical covariates
    base = [(float(t), t % 2, float(t % 3), float(t % 3)) for t in range(1, 30)]
    df = spark.createDataFrame(base, "duration double, event int, x double, z double")
    with pytest.raises(survival.CoxFitError):
        survival.fit_cox(df.withColumn("event", F.lit(0)), "duration", "event", ["x"])
    with pytest.raises(survival.CoxFitError):
        survival.fit_cox(df.withColumn("x", F.lit(1.0)), "duration", "event", ["x"])
    with pytest.raises(survival.CoxFitError):
        survival.fit_cox(df, "duration", "event", ["x", "z"])
