"""Feature drift, grade transitions, the back-test, and the sums behind tied events."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from solvency.operators import survival
from solvency.plans import model, monitoring, monitoring_sql, panel
from tests.frames import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_stability_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(monitoring.feature_stability_by_year(spark, d),
                     duck(d, monitoring_sql.FEATURE_STABILITY_BY_YEAR_SQL))


def test_transitions_equal_a_walk_over_the_years(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    grades = {r.row_id: r.grade for r in model.rating_grade_scale(spark, d).collect()}
    rows = {(r.company_id, r.fiscal_year): r
            for r in panel.last_row_per_company_year(spark, d).collect()}
    moves = Counter()
    for (company, year), r in rows.items():
        later = rows.get((company, year + 1))
        if later and grades.get(r.row_id) and r.is_default == 0:
            to = "default" if later.is_default else str(grades.get(later.row_id) or "unrated")
            moves[grades[r.row_id], to] += 1
    got = monitoring.rating_transition_matrix(spark, d).collect()
    assert moves and {(r.from_grade, r.to_state): r.transitions for r in got} == moves
    total = Counter()
    for r in got:
        total[r.from_grade] += r.share
    assert all(abs(s - 1) < 1e-9 for s in total.values())


def test_backtest_ignores_what_was_filed_later(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    before = monitoring.default_probability_backtest(spark, d).toPandas()
    assert set(before.horizon_years) == {1, 3, 5} and (before.defaults <= before.companies).all()
    assert before.mean_probability.between(0, 1).all() and before.defaults.sum() > 0
    # Made-up amounts and labels in all later statements: no probability may change.
    late = F.col("filed_at") >= F.lit("2020-01-01 00:00:00+00:00").cast("timestamp")
    changed = spark.read.parquet(f"{d}/firm_years.parquet").withColumns({
        "revenue": F.when(late, 1.0).otherwise(F.col("revenue")),
        "equity": F.when(late, -5.0).otherwise(F.col("equity")),
        "sector": F.when(late, "Invented").otherwise(F.col("sector"))})
    changed.write.parquet(f"{tmp_path}/firm_years.parquet")
    assert_same_rows(monitoring.default_probability_backtest(spark, str(tmp_path)), before, tol=1e-7)


def test_default_probabilities_follow_the_baseline(spark):
    baseline = spark.createDataFrame([(1.0, 0.1), (2.0, 0.3), (4.0, 0.6)],
                                     "duration double, cumulative_hazard double")
    scored = spark.createDataFrame([(1, 1.0, 2.0), (2, 2.0, 0.5), (3, 4.0, 1.0)],
                                   "row_id long, duration double, partial_hazard double")
    got = {(r.row_id, r.horizon_years): r.default_probability
           for r in survival.default_probabilities(scored, baseline, [1, 3]).collect()}
    hazard = {(1, 1): 0.2 * 2, (1, 3): 0.5 * 2, (2, 1): 0.0, (2, 3): 0.3 * 0.5, (3, 1): 0.0, (3, 3): 0.0}
    assert got.keys() == hazard.keys()
    assert all(abs(got[k] - (1 - np.exp(-h))) < 1e-12 for k, h in hazard.items())


def test_tied_events_sum_the_same_in_slices(monkeypatch):
    risk, tied, events = np.array([9.0, 30.0, 4.0]), np.array([2.0, 25.0, 1.0]), np.array([1, 23, 2])
    expected = []
    for r, t, d in zip(risk, tied, events):
        f = np.arange(d) / d
        phi = r - f * t
        expected.append([np.log(phi).sum(), (1 / phi).sum(), (f / phi).sum(), (1 / phi ** 2).sum(),
                         (f / phi ** 2).sum(), (f ** 2 / phi ** 2).sum()])
    for terms in (3, 1000):
        monkeypatch.setattr(survival, "TERMS_PER_SLICE", terms)
        assert np.allclose(survival._tie_sums(risk, tied, events), expected, rtol=1e-13)
