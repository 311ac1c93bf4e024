"""Hazards model on intervals with late entry, against a plain computation over risk sets."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from solvency import session
from solvency.operators import survival
from solvency.plans import model
from solvency.schema import COVARIATES


def brute_force(rows: pd.DataFrame, covariates: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Newton steps of Efron's partial likelihood, with each risk set picked row by row."""
    x = rows[covariates].to_numpy(float)
    x = x - x.mean(axis=0)
    start, stop, event = (rows[c].to_numpy() for c in ("start", "stop", "event"))
    beta = np.zeros(x.shape[1])
    for _ in range(12):
        hazard = np.exp(x @ beta)
        gradient, information = np.zeros(len(beta)), np.zeros((len(beta), len(beta)))
        for t in np.unique(stop[event == 1]):
            at_risk, failed = (start < t) & (t <= stop), (event == 1) & (stop == t)
            gradient += x[failed].sum(axis=0)
            for share in np.arange(failed.sum()) / failed.sum():
                weight = hazard * (at_risk - share * failed)
                weight = weight / weight.sum()
                mean = weight @ x
                gradient -= mean
                information += (x.T * weight) @ x - np.outer(mean, mean)
        beta = beta + np.linalg.solve(information, gradient)
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


@pytest.fixture(scope="module")
def intervals() -> pd.DataFrame:
    rnd = np.random.default_rng(4)
    rows = []
    for company in range(120):
        at, a = int(rnd.integers(-3, 20)), rnd.normal()
        for _ in range(rnd.integers(1, 6)):
            at += int(rnd.integers(0, 2)) * 2  # a gap of two years now and then
            event = int(rnd.random() < 0.08 * np.exp(0.7 * a))
            rows.append((company, at, at + 1, event, a, float(rnd.integers(0, 4))))
            at, a = at + 1, a + rnd.normal() * 0.3
            if event:
                break
    rows = pd.DataFrame(rows, columns=["company", "start", "stop", "event", "a", "b"])
    assert 20 < rows["event"].sum() < len(rows) / 3
    return rows


@pytest.mark.parametrize("blocks", [1, 5])
def test_fit_equals_risk_sets_picked_one_by_one(spark, intervals, blocks):
    fit = survival.fit_cox(spark.createDataFrame(intervals).repartition(3), "stop", "event", ["a", "b"],
                           entry="start", n_blocks=blocks)
    beta, se = brute_force(intervals, ["a", "b"])
    assert np.allclose(fit.beta, beta, atol=1e-8) and np.allclose(fit.se, se, atol=1e-8)


def test_unit_of_time_does_not_matter(spark, intervals):
    days = spark.createDataFrame(intervals.astype({"start": float, "stop": float}))
    years = days.selectExpr("start / 365.25 AS start", "stop / 365.25 AS stop", "event", "a", "b")
    first, second = (survival.fit_cox(d, "stop", "event", ["a", "b"], entry="start") for d in (days, years))
    assert np.allclose(first.beta, second.beta, atol=1e-12)


def test_splitting_an_interval_changes_nothing(spark, intervals):
    whole = intervals.assign(stop=intervals["stop"] + 1)
    halves = pd.concat([whole.assign(stop=whole["start"] + 1, event=0), whole.assign(start=whole["start"] + 1)])
    first, second = (survival.fit_cox(spark.createDataFrame(d), "stop", "event", ["a", "b"], entry="start")
                     for d in (whole, halves))
    # The means differ, which only moves the centre.
    assert np.allclose(first.beta, second.beta, atol=1e-8)


def test_empty_intervals_are_an_error(spark, intervals):
    rows = spark.createDataFrame(intervals).selectExpr("stop AS start", "stop", "event", "a", "b")
    with pytest.raises(survival.CoxFitError, match="enter at or after"):
        survival.fit_cox(rows, "stop", "event", ["a", "b"], entry="start")


def test_companies_as_subjects(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = model.company_year_intervals(spark, folder).toPandas()
    assert not rows.duplicated(["company_id", "fiscal_year"]).any()
    assert rows.groupby("company_id")["event"].sum().max() == 1
    found = model.cox_counting_process_fit(spark, folder).toPandas()
    beta, se = brute_force(rows, COVARIATES)
    assert found["covariate"].tolist() == COVARIATES
    assert np.allclose(found["coef"], beta, atol=1e-6) and np.allclose(found["se"], se, rtol=1e-6)


def test_intervals_are_joined_once_for_all_steps_of_the_fit(spark, data_root, monkeypatch):
    read, fit = [], survival.fit_cox
    monkeypatch.setattr(survival, "fit_cox", lambda df, *args, **kw: read.append(df) or fit(df, *args, **kw))
    session.clear_memo()
    model.cox_counting_process_fit(spark, os.path.join(data_root, "sf0.001"))
    assert "Join" not in read[0]._jdf.queryExecution().optimizedPlan().toString()
