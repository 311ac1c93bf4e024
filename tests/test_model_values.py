"""Model reports compared with plain NumPy and pandas computations on the smallest tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from solvency.plans import model
from solvency.schema import COVARIATES


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def split_rows(spark, small):
    """All model rows with their split and the risk under the model fitted on train companies."""
    rows = model.with_split(model.model_frame(spark, small)).toPandas()
    beta = np.asarray(model.train_fit(spark, small).beta)
    rows["risk"] = (rows[COVARIATES].to_numpy(float) @ beta).round(9)
    return rows


def efron_gradient(rows, beta: np.ndarray) -> np.ndarray:
    """Gradient of Efron's partial log-likelihood, one event at a time."""
    x = rows[COVARIATES].to_numpy(float)
    x = x - x.mean(axis=0)
    hazard = np.exp(x @ beta)
    time, event = rows["duration"].to_numpy(), rows["event"].to_numpy() == 1
    total = np.zeros(len(beta))
    for t in np.unique(time[event]):
        at_risk, failed = time >= t, event & (time == t)
        total += x[failed].sum(axis=0)
        for share in np.arange(failed.sum()) / failed.sum():
            weight = hazard * (at_risk - share * failed)
            total -= weight @ x / weight.sum()
    return total


def test_company_fit_maximises_the_likelihood(spark, small):
    coef = model.cox_fit_company_level(spark, small).toPandas().set_index("covariate")["coef"]
    companies = model.company_survival_records(spark, small).toPandas()
    assert np.abs(efron_gradient(companies, coef[COVARIATES].to_numpy())).max() < 1e-5


def test_hazard_ratios_follow_the_fit(spark, small):
    fit = model.cox_fit(spark, small).toPandas().set_index("covariate")
    got = model.cox_hazard_ratios(spark, small).toPandas().set_index("covariate").loc[fit.index]
    for ratio, log in (("hazard_ratio", "coef"), ("hr_lower_95", "lower_95"), ("hr_upper_95", "upper_95")):
        assert np.allclose(np.log(got[ratio]), fit[log])
    frame = model.model_frame(spark, small).toPandas()
    assert np.abs(efron_gradient(frame, np.log(got.loc[COVARIATES, "hazard_ratio"].to_numpy()))).max() < 1e-5


def test_assumption_check_follows_the_tests(spark, small):
    p = model.proportional_hazard_test(spark, small).toPandas().pivot(
        index="covariate", columns="transform", values="p")
    got = model.cox_assumption_check(spark, small).toPandas().set_index("covariate").loc[p.index]
    assert np.allclose(got.p_rank, p["rank"]) and np.allclose(got.p_km, p["km"])
    assert (got.fails == (p[["rank", "km"]].min(axis=1) <= 0.05)).all()


def test_holdout_concordance_equals_pair_counting(spark, small, split_rows):
    got = model.cox_holdout_concordance(spark, small).toPandas().set_index("split")
    for split, rows in split_rows.groupby("split"):
        time, event, risk = (rows[c].to_numpy() for c in ("duration", "event", "risk"))
        comparable = concordant = tied = 0
        for t, r in zip(time[event == 1], risk[event == 1]):
            partner = (time > t) | ((time == t) & (event == 0))
            comparable += partner.sum()
            concordant += (partner & (r > risk)).sum()
            tied += (partner & (r == risk)).sum()
        row = got.loc[split]
        assert (row.row_count, row.events) == (len(rows), event.sum())
        assert (row.comparable_pairs, row.concordant_pairs, row.tied_pairs) == (comparable, concordant, tied)


def test_riskiest_test_rows_have_the_highest_risk(spark, small, split_rows):
    expected = split_rows[split_rows.split == "test"].sort_values(
        ["risk", "row_id"], ascending=[False, True]).row_id.head(model.TOP_K)
    got = model.riskiest_test_rows(spark, small).toPandas().sort_values("risk_rank")
    assert got.row_id.tolist() == expected.tolist()


def test_rating_requests_use_the_last_earlier_year(spark, small):
    rows = model.model_frame(spark, small).join(model.cox_risk_scores(spark, small), "row_id").toPandas()
    base = model.cox_baseline_hazard(spark, small).toPandas().sort_values("duration")
    steps = np.concatenate([[0.0], base.cumulative_hazard])
    answered = 0
    for r in model.rating_request_default_probability(spark, small).toPandas().itertuples():
        earlier = rows[(rows.company_id == r.company_id) & (rows.fiscal_year < r.as_of.year)]
        if earlier.empty:
            assert np.isnan(r.source_row_id) and np.isnan(r.default_probability)
            continue
        source = earlier.sort_values(["fiscal_year", "row_id"]).iloc[-1]
        assert r.source_row_id == source.row_id
        if not np.isnan(r.default_probability):
            now, later = (steps[np.searchsorted(base.duration, t, side="right")]
                          for t in (r.age, r.age + r.horizon_years))
            assert abs(r.default_probability - (1 - np.exp((now - later) * source.partial_hazard))) < 1e-9
            answered += 1
    assert answered
