"""Saved default models, the portfolio rating run, peer comparison and numbering over sorted ranges."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from solvency import session
from solvency.operators import estimators, features, peers, scan, survival
from solvency.operators.default_model import DefaultModel
from solvency.plans import extract, model, rating
from solvency.plans.features import ratio_edges
from solvency.plans.rating_sql import SECTOR_PEER_COMPARISON_SQL
from solvency.schema import CATEGORY_FEATURES, COVARIATES, IMPUTED_AMOUNTS

from .frames import assert_same_rows, duck


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_loaded_model_scores_like_the_fitted_one(spark, small, monkeypatch):
    fitted = rating.fit_default_model(spark, small)
    path = session.scratch_path(spark, "model")
    fitted.save(path)

    def refit(*_args, **_kwargs):
        raise AssertionError("a loaded model must not be fitted again")

    monkeypatch.setattr(survival, "fit_cox", refit)
    loaded = DefaultModel.load(spark.newSession(), path)
    assert loaded.fit.summary_rows() == fitted.fit.summary_rows()
    assert loaded.fit.statistics() == fitted.fit.statistics()
    frame = model.model_frame(spark, small).select("row_id", *COVARIATES)
    rows = model.panel.ratio_panel_table(spark, small)
    codes = loaded.encode(rows).select("row_id", *COVARIATES).join(frame.select("row_id"), "row_id")
    assert codes.exceptAll(frame).count() == 0 and codes.count() == frame.count()


def _expected_ratings(spark, small) -> pd.DataFrame:
    """The rating run in plain pandas, one company after the other."""
    rows = extract.merge_extract_into_panel(spark, small).toPandas()
    rows = rows.sort_values(["company_id", "fiscal_year"])
    rows["reputation"] = rows["reputation"].replace("Tres bonne", "Très bonne")
    rows["competition"] = rows["competition"].replace("Tres forte concurrence", "Très forte concurrence")
    rows[IMPUTED_AMOUNTS] = rows[IMPUTED_AMOUNTS].replace(0, np.nan)
    by_company = rows.groupby("company_id")
    for c in IMPUTED_AMOUNTS:
        rows[c] = by_company[c].transform(lambda s: s.ffill().bfill())
    rows = rows.groupby("company_id").tail(1).reset_index(drop=True)
    pairs = {"net_margin": ("net_income", "revenue"), "roa": ("net_income", "total_assets"),
             "equity_ratio": ("equity", "total_assets"), "cash_ratio": ("net_cash", "current_liabilities"),
             "asset_turnover": ("revenue", "total_assets")}
    edges, score = ratio_edges(spark, small), np.zeros(len(rows))
    fit = model.full_fit(spark, small)
    levels = model.panel.cleaned_panel(spark, small).select(CATEGORY_FEATURES).toPandas()
    for covariate, beta, mean in zip(fit.covariates, fit.beta, fit.means):
        if covariate.endswith("_code"):
            c = covariate.removesuffix("_code")
            codes = {x: i for i, x in enumerate(sorted(levels[c].dropna().unique()))}
            x = rows[c].map(codes).astype(float)
        else:
            ratio = covariate.removesuffix("_bin")
            a, b = (rows[c].astype(float) for c in pairs[ratio])
            value = a / b.where(b != 0)
            x = sum((value >= e - 1e-9).astype(float) for e in edges[ratio][1:-1]).where(value.notna())
        score = score + (x - mean) * beta
    age = (pd.Timestamp(2025, 1, 1) - pd.to_datetime(rows["founded_on"])).dt.days / 365.25
    rows["age"] = age.where(~((age >= 0) & (age % 1 >= 0.5)), np.floor(age) + 1)
    base = model.full_baseline(spark, small).orderBy("duration").toPandas()

    def hazard(t):
        at = np.searchsorted(base["duration"], t, side="right")
        return np.concatenate([[0.0], base["cumulative_hazard"]])[at]

    risk = np.exp(score)
    p = 1 - np.exp(-hazard(rows["age"] + 1) * risk) / np.exp(-hazard(rows["age"]) * risk)
    rows["default_probability"] = p.where(rows["age"] > 0)
    return rows.set_index("company_id")


def test_every_company_is_rated_once(spark, small):
    expected = _expected_ratings(spark, small)
    found = rating.portfolio_rating_run(spark, small).toPandas().set_index("company_id")
    assert found.index.is_unique and set(found.index) == set(expected.index)
    expected = expected.loc[found.index]
    for c in ("fiscal_year", "source"):
        assert (found[c] == expected[c]).all()
    for c in ("age", "default_probability"):
        assert np.allclose(found[c].astype(float), expected[c].astype(float), atol=1e-9, equal_nan=True)
    assert found["default_probability"].notna().sum() > 20
    boundaries = np.array(model.GRADE_BOUNDARIES)
    rated = found.dropna(subset=["default_probability"])
    assert (rated["grade"] == np.searchsorted(boundaries, rated["default_probability"], side="right") + 1).all()
    assert found["grade"].isna().equals(found["default_probability"].isna())


def test_estimator_models_round_trip(spark):
    rows = spark.range(60).selectExpr("id % 7 + 1.0 AS duration", "int(id % 3 = 0) AS event",
                                      "double(id % 5) AS a", "double(pow(id, 2) % 11) AS b")
    path = session.scratch_path(spark, "estimators")
    for fitted, name in ((estimators.CoxPH(["a", "b"]).fit(rows), "cox"),
                         (estimators.QuantileBinner(["a", "b"]).fit(rows), "bins")):
        fitted.save(f"{path}/{name}")
        assert type(fitted).load(f"{path}/{name}").transform(rows).exceptAll(fitted.transform(rows)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_peers_equal_the_reference_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(rating.sector_peer_comparison(spark, data), duck(data, SECTOR_PEER_COMPARISON_SQL))


def test_peers_in_one_dominant_group_with_a_common_value(spark):
    """Made-up rows: nearly all are in one group, and a third of them share one value."""
    rows = spark.range(5000).selectExpr(
        "id AS row_id", "CASE WHEN id < 3 THEN 'b' WHEN id = 3 THEN NULL ELSE 'a' END AS g",
        "CASE WHEN id % 3 = 0 THEN -0.0D WHEN id % 7 = 0 THEN NULL ELSE double(id * 37 % 1009 - 300) END AS x")
    found = peers.peer_positions(rows, ["g"], ["x"], name="column").toPandas()
    plain = rows.toPandas().dropna()
    for _, part in plain.groupby("g"):
        n = len(part)
        part = part.assign(percentile=(part["x"].rank() - 1) / (n - 1), middle=part["x"].median()).set_index("row_id")
        got = found.set_index("row_id").loc[part.index]
        assert (got["peers"] == n).all() and np.allclose(got["peer_median"], part["middle"])
        assert np.allclose(got["percentile"], part["percentile"]) and abs(got["percentile"].mean() - 0.5) < 1e-9
    assert len(found) == len(plain)


def test_spellings_share_one_text(spark):
    rows = spark.createDataFrame([("Santé",), ("Santé ",), (" SANTE",), ("Bois",), (None,)], "sector string")
    found = {r.sector: r.shared for r in peers.with_shared_text(rows, "sector", "shared").collect()}
    assert len({found[s] for s in ("Santé", "Santé ", " SANTE")}) == 1
    assert found["Bois"] == "Bois" and found[None] is None


def test_many_levels_are_numbered_in_code_point_order(spark, monkeypatch):
    texts = spark.range(1_000_000).select(F.concat(F.lit("é"), F.hex(F.xxhash64("id"))).alias("a"),
                                          (F.col("id") % 3).cast("string").alias("b"))
    codes = features.code_table(texts, ["a", "b"]).toPandas()
    for _, part in codes.groupby("column_name"):
        part = part.sort_values("code")
        assert part["level"].is_monotonic_increasing and (part["code"] == np.arange(len(part))).all()
    assert len(codes) == 1_000_003
    few = texts.limit(50)
    mapped = features.apply_codes(few, features.code_table(few, ["a", "b"]), ["a", "b"])
    monkeypatch.setattr(features, "MAX_LITERAL_LEVELS", 1)
    joined = features.apply_codes(few, features.code_table(few, ["a", "b"]), ["a", "b"])
    assert mapped.exceptAll(joined).count() == 0 == joined.exceptAll(mapped).count()


def test_positions_over_sorted_ranges(spark):
    rows = spark.range(1000).selectExpr("id * 7919 % 1000 AS x").repartition(6)
    found = scan.global_positions(rows, ["x"], "position")
    assert found.where("x != position").count() == 0 and found.count() == 1000
    assert scan.global_positions(rows.where("x < 0"), ["x"], "position").collect() == []
