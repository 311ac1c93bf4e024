"""A fitted default model that can be saved, loaded in another session, and applied to new statements.

It holds all that scoring needs: codes of the label texts, edges of the ratio
bins, coefficients with their covariate means, and the baseline hazard.  On disk
it is a folder of Parquet tables, readable wherever Spark can read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from .. import session
from . import features, survival


def write_fit(spark: SparkSession, fit: survival.CoxFit, path: str) -> None:
    """Write a fitted hazards model: its coefficients and its statistics."""
    session.rows_table(spark, {
        "covariate_index": range(len(fit.covariates)), "covariate": fit.covariates,
        "coef": fit.beta.tolist(), "mean": fit.means.tolist(), "variance": fit.variance.tolist()},
        "covariate_index int, covariate string, coef double, mean double, variance array<double>"
    ).write.parquet(f"{path}/coefficients")
    session.rows_table(spark, {c: [getattr(fit, c)] for c in _STATISTICS},
                       ", ".join(f"{c} {kind}" for c, kind in _STATISTICS.items())
                       ).write.parquet(f"{path}/statistics")


_STATISTICS = {"loglik": "double", "loglik_null": "double", "rows": "long", "events": "long",
               "durations": "long", "iterations": "int"}


def read_fit(spark: SparkSession, path: str) -> survival.CoxFit:
    """A fitted hazards model as ``write_fit`` wrote it."""
    # One row per covariate.
    rows = spark.read.parquet(f"{path}/coefficients").orderBy("covariate_index").collect()
    statistics = spark.read.parquet(f"{path}/statistics").first()
    return survival.CoxFit([r["covariate"] for r in rows], np.array([r["coef"] for r in rows]),
                           np.array([r["variance"] for r in rows]), np.array([r["mean"] for r in rows]),
                           **{c: statistics[c] for c in _STATISTICS})


def write_edges(spark: SparkSession, edges: dict[str, list[float]], path: str) -> None:
    """Write the bin edges of each column; a column without values has an empty list."""
    session.rows_table(spark, {"column_name": list(edges), "edges": [list(map(float, e)) for e in edges.values()]},
                       "column_name string, edges array<double>").write.parquet(path)


def read_edges(spark: SparkSession, path: str) -> dict[str, list[float]]:
    """Bin edges as ``write_edges`` wrote them."""
    return {r["column_name"]: list(r["edges"]) for r in spark.read.parquet(path).collect()}


@dataclass
class DefaultModel:
    """Codes (column_name, level, code), bin edges, coefficients and baseline of one fit."""

    codes: DataFrame
    edges: dict[str, list[float]]
    fit: survival.CoxFit
    baseline: DataFrame

    def save(self, path: str) -> None:
        """Write the model under ``path``, which must not exist."""
        spark = self.baseline.sparkSession
        self.codes.write.parquet(f"{path}/codes")
        write_edges(spark, self.edges, f"{path}/edges")
        write_fit(spark, self.fit, f"{path}/fit")
        self.baseline.select("duration", "cumulative_hazard").write.parquet(f"{path}/baseline")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DefaultModel:
        """The model that was saved under ``path``."""
        return cls(spark.read.parquet(f"{path}/codes"), read_edges(spark, f"{path}/edges"),
                   read_fit(spark, f"{path}/fit"), spark.read.parquet(f"{path}/baseline"))

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the covariates: ``<text>_code`` and ``<ratio>_bin``; texts unknown to the model get a null code."""
        texts = [c.removesuffix("_code") for c in self.fit.covariates if c.endswith("_code")]
        return features.apply_codes(rows, self.codes, texts).withColumns(
            {f"{c}_bin": features.bin_code(c, e) for c, e in self.edges.items()})

    def default_probability(self, rows: DataFrame, age: str, horizon: str) -> DataFrame:
        """Add the covariates and ``default_probability`` within ``horizon`` years after ``age``.

        It is null where a covariate, the age or the horizon is null or the age is not positive.
        """
        scored = survival.risk_scores(self.encode(rows), self.fit)
        return survival.probability_within(scored, self.baseline, age, horizon)
