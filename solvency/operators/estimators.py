"""pyspark.ml Estimator / Model wrappers of the fitted operators.

``CoxPH`` and ``QuantileBinner`` fit on one DataFrame (train) and apply to
another (test) like any MLlib stage, so they compose in a ``Pipeline``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from . import default_model, features, survival


class _CoxParams(Params):
    durationCol = Param(Params._dummy(), "durationCol", "duration column",
                        typeConverter=TypeConverters.toString)
    eventCol = Param(Params._dummy(), "eventCol", "0/1 event column",
                     typeConverter=TypeConverters.toString)
    covariateCols = Param(Params._dummy(), "covariateCols", "covariate columns",
                          typeConverter=TypeConverters.toListString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(durationCol="duration", eventCol="event")


class CoxPH(Estimator, _CoxParams):
    """Unpenalised Cox proportional-hazards model with Efron ties."""

    def __init__(self, covariateCols: list[str], durationCol: str = "duration",
                 eventCol: str = "event") -> None:
        super().__init__()
        self._set(covariateCols=list(covariateCols), durationCol=durationCol, eventCol=eventCol)

    def _fit(self, dataset: DataFrame) -> CoxPHModel:
        fit = survival.fit_cox(dataset, self.getOrDefault("durationCol"),
                               self.getOrDefault("eventCol"), self.getOrDefault("covariateCols"))
        model = CoxPHModel(fit)
        model._set(covariateCols=fit.covariates, durationCol=self.getOrDefault("durationCol"),
                   eventCol=self.getOrDefault("eventCol"))
        return model


class CoxPHModel(Model, _CoxParams):
    """A fitted Cox model: adds ``risk_score`` and ``partial_hazard`` to each row."""

    def __init__(self, fit: survival.CoxFit | None = None) -> None:
        super().__init__()
        self.fit_result = fit

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return survival.risk_scores(dataset, self.fit_result)

    def save(self, path: str) -> None:
        """Write the coefficients and statistics under ``path``, which must not exist."""
        default_model.write_fit(_spark(), self.fit_result, path)

    @classmethod
    def load(cls, path: str, durationCol: str = "duration", eventCol: str = "event") -> CoxPHModel:
        """The model that was saved under ``path``."""
        model = cls(default_model.read_fit(_spark(), path))
        model._set(covariateCols=model.fit_result.covariates, durationCol=durationCol, eventCol=eventCol)
        return model

    def summary(self) -> DataFrame:
        return survival.summary_frame(_spark(), self.fit_result)

    def baseline(self, train: DataFrame) -> DataFrame:
        return survival.baseline_hazard(train, self.fit_result, self.getOrDefault("durationCol"),
                                        self.getOrDefault("eventCol"))


class _BinnerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to bin",
                      typeConverter=TypeConverters.toListString)
    numBins = Param(Params._dummy(), "numBins", "number of quantile bins",
                    typeConverter=TypeConverters.toInt)
    exact = Param(Params._dummy(), "exact", "exact (True) or sketch (False) quantiles",
                  typeConverter=TypeConverters.toBoolean)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numBins=5, exact=True)


class QuantileBinner(Estimator, _BinnerParams):
    """Fits quantile bin edges per column; the model adds ``<column>_bin`` codes."""

    def __init__(self, inputCols: list[str], numBins: int = 5, exact: bool = True) -> None:
        super().__init__()
        self._set(inputCols=list(inputCols), numBins=numBins, exact=exact)

    def _fit(self, dataset: DataFrame) -> QuantileBinnerModel:
        edges = features.quantile_edges(dataset, self.getOrDefault("inputCols"),
                                        self.getOrDefault("numBins"), self.getOrDefault("exact"))
        model = QuantileBinnerModel(edges)
        model._set(inputCols=self.getOrDefault("inputCols"), numBins=self.getOrDefault("numBins"))
        return model


class QuantileBinnerModel(Model, _BinnerParams):
    def __init__(self, edges: dict[str, list[float]] | None = None) -> None:
        super().__init__()
        self.edges = edges or {}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({f"{c}_bin": features.bin_code(c, e)
                                    for c, e in self.edges.items()})

    def save(self, path: str) -> None:
        """Write the edges under ``path``, which must not exist."""
        default_model.write_edges(_spark(), self.edges, path)

    @classmethod
    def load(cls, path: str) -> QuantileBinnerModel:
        """The model that was saved under ``path``."""
        model = cls(default_model.read_edges(_spark(), path))
        model._set(inputCols=list(model.edges))
        return model


def _spark():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()
