"""Cox proportional-hazards model, Breslow baseline and Kaplan-Meier curves on Spark.

The partial likelihood is Efron's.  The rows are sorted once, in ranges of falling
duration, one range per task.  Each Newton step reads them twice:

1. every range adds up w = exp(x.beta), w*x and w*x*x', so that each knows what
   the ranges before it, those of longer durations, add to its risk sets;
2. every range is read batch by batch with running sums, and each duration with d
   events adds its d Efron terms to the log-likelihood, gradient and information
   matrix.  A duration that several ranges share is put together from their sums.

A task keeps one batch of rows and the running sums, however many durations
differ and however many rows share one.  Only a few sums per range reach the
driver, which solves the k-by-k Newton system.  Covariates are centred first; that
changes no coefficient.

Subjects may enter late: with an entry time a row is at risk after it and up to
its duration.  The risk set at t is then the rows that leave at or after t less
those that enter at or after t, so an entry is one more row, with the opposite
sign, of the same running sums.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from . import scan
from .stats import chi2_sf, normal_two_sided_p

Z_95 = 1.959963984540054


@dataclasses.dataclass
class CoxFit:
    """A fitted model: coefficients, their covariance and fit statistics."""

    covariates: list[str]
    beta: np.ndarray
    variance: np.ndarray
    means: np.ndarray
    loglik: float
    loglik_null: float
    rows: int
    events: int
    durations: int
    iterations: int

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.diag(self.variance))

    def summary_rows(self) -> list[tuple]:
        out = []
        for i, (name, b, s) in enumerate(zip(self.covariates, self.beta, self.se)):
            z = b / s
            out.append((name, i + 1, float(b), float(s), float(z), normal_two_sided_p(z),
                        float(b - Z_95 * s), float(b + Z_95 * s)))
        return out

    def linear_predictor(self, centred: bool = True):
        """x.beta (or (x - means).beta) as a Column."""
        expr = F.lit(0.0)
        for name, b, m in zip(self.covariates, self.beta, self.means):
            x = F.col(name).cast("double")
            expr = expr + (x - F.lit(float(m)) if centred else x) * F.lit(float(b))
        return expr

    def statistics(self) -> dict:
        k = len(self.covariates)
        lr = 2.0 * (self.loglik - self.loglik_null)
        return {"row_count": self.rows, "events": self.events, "durations": self.durations,
                "loglik_null": self.loglik_null, "loglik": self.loglik, "lr_statistic": lr,
                "lr_df": k, "lr_p": chi2_sf(lr, k), "aic": 2.0 * k - 2.0 * self.loglik}


class CoxFitError(ValueError):
    """The model cannot be fitted (no events, constant or collinear covariates, divergence)."""


def _duration_sums(rows, duration: str, event: str, xs: Sequence[str], beta: np.ndarray):
    """The durations of sorted rows, and sums over the rows of each one.

    The sums are w, w*x and w*x*x' of all rows, then those of the events, and then
    number, x.beta and x of the events.
    """
    k = len(xs)
    ii, jj = np.triu_indices(k)
    t, x, sign = rows[duration].to_numpy(float), rows[list(xs)].to_numpy(float), rows[_SIGN].to_numpy(float)
    eta = x @ beta
    w = np.exp(eta)
    terms = np.column_stack([w, w[:, None] * x, w[:, None] * x[:, ii] * x[:, jj]])
    new = np.r_[True, t[1:] != t[:-1]]
    starts = np.flatnonzero(new)
    of_events = np.flatnonzero(rows[event].to_numpy() == 1)
    at = (np.cumsum(new) - 1)[of_events]
    sums = np.zeros((len(starts), 2 * terms.shape[1] + 2 + k))
    sums[:, :terms.shape[1]] = np.add.reduceat(sign[:, None] * terms, starts, axis=0)
    if len(at):
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        sums[at[first], terms.shape[1]:] = np.add.reduceat(np.column_stack(
            [terms[of_events], np.ones(len(at)), eta[of_events], x[of_events]]), first, axis=0)
    return t[starts], sums


def _range_totals(duration: str, xs: Sequence[str], beta: np.ndarray):
    """mapInPandas function: first and last duration of a sorted range, and its sums of w, w*x and w*x*x'."""
    upper = np.triu_indices(len(xs))

    def run(batches):
        import pandas as pd
        from pyspark import TaskContext
        first = last = None
        total = 0.0
        for rows in batches:
            if len(rows):
                t, x = rows[duration].to_numpy(float), rows[list(xs)].to_numpy(float)
                w = np.exp(x @ beta) * rows[_SIGN].to_numpy(float)
                total = total + np.concatenate([[w.sum()], w @ x, ((w[:, None] * x).T @ x)[upper]])
                first, last = t[0] if first is None else first, t[-1]
        if first is not None:
            yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "first": [first], "last": [last],
                                "total": [total]})
    return run


# Efron terms formed at once, however many events share a duration.
TERMS_PER_SLICE = 1 << 18


def _tie_sums(risk: np.ndarray, tied: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Per duration, the sums of log(phi), 1/phi, f/phi, 1/phi^2, f/phi^2 and f^2/phi^2.

    The sums run over the duration's Efron terms: f is 0, 1/d, ... (d-1)/d for d
    events, and phi the risk set's weight less the share f of the events' own.
    """
    out = np.zeros((len(events), 6))
    before = np.cumsum(events) - events
    total = int(events.sum())
    for at in range(0, total, TERMS_PER_SLICE):
        term = np.arange(at, min(at + TERMS_PER_SLICE, total))
        row = np.searchsorted(before, term, side="right") - 1
        f = (term - before[row]) / events[row]
        phi = risk[row] - f * tied[row]
        terms = np.column_stack([np.log(phi), 1 / phi, f / phi, phi ** -2.0, f / phi ** 2,
                                 (f / phi) ** 2])
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        out[row[first]] += np.add.reduceat(terms, first, axis=0)
    return out


def _efron_terms(risk: np.ndarray, sums: np.ndarray, k: int) -> np.ndarray:
    """Log-likelihood, gradient and upper triangle of the information of some durations, in one array.

    ``risk`` holds w, w*x and w*x*x' over the risk set of each duration, ``sums`` the
    sums over its own rows.
    """
    width = risk.shape[1]
    tied, own = sums[:, width:2 * width], sums[:, 2 * width:]
    events = own[:, 0].round().astype(np.int64)
    has = events > 0
    if not has.any():
        return np.zeros(width)
    risk, tied, own = risk[has], tied[has], own[has]
    log_phi, a0, a1, b0, b1, b2 = _tie_sums(risk[:, 0], tied[:, 0], events[has]).T
    ii, jj = np.triu_indices(k)
    r1, e1 = risk[:, 1:1 + k], tied[:, 1:1 + k]
    information = (a0 @ risk[:, 1 + k:] - a1 @ tied[:, 1 + k:]) - (
        b0 @ (r1[:, ii] * r1[:, jj]) + b2 @ (e1[:, ii] * e1[:, jj])
        - b1 @ (r1[:, ii] * e1[:, jj] + e1[:, ii] * r1[:, jj]))
    return np.concatenate([[own[:, 1].sum() - log_phi.sum()],
                           own[:, 2:].sum(axis=0) - (a0 @ r1 - a1 @ e1), information])


def _range_terms(duration: str, event: str, xs: Sequence[str], beta: np.ndarray,
                 before: dict[int, np.ndarray], apart: Sequence[float]):
    """mapInPandas function: the Efron terms of a sorted range.

    ``before`` holds what the ranges before each one add to its risk sets.  Of the
    durations ``apart`` the range returns the risk set before them and their sums.
    """
    k = len(xs)
    width = 1 + k + k * (k + 1) // 2

    def run(batches):
        import pandas as pd
        from pyspark import TaskContext
        task = TaskContext.get().partitionId()
        read, terms = before.get(task, np.zeros(width)), np.zeros(width)
        open_t, open_sums = np.zeros(0), np.zeros((0, 2 * width + 2 + k))
        out = []

        def settle(t, sums):
            nonlocal read, terms
            risk = read + np.cumsum(sums[:, :width], axis=0)
            split = np.isin(t, apart)
            for i in np.flatnonzero(split):
                out.append((task, t[i], np.concatenate([risk[i] - sums[i, :width], sums[i]])))
            terms = terms + _efron_terms(risk[~split], sums[~split], k)
            read = risk[-1]

        for rows in batches:
            if not len(rows):
                continue
            t, sums = _duration_sums(rows, duration, event, xs, beta)
            if len(open_t) and open_t[0] == t[0]:
                sums[0] += open_sums[0]
            elif len(open_t):
                settle(open_t, open_sums)
            # The last duration may go on in the next batch.
            if len(t) > 1:
                settle(t[:-1], sums[:-1])
            open_t, open_sums = t[-1:], sums[-1:]
        if len(open_t):
            settle(open_t, open_sums)
        out.append((task, None, terms))
        yield pd.DataFrame(out, columns=["task", "duration", "sums"]).astype({"duration": float})
    return run


def _efron_sums(frame: DataFrame, duration: str, event: str, xs: Sequence[str],
                beta: np.ndarray, apart: Sequence[float] = ()):
    """(loglik, gradient, information) of Efron's partial likelihood at ``beta``.

    ``frame`` comes from ``prepare_frame``.  Durations that several of its ranges
    share, and those in ``apart``, are put together here from one row per range.
    """
    session.ship_package(frame.sparkSession)
    k = len(xs)
    beta = np.asarray(beta, dtype=float)
    ranges = sorted(frame.mapInPandas(_range_totals(duration, xs, beta),
                                      "task int, first double, last double, total array<double>").collect())
    before, total = {}, np.zeros(1 + k + k * (k + 1) // 2)
    for r in ranges:
        before[r["task"]] = total
        total = total + np.asarray(r["total"])
    apart = sorted({*apart, *(r["last"] for r, later in zip(ranges, ranges[1:]) if r["last"] == later["first"])})
    terms = np.zeros_like(total)
    shared: dict[float, tuple[np.ndarray, np.ndarray]] = {}
    rows = frame.mapInPandas(_range_terms(duration, event, xs, beta, before, apart),
                             "task int, duration double, sums array<double>").collect()
    for r in sorted(rows, key=lambda r: r["task"]):
        sums = np.asarray(r["sums"])
        if len(sums) == len(terms):
            terms = terms + sums
        else:
            risk, others = shared.get(r["duration"], (sums[:len(terms)], 0.0))
            shared[r["duration"]] = risk, others + sums[len(terms):]
    for risk, sums in shared.values():
        terms = terms + _efron_terms((risk + sums[:len(terms)])[None], sums[None], k)
    info = np.zeros((k, k))
    info[np.triu_indices(k)] = terms[1 + k:]
    return float(terms[0]), terms[1:1 + k], info + np.triu(info, 1).T


# 1 for a row that leaves the risk set at its duration, -1 for one that enters it then.
_SIGN = "_sign"


def prepare_frame(df: DataFrame, duration: str, event: str, covariates: Sequence[str],
                  entry: str | None = None, n_blocks: int | None = None):
    """Centred model columns in ranges of falling duration, persisted, with counts, means and deviations.

    Rows of equal duration may lie in several ranges, so a very common duration is
    read by several tasks.  With ``entry``, each row comes a second time at its entry.
    """
    xs = [f"_x{i}" for i in range(len(covariates))]
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(event)).alias("events"),
                   F.count_distinct(duration).alias("durations"),
                   F.count_if(~(F.col(entry) < F.col(duration)) if entry else F.lit(False)).alias("never_at_risk"),
                   *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(covariates)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"sd{i}")
                     for i, c in enumerate(covariates)]).first()
    means = np.array([stats[f"m{i}"] for i in range(len(covariates))], dtype=float)

    def moment(at: str, happens, sign: int):
        return F.struct(F.col(at).cast("double").alias(duration), happens.cast("int").alias(event),
                        F.lit(sign).alias(_SIGN))

    moments = [moment(duration, F.col(event), 1)] + ([moment(entry, F.lit(0), -1)] if entry else [])
    # Short hashes and whole codes take less room in the shuffle than centred values.
    frame = df.select(F.hash(*df.columns).alias("_spread"),
                      *[F.col(c).cast("double").alias(x) for c, x in zip(covariates, xs)],
                      F.inline(F.array(*moments)))
    order = [F.desc(duration), F.col("_spread")]
    ranges = frame.repartitionByRange(n_blocks, *order) if n_blocks else frame.repartitionByRange(*order)
    frame = ranges.sortWithinPartitions(*order).select(
        *[(F.col(x) - F.lit(float(m))).alias(x) for x, m in zip(xs, means)], duration, event, _SIGN).persist(
        StorageLevel.MEMORY_AND_DISK)
    sds = [stats[f"sd{i}"] for i in range(len(covariates))]
    return frame, xs, means, stats, sds


def fit_cox(df: DataFrame, duration: str, event: str, covariates: Sequence[str],
            tol: float = 1e-9, max_iter: int = 50, n_blocks: int | None = None,
            entry: str | None = None) -> CoxFit:
    """Unpenalised Cox model with Efron ties, fitted by Newton-Raphson with step halving.

    ``entry`` names the time after which a row is at risk; without it all rows are
    at risk from the start.  Several rows with adjoining intervals then describe one
    subject whose covariates change.  An entry at or after the duration is an error.
    ``n_blocks`` is the number of ranges of durations; Spark chooses it if it is not given.
    """
    covariates = list(covariates)
    frame, xs, means, stats, sds = prepare_frame(df, duration, event, covariates, entry, n_blocks)
    try:
        n, events = int(stats["n"]), int(stats["events"] or 0)
        if events == 0:
            raise CoxFitError("no events: the model cannot be fitted")
        if stats["never_at_risk"]:
            raise CoxFitError(f"{stats['never_at_risk']} rows enter at or after their duration")
        for c, sd in zip(covariates, sds):
            if sd is None or sd <= 1e-12:
                raise CoxFitError(f"covariate {c!r} is constant")
        beta = np.zeros(len(covariates))
        ll, grad, info = _efron_sums(frame, duration, event, xs, beta)
        ll_null = ll
        it = 0
        for it in range(1, max_iter + 1):
            try:
                step = np.linalg.solve(info, grad)
            except np.linalg.LinAlgError as e:
                raise CoxFitError("covariates are collinear: singular information matrix") from e
            if np.linalg.cond(info) > 1e12:
                raise CoxFitError("covariates are collinear: ill-conditioned information matrix")
            if np.max(np.abs(step)) < tol:
                # converged: the remaining step changes the likelihood by O(step^2)
                beta = beta + step
                break
            scale = 1.0
            while True:
                cand = beta + scale * step
                ll_c, grad_c, info_c = _efron_sums(frame, duration, event, xs, cand)
                # rounding noise grows with the likelihood
                if np.isfinite(ll_c) and ll_c >= ll - 1e-12 * max(1.0, abs(ll)):
                    break
                scale /= 2.0
                if scale < 1e-8:
                    raise CoxFitError("Newton steps do not improve the likelihood")
            beta, ll, grad, info = cand, ll_c, grad_c, info_c
        else:
            raise CoxFitError(f"no convergence in {max_iter} Newton steps")
        if np.any(np.abs(beta) > 50):
            raise CoxFitError("coefficients diverge (a covariate separates the events)")
        variance = np.linalg.inv(info)
        return CoxFit(covariates, beta, variance, means, ll, ll_null, n, events,
                      int(stats["durations"]), it)
    finally:
        frame.unpersist()


def summary_frame(spark, fit: CoxFit) -> DataFrame:
    return session.rows_frame(spark, 
        fit.summary_rows(),
        "covariate string, covariate_index int, coef double, se double, z double, p double, "
        "lower_95 double, upper_95 double")


def baseline_hazard(df: DataFrame, fit: CoxFit, duration: str = "duration",
                    event: str = "event", n_blocks: int | None = None,
                    boundaries: Sequence[float] | None = None) -> DataFrame:
    """Breslow baseline hazard, cumulative hazard and survival at every distinct duration.

    The baseline is that of a subject at the covariate means of the fit.
    """
    w = F.exp(fit.linear_predictor(centred=True))
    per_t = df.groupBy(F.col(duration).cast("double").alias("duration")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(event).cast("long")).alias("events"),
        F.sum(w).alias("w"))
    bounds = boundaries if boundaries is not None else scan.block_boundaries(
        per_t, "duration", n_blocks)
    risk = scan.running_sums(per_t, ["n", "w"], "duration", bounds, descending=True,
                             prefix="risk_")
    hz = risk.withColumn("baseline_hazard", F.col("events") / F.col("risk_w"))
    cum = scan.running_sums(hz, ["baseline_hazard"], "duration", bounds, prefix="cum_")
    return cum.select(
        "duration", F.col("risk_n").cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"), "baseline_hazard",
        F.col("cum_baseline_hazard").alias("cumulative_hazard"),
        F.exp(-F.col("cum_baseline_hazard")).alias("baseline_survival"))


def risk_scores(df: DataFrame, fit: CoxFit) -> DataFrame:
    """Add ``risk_score = (x - means).beta`` and ``partial_hazard = exp(risk_score)``."""
    return df.withColumn("risk_score", fit.linear_predictor(centred=True)) \
        .withColumn("partial_hazard", F.exp("risk_score"))


def kaplan_meier(df: DataFrame, duration: str = "duration", event: str = "event",
                 by: Sequence[str] = (), n_blocks: int | None = None,
                 boundaries: Sequence[float] | None = None) -> DataFrame:
    """Product-limit survival per distinct duration (within each ``by`` group)."""
    per_t = df.groupBy(*by, F.col(duration).cast("double").alias("duration")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(event).cast("long")).alias("events"))
    bounds = boundaries if boundaries is not None else scan.block_boundaries(
        per_t, "duration", n_blocks)
    risk = scan.running_sums(per_t, ["n"], "duration", bounds, descending=True,
                             partition_by=by, prefix="risk_")
    factor = 1.0 - F.col("events") / F.col("risk_n")
    steps = risk.withColumns({
        "_log": F.when(factor > 0, F.log(factor)).otherwise(0.0),
        "_zero": F.when(factor <= 0, 1).otherwise(0)})
    cum = scan.running_sums(steps, ["_log", "_zero"], "duration", bounds,
                            partition_by=by, prefix="cum")
    return cum.select(
        *by, "duration", F.col("risk_n").cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"),
        (F.col("n") - F.col("events")).cast("long").alias("censored"),
        F.when(F.col("cum_zero") > 0, F.lit(0.0)).otherwise(F.exp("cum_log")).alias("survival"))


def asof_values(queries: DataFrame, key: str, table: DataFrame, table_key: str, value: str,
                n_blocks: int | None = None) -> DataFrame:
    """For each distinct ``key`` of ``queries``: ``value`` at the largest ``table_key`` <= it.

    Both are reduced to distinct keys, unioned and scanned in key order with
    a chunked fill; NULL where no table key is at or below the query.
    """
    q = queries.select(F.col(key).cast("double").alias("_k")).distinct() \
        .withColumn("_is_q", F.lit(1)).withColumn("_v", F.lit(None).cast("double"))
    t = table.select(F.col(table_key).cast("double").alias("_k"),
                     F.col(value).cast("double").alias("_v")).withColumn("_is_q", F.lit(0))
    u = t.unionByName(q)
    bounds = scan.block_boundaries(u, "_k", n_blocks)
    filled = scan.carry_fill(u, ["_v"], [], ["_k", "_is_q"],
                             chunk_by=[scan.block_of("_k", bounds)])
    return filled.where(F.col("_is_q") == 1).select(F.col("_k").alias(key), F.col("_v").alias(value))


def schoenfeld_residuals(df: DataFrame, fit: CoxFit, row_id: str = "row_id",
                         duration: str = "duration", event: str = "event",
                         n_blocks: int | None = None,
                         boundaries: Sequence[float] | None = None) -> DataFrame:
    """Efron-weighted Schoenfeld residuals, raw and scaled, per event row and covariate."""
    k = len(fit.covariates)
    xs = [f"_x{i}" for i in range(k)]
    frame = df.select(row_id, F.col(duration).cast("double").alias("duration"),
                      F.col(event).cast("int").alias("event"),
                      *[(F.col(c).cast("double") - F.lit(float(m))).alias(x)
                        for c, m, x in zip(fit.covariates, fit.means, xs)])
    eta = F.lit(0.0)
    for x, b in zip(xs, fit.beta):
        eta = eta + F.col(x) * F.lit(float(b))
    w = frame.withColumn("_w", F.exp(eta))
    ev = F.col("event").cast("double")
    per_t = w.groupBy("duration").agg(
        F.sum("_w").alias("s0"), F.sum(ev).alias("d"), F.sum(ev * F.col("_w")).alias("e0"),
        *[F.sum(F.col("_w") * F.col(x)).alias(f"s1_{i}") for i, x in enumerate(xs)],
        *[F.sum(ev * F.col("_w") * F.col(x)).alias(f"e1_{i}") for i, x in enumerate(xs)])
    bounds = boundaries if boundaries is not None else scan.block_boundaries(
        per_t, "duration", n_blocks)
    risk = scan.running_sums(per_t, ["s0"] + [f"s1_{i}" for i in range(k)], "duration", bounds,
                             descending=True, prefix="r_")

    def over_ties(term):
        """Sum of ``term(f, phi)`` over the Efron terms of a duration."""
        def add(total, i):
            f = i / F.col("d")
            return total + term(f, F.col("r_s0") - f * F.col("e0"))
        return F.aggregate(F.sequence(F.lit(0), F.col("d").cast("int") - 1), F.lit(0.0), add)

    weights = risk.where(F.col("d") > 0).withColumns(
        {"a0": over_ties(lambda f, phi: 1.0 / phi), "a1": over_ties(lambda f, phi: f / phi)})
    mean_m = {i: (F.col("a0") * F.col(f"r_s1_{i}") - F.col("a1") * F.col(f"e1_{i}")) / F.col("d")
              for i in range(k)}
    ev_rows = frame.where(F.col("event") == 1).join(
        weights.select("duration", *[mean_m[i].alias(f"_m{i}") for i in range(k)]), "duration")
    res = {f"_r{i}": F.col(xs[i]) - F.col(f"_m{i}") for i in range(k)}
    ev_rows = ev_rows.withColumns(res)
    D = float(fit.events)
    V = fit.variance
    parts = []
    for c in range(k):
        scaled = F.lit(0.0)
        for c2 in range(k):
            scaled = scaled + F.col(f"_r{c2}") * F.lit(float(V[c2, c]))
        parts.append(F.struct(F.lit(fit.covariates[c]).alias("covariate"),
                              F.col(f"_r{c}").alias("residual"),
                              (F.lit(D) * scaled).alias("scaled_residual")))
    return ev_rows.select(row_id, "duration", F.explode(F.array(*parts)).alias("r")) \
        .select(row_id, "duration", "r.covariate", "r.residual", "r.scaled_residual")


def event_ranks(events: DataFrame, row_id: str = "row_id", n_blocks: int | None = None,
                boundaries: Sequence[float] | None = None) -> DataFrame:
    """Position 1..D of each event row ordered by duration, then row id.

    The offset of each duration comes from chunked running counts; the order
    inside one duration is a chunked row number, so no duration is ranked by
    a single task.
    """
    per_t = events.groupBy("duration").agg(F.count(F.lit(1)).alias("_n"))
    bounds = boundaries if boundaries is not None else scan.block_boundaries(
        per_t, "duration", n_blocks)
    offs = scan.running_sums(per_t, ["_n"], "duration", bounds, prefix="_cum") \
        .select("duration", (F.col("_cum_n") - F.col("_n")).alias("_before"))
    numbered = scan.chunked_row_number(events, ["duration"], row_id, out="_within")
    return numbered.join(offs, "duration").withColumn(
        "rank", (F.col("_before") + F.col("_within")).cast("double")).drop("_before", "_within")


def ph_tests(residuals: DataFrame, km: DataFrame, fit: CoxFit, row_id: str = "row_id",
             boundaries: Sequence[float] | None = None) -> DataFrame:
    """Grambsch-Therneau test per covariate under the log, km and rank time transforms."""
    spark = residuals.sparkSession
    ev = residuals.select(row_id, "duration").distinct()
    ev = event_ranks(ev, row_id, boundaries=boundaries)
    ev = ev.join(km.select("duration", F.col("survival").alias("_km")), "duration", "left") \
        .withColumns({"g_log": F.log("duration"), "g_km": 1.0 - F.col("_km"), "g_rank": F.col("rank")})
    joined = residuals.join(ev.select(row_id, "g_log", "g_km", "g_rank"), row_id)
    aggs = []
    for g in ["g_log", "g_km", "g_rank"]:
        aggs += [F.sum(g).alias(f"sg_{g}"), F.sum(F.col(g) * F.col(g)).alias(f"sgg_{g}"),
                 F.sum(F.col(g) * F.col("scaled_residual")).alias(f"sgr_{g}")]
    aggs += [F.sum("scaled_residual").alias("sr"), F.count(F.lit(1)).alias("D")]
    rows = {r["covariate"]: r for r in joined.groupBy("covariate").agg(*aggs).collect()}
    out = []
    for c, cov in enumerate(fit.covariates):
        r = rows[cov]
        D = r["D"]
        for name, g in [("log", "g_log"), ("km", "g_km"), ("rank", "g_rank")]:
            mean_g = r[f"sg_{g}"] / D
            shr = r[f"sgr_{g}"] - mean_g * r["sr"]
            shh = r[f"sgg_{g}"] - D * mean_g * mean_g
            stat = shr * shr / (D * fit.variance[c, c] * shh) if shh > 0 else math.nan
            out.append((cov, name, float(stat), chi2_sf(stat, 1) if math.isfinite(stat) else None))
    return session.rows_frame(spark, out, "covariate string, transform string, statistic double, "
                                      "p double")


def default_probabilities(scored: DataFrame, baseline: DataFrame,
                          horizons: Sequence[int]) -> DataFrame:
    """Each row of ``scored`` once per horizon, with the probability of an event within it.

    The probability is conditional on survival to the row's ``duration`` and null
    where that survival is 0.  Every duration of ``scored`` must be in
    ``baseline``: the look-up times come from there, so a row is joined once.
    """
    ahead = baseline.select("duration", F.explode(F.array(*[F.lit(int(h)) for h in horizons]))
                            .alias("horizon_years")).withColumn(
        "_t", F.col("duration") + F.col("horizon_years"))
    hazards = asof_values(ahead, "_t", baseline, "duration", "cumulative_hazard")
    curves = ahead.join(hazards, "_t").groupBy("duration").agg(
        F.collect_list(F.struct("horizon_years", F.col("cumulative_hazard").alias("_later")))
        .alias("_ahead")).join(
        baseline.select("duration", F.col("cumulative_hazard").alias("_now")), "duration")
    s_now = F.exp(-F.col("_now") * F.col("partial_hazard"))
    s_later = F.exp(-F.col("_later") * F.col("partial_hazard"))
    return scored.join(curves, "duration").select(*scored.columns, "_now", F.inline("_ahead")).select(
        *scored.columns, "horizon_years",
        F.when(s_now > 0, 1.0 - s_later / s_now).alias("default_probability"))


def probability_within(scored: DataFrame, baseline: DataFrame, age: str, horizon: str) -> DataFrame:
    """Add ``default_probability``: that of an event within ``horizon`` years after ``age``.

    It is null where the age, the horizon or ``partial_hazard`` is null, the age is not
    positive, or survival to the age is 0.  The baseline is looked up once per
    distinct time; before its first duration the hazard is 0.
    """
    later = F.col(age) + F.col(horizon).cast("double")
    times = scored.select(F.explode(F.array(F.col(age).cast("double"), later)).alias("_t")).where("_t is not null")
    hazards = asof_values(times, "_t", baseline, "duration", "cumulative_hazard").withColumn(
        "cumulative_hazard", F.coalesce("cumulative_hazard", F.lit(0.0)))
    found = scored.withColumns({"_at_now": F.col(age).cast("double"), "_at_later": later})
    for c in ("now", "later"):
        found = found.join(hazards.select(F.col("_t").alias(f"_at_{c}"), F.col("cumulative_hazard").alias(f"_h_{c}")),
                           f"_at_{c}", "left")
    s_now, s_later = (F.exp(-F.col(f"_h_{c}") * F.col("partial_hazard")) for c in ("now", "later"))
    return found.select(*scored.columns, F.when((F.col(age) > 0) & (s_now > 0), 1.0 - s_later / s_now)
                        .alias("default_probability"))


def cumulative_hazard_at(baseline: DataFrame, ages: Sequence[float]) -> dict[float, float]:
    """H0 at each age: the cumulative hazard at the largest duration <= age, else 0."""
    row = baseline.agg(*[F.max_by("cumulative_hazard", F.when(F.col("duration") <= F.lit(float(a)),
                                                               F.col("duration"))).alias(f"h{i}")
                         for i, a in enumerate(ages)]).first()
    return {float(a): float(row[f"h{i}"] or 0.0) for i, a in enumerate(ages)}
