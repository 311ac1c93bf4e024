"""Exact and approximate quantiles that never gather a whole column in one task.

Exact quantiles are found as order statistics in rounds: an approximate
quantile sketch brackets each wanted rank and the values below, at the ends of
and inside the bracket are counted.  A rank among the values at an end is that
value, however often it repeats.  Once at most ``collect_limit`` values are left
inside, one aggregation picks the wanted one; else the bracket is narrowed again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
COLLECT_LIMIT = 200_000


def _usable(c: str, doubles: bool):
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if doubles else col.isNotNull()


def _is_double(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() in ("double", "float")


def _lit(v: float) -> str:
    """A double as SQL text (infinities included)."""
    if v == math.inf:
        return "double('inf')"
    if v == -math.inf:
        return "double('-inf')"
    return f"CAST({float(v)!r} AS DOUBLE)"


def value_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    row = df.agg(*[F.count_if(_usable(c, _is_double(df, c))).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def order_statistics(df: DataFrame, wanted: dict[str, set[int]],
                     counts: dict[str, int] | None = None,
                     accuracy: int = DEFAULT_ACCURACY,
                     collect_limit: int = COLLECT_LIMIT,
                     brackets: dict[tuple[str, int], tuple[float, float]] | None = None
                     ) -> dict[tuple[str, int], float]:
    """Exact k-th smallest usable value (0-based) of each column for each wanted k.

    ``brackets`` may give a starting (low, high) value range per (column, k);
    a range that misses the rank is widened automatically.
    """
    cols = [c for c, ks in wanted.items() if ks]
    if not cols:
        return {}
    if counts is None:
        counts = value_counts(df, cols)
    pending = {(c, k) for c in cols for k in wanted[c]}
    for c, k in pending:
        if not 0 <= k < counts[c]:
            raise ValueError(f"rank {k} out of range for {c} with {counts[c]} values")
    bounds = dict(brackets) if brackets is not None else dict.fromkeys(pending, (-math.inf, math.inf))
    eps = 1.0 / accuracy
    result: dict[tuple[str, int], float] = {}
    while pending:
        # The bracket is open: values equal to its ends are counted on their own.
        order = sorted(pending)
        usable = {c: f"`{c}` IS NOT NULL" + (f" AND NOT isnan(`{c}`)" if _is_double(df, c) else "")
                  for c in cols}
        inside = {}
        aggs = []
        for i, (c, k) in enumerate(order):
            lo, hi = map(_lit, bounds[c, k])
            inside[c, k] = f"{usable[c]} AND `{c}` > {lo} AND `{c}` < {hi}"
            for name, test in (("below", f"`{c}` < {lo}"), ("low", f"`{c}` = {lo}"),
                               ("high", f"`{c}` = {hi} AND {lo} < {hi}")):
                aggs.append(F.expr(f"count_if({usable[c]} AND {test})").alias(f"{name}{i}"))
            aggs.append(F.expr(f"count_if({inside[c, k]})").alias(f"inside{i}"))
        tally = df.agg(*aggs).first()
        aggs = []
        for i, (c, k) in enumerate(order):
            lo, hi = bounds[c, k]
            rank = k - tally[f"below{i}"]
            if rank < 0 or rank >= sum(tally[f"{x}{i}"] for x in ("low", "inside", "high")):
                bounds[c, k] = (-math.inf, math.inf)  # a sketch can miss; search all values
                continue
            rank -= tally[f"low{i}"]
            n = tally[f"inside{i}"]
            if rank < 0 or rank >= n:
                result[c, k] = float(lo if rank < 0 else hi)
                pending.discard((c, k))
                continue
            x = F.when(F.expr(inside[c, k]), F.col(c))
            if n <= collect_limit:
                aggs.append(F.sort_array(F.collect_list(x))[rank].alias(f"value{i}"))
            else:
                aggs.append(F.percentile_approx(
                    x, [max(0.0, rank / n - 2 * eps), min(1.0, (rank + 1) / n + 2 * eps)],
                    accuracy).alias(f"bounds{i}"))
        found = df.agg(*aggs).first().asDict() if aggs else {}
        for i, key in enumerate(order):
            if f"value{i}" in found:
                result[key] = float(found[f"value{i}"])
                pending.discard(key)
            elif f"bounds{i}" in found:
                bounds[key] = tuple(map(float, found[f"bounds{i}"]))
    return result


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    counts: dict[str, int] | None = None,
                    accuracy: int = DEFAULT_ACCURACY) -> dict[str, list[float | None]]:
    """Quantiles linearly interpolated at position p*(n-1) of the ascending usable values.

    The first job counts the values and sketches a bracket around each wanted
    quantile; the order statistics are then found inside the brackets.
    """
    eps = 1.0 / accuracy
    doubles = {c: _is_double(df, c) for c in cols}
    aggs = []
    for c in cols:
        x = F.when(_usable(c, doubles[c]), F.col(c))
        ps = [v for p in probs for v in (max(0.0, p - 3 * eps), min(1.0, p + 3 * eps))]
        aggs += [F.count(x).alias(f"n_{c}"), F.percentile_approx(x, ps, accuracy).alias(f"b_{c}")]
    row = df.agg(*aggs).first()
    counts = {c: int(row[f"n_{c}"]) for c in cols}
    wanted: dict[str, set[int]] = {c: set() for c in cols}
    brackets: dict[tuple[str, int], tuple[float, float]] = {}
    for c in cols:
        n = counts[c]
        if n == 0:
            continue
        b = row[f"b_{c}"]
        for i, p in enumerate(probs):
            pos = p * (n - 1)
            for k in {math.floor(pos), math.ceil(pos)}:
                wanted[c].add(k)
                lo, hi = b[2 * i], b[2 * i + 1]
                if (c, k) in brackets:
                    lo, hi = min(lo, brackets[(c, k)][0]), max(hi, brackets[(c, k)][1])
                brackets[(c, k)] = (lo, hi)
    stats = order_statistics(df, wanted, counts, accuracy, brackets=brackets)
    out: dict[str, list[float | None]] = {"__counts__": counts}
    for c in cols:
        n = counts[c]
        vals: list[float | None] = []
        for p in probs:
            if n == 0:
                vals.append(None)
                continue
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = stats[(c, lo)], stats[(c, hi)]
            vals.append(a + (b - a) * (pos - lo) if hi != lo else a)
        out[c] = vals
    return out


def quantiles_and_counts(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                         exact: bool = True) -> tuple[dict[str, list], dict[str, int]]:
    """(quantiles per column, usable values per column), exact or from sketches."""
    qs = exact_quantiles(df, cols, probs) if exact else approx_quantiles(df, cols, probs)
    counts = qs.pop("__counts__")
    return qs, counts


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = DEFAULT_ACCURACY) -> dict[str, list[float | None]]:
    """Sketch quantiles: data values within a rank error of n/accuracy.  p = 0 and 1 are exact."""
    aggs = []
    for c in cols:
        x = F.when(_usable(c, _is_double(df, c)), F.col(c))
        aggs += [F.percentile_approx(x, list(probs), accuracy).alias(f"q_{c}"),
                 F.min(x).alias(f"mn_{c}"), F.max(x).alias(f"mx_{c}"), F.count(x).alias(f"n_{c}")]
    row = df.agg(*aggs).first()
    out: dict = {"__counts__": {c: int(row[f"n_{c}"]) for c in cols}}
    for c in cols:
        qs = row[f"q_{c}"]
        if qs is None:
            out[c] = [None for _ in probs]
            continue
        vals = []
        for p, q in zip(probs, qs):
            vals.append(float(row[f"mn_{c}"]) if p == 0 else
                        float(row[f"mx_{c}"]) if p == 1 else float(q))
        out[c] = vals
    return out
