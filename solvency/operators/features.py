"""Feature preparation: quantile bins, label codes, one-hot vectors, WoE and IV."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session

from . import quantiles, scan

# Consecutive candidate edges closer than this collapse into one.
EDGE_MERGE_TOLERANCE = 1e-8
# A value this close below an edge already counts as reaching it, so that
# mathematically equal ratios computed in different ways share a bin.
EDGE_TOLERANCE = 1e-9
# Most levels whose codes are shipped to executors as a literal map.
MAX_LITERAL_LEVELS = 10_000


# --- quantile bins ----------------------------------------------------------

def quantile_edges(df: DataFrame, cols: Sequence[str], n_bins: int = 5,
                   exact: bool = True) -> dict[str, list[float]]:
    """Kept bin edges per column: quantiles at 0, 1/n, ..., 1, near-duplicates dropped."""
    probs = [i / n_bins for i in range(n_bins + 1)]
    qs, _ = quantiles.quantiles_and_counts(df, cols, probs, exact)
    edges: dict[str, list[float]] = {}
    for c in cols:
        cand = qs[c]
        if cand[0] is None:
            edges[c] = []
            continue
        kept = [cand[0]]
        for prev, cur in zip(cand, cand[1:]):
            if cur - prev > EDGE_MERGE_TOLERANCE:
                kept.append(cur)
        edges[c] = kept
    return edges


def edges_frame(spark, edges: dict[str, list[float]], name: str = "ratio") -> DataFrame:
    rows = [(c, i, float(e)) for c, es in edges.items() for i, e in enumerate(es)]
    return session.rows_frame(spark, rows, f"{name} string, edge_index int, edge double")


def bin_code(col: str | Column, edges: Sequence[float]) -> Column:
    """Number of inner edges the value reaches; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    inner = list(edges[1:-1])
    expr: Column = F.lit(0)
    for e in inner:
        expr = expr + F.when(c >= F.lit(e - EDGE_TOLERANCE), 1).otherwise(0)
    return F.when(c.isNotNull(), expr.cast("int"))


# --- label codes ------------------------------------------------------------

def distinct_levels(df: DataFrame, cols: Sequence[str],
                    limit: int = MAX_LITERAL_LEVELS) -> dict[str, list[str]] | None:
    """Sorted distinct non-NULL texts per column, or None when any column has too many."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]) \
        .unpivot([], list(cols), "column_name", "level").where(F.col("level").isNotNull()) \
        .distinct()
    rows = long.limit(limit * len(cols) + 1).collect()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        out[r["column_name"]].append(r["level"])
    if len(rows) > limit * len(cols) or any(len(v) > limit for v in out.values()):
        return None
    return {c: sorted(v) for c, v in out.items()}


def code_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, level, code) for every level, numbered from 0 in code-point order.

    Levels are numbered over sorted ranges, so no task holds a whole column.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]) \
        .unpivot([], list(cols), "column_name", "level").where(F.col("level").isNotNull()) \
        .distinct()
    numbered = scan.global_positions(long, ["column_name", "level"], "position")
    first = numbered.groupBy("column_name").agg(F.min("position").alias("first"))
    return numbered.join(first, "column_name").select(
        "column_name", "level", (F.col("position") - F.col("first")).cast("int").alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Add ``c + suffix`` for each of ``cols`` from a ``code_table``; a text without a code gets null.

    At most MAX_LITERAL_LEVELS codes per column are applied as a literal map; more are joined.
    """
    most = MAX_LITERAL_LEVELS * len(cols)
    rows = codes.where(F.col("column_name").isin(list(cols))).limit(most + 1).collect()
    if len(rows) > most:
        return _join_codes(df, codes, cols, suffix)
    maps: dict[str, list[Column]] = {c: [] for c in cols}
    for r in rows:
        maps[r["column_name"]] += [F.lit(r["level"]), F.lit(r["code"])]
    return df.withColumns({f"{c}{suffix}": (F.element_at(F.create_map(*m), F.col(c).cast("string")) if m
                                            else F.lit(None)).cast("int") for c, m in maps.items()})


def _join_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str], suffix: str) -> DataFrame:
    out = df
    for c in cols:
        t = codes.where(F.col("column_name") == c).select(
            F.col("level").alias(f"_lvl_{c}"), F.col("code").alias(f"{c}{suffix}"))
        out = out.join(t, F.col(c).cast("string") == F.col(f"_lvl_{c}"), "left").drop(f"_lvl_{c}")
    return out


def label_codes(df: DataFrame, cols: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Add ``c + suffix``: the 0-based position of the text among the sorted levels of ``c``.

    Levels are collected (at most MAX_LITERAL_LEVELS per column) and applied as
    a literal map; columns with more levels are coded through a join instead.
    """
    levels = distinct_levels(df, cols)
    if levels is not None:
        exprs = {}
        for c in cols:
            m = F.create_map(*[x for i, lvl in enumerate(levels[c])
                               for x in (F.lit(lvl), F.lit(i))]) if levels[c] else None
            exprs[f"{c}{suffix}"] = (F.element_at(m, F.col(c).cast("string")).cast("int")
                                     if m is not None else F.lit(None).cast("int"))
        return df.withColumns(exprs)
    return _join_codes(df, code_table(df, cols), cols, suffix)


def one_hot(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out``: an int array with a 1 at the row's level among the sorted levels, else 0.

    A NULL gives all zeros; no level is dropped.
    """
    levels = distinct_levels(df, [col])
    if levels is not None:
        lv = levels[col]
        arr = F.array(*[F.coalesce((F.col(col) == F.lit(x)).cast("int"), F.lit(0)) for x in lv]) \
            if lv else F.array().cast(T.ArrayType(T.IntegerType()))
        return df.withColumn(out, arr)
    coded = label_codes(df, [col], suffix="_onehot_code")
    n = coded.agg(F.max(f"{col}_onehot_code")).first()[0]
    n = 0 if n is None else int(n) + 1
    vec = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                      lambda i: F.when(i == F.col(f"{col}_onehot_code"), 1).otherwise(0))
    return coded.withColumn(out, vec).drop(f"{col}_onehot_code")


# --- weight of evidence -----------------------------------------------------

# Bits of the filter of levels seen among events, for each feature (32 kB).
FILTER_BITS = 1 << 18


def _level_text(df: DataFrame, feature: str) -> Column:
    """A feature's value as the text of its level; -0.0 and 0.0 are one level."""
    value = F.col(feature)
    if isinstance(df.schema[feature].dataType, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)
    return value.cast("string")


def _level_rows(df: DataFrame, features: Sequence[str], target: str, null_is_level: dict[str, bool]) -> DataFrame:
    """(_t, position, feature, level) per row and feature, without nulls that are no level."""
    parts = []
    for f in features:
        parts.append(F.struct(F.lit(f).alias("feature"), _level_text(df, f).alias("level"),
                              F.lit(bool(null_is_level.get(f, False))).alias("null_level")))
    long = df.select(F.col(target).alias("_t"), F.posexplode(F.array(*parts)).alias("position", "r")) \
        .select("_t", "position", "r.*")
    return long.where(F.col("level").isNotNull() | F.col("null_level")).drop("null_level")


def _score_levels(long: DataFrame, E: int, N: int) -> DataFrame:
    """Counts, WoE and IV share of each level, given the numbers of events and non-events."""
    g = long.groupBy("feature", "level").agg(
        F.count_if(F.col("_t") == 1).alias("events"),
        F.count_if(F.col("_t") == 0).alias("non_events"))
    pe = F.col("events") / F.lit(float(E)) if E else F.lit(None).cast("double")
    pn = F.col("non_events") / F.lit(float(N)) if N else F.lit(None).cast("double")
    ok = (F.col("events") > 0) & (F.col("non_events") > 0)
    woe = F.when(ok, F.log(pe / pn))
    return g.withColumn("woe", woe).withColumn(
        "iv", F.when(ok, (pe - pn) * F.col("woe")).otherwise(F.lit(0.0)))


def woe_levels(df: DataFrame, features: Sequence[str], target: str,
               null_is_level: dict[str, bool]) -> DataFrame:
    """(feature, level, events, non_events, woe, iv) per level of each feature.

    A NULL is a level of its own where ``null_is_level`` says so (texts), and
    belongs to no level otherwise (numbers), its rows staying in the totals.
    Positive WoE means riskier; a level without events or non-events has
    ``woe = NULL`` and ``iv = 0``.
    """
    totals = df.agg(F.count_if(F.col(target) == 1).alias("E"),
                    F.count_if(F.col(target) == 0).alias("N")).first()
    return _score_levels(_level_rows(df, features, target, null_is_level), int(totals["E"]), int(totals["N"]))


def information_values(woe: DataFrame) -> DataFrame:
    """Sum of level IVs per feature, with the number of levels."""
    return woe.groupBy("feature").agg(F.count(F.lit(1)).alias("levels"),
                                      F.sum("iv").alias("iv"))


def with_woe(df: DataFrame, woe: DataFrame, features: Sequence[str], suffix: str = "_woe") -> DataFrame:
    """Add ``f + suffix`` for each feature: the weight of evidence of the row's level in ``woe_levels``.

    It is 0 where the level has none or is unknown to ``woe``.
    """
    out = df
    for f in features:
        of_level = woe.where(F.col("feature") == f).select(
            F.col("level").alias("_level"), F.coalesce("woe", F.lit(0.0)).alias("_woe"))
        out = out.join(of_level, _level_text(df, f).eqNullSafe(F.col("_level")), "left").withColumn(
            f"{f}{suffix}", F.coalesce("_woe", F.lit(0.0))).drop("_level", "_woe")
    return out


def ranking_values(df: DataFrame, features: Sequence[str], target: str,
                   null_is_level: dict[str, bool], filter_bits: int = FILTER_BITS) -> DataFrame:
    """(feature, iv) of every feature with a level: the sums of ``woe_levels``, without all its levels.

    A level without events adds nothing, so a filter of the levels seen among
    events drops most levels of keys and amounts before they are shuffled.  The
    filter has ``filter_bits`` bits (a multiple of 64) per feature at any size of the table; levels
    that share a bit with one of an event only cost their shuffle.
    """
    long = _level_rows(df, features, target, null_is_level)
    bit = F.col("position") * F.lit(filter_bits) + F.pmod(F.xxhash64("level"), F.lit(filter_bits))
    long = long.withColumns({"_word": F.shiftright(bit, 6).cast("int"), "_bit": bit.bitwiseAND(63).cast("int")})
    seen = long.where(F.col("_t") == 1).groupBy("_word").agg(
        F.expr("bit_or(shiftleft(1L, _bit))").alias("bits")).toPandas()
    words = np.zeros(-(-len(features) * filter_bits // 64), np.int64)
    words[seen["_word"]] = seen["bits"]
    membership = df.sparkSession.createDataFrame(pa.table({"words": pa.array([words])})).scalar()
    may_score = F.getbit(F.element_at(membership, F.col("_word") + 1), F.col("_bit")) == 1

    # A feature without a level among events may still have one elsewhere.
    found = {features[w * 64 // filter_bits] for w in seen["_word"]}
    unseen = [f for f in features if f not in found]
    totals = df.agg(F.count_if(F.col(target) == 1).alias("E"), F.count_if(F.col(target) == 0).alias("N"),
                    *[F.count("*" if null_is_level.get(f, False) else f).alias(f"_rows_{f}") for f in unseen]).first()
    named = [(f,) for f in features if f in found or totals[f"_rows_{f}"]]
    scored = _score_levels(long.where(may_score), int(totals["E"]), int(totals["N"])).groupBy("feature").agg(
        F.sum("iv").alias("iv"))
    return session.rows_frame(df.sparkSession, named, "feature string").join(scored, "feature", "left").select(
        "feature", F.coalesce("iv", F.lit(0.0)).alias("iv"))
