"""Profiling operators: counts, levels, distribution summaries and histograms.

Each returns a small long-format DataFrame (one row per column, level or bin);
the panel itself is scanned by a few aggregations and never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session

from . import quantiles

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, _NUMERIC)


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _long_format(row_df: DataFrame, cols: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """One aggregated row with columns ``{stat}__{col}`` -> one row per column."""
    parts = [F.struct(F.lit(c).alias("column_name"),
                      *[F.col(f"{s}__{c}").alias(s) for s in stats]) for c in cols]
    return row_df.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def zero_counts(df: DataFrame) -> DataFrame:
    """Zeros per column; -0.0 counts, NaN and NULL never, non-numeric columns give 0."""
    aggs = []
    for c in df.columns:
        e = F.count_if(F.col(c) == 0) if _is_numeric(df, c) else F.lit(0).cast("long")
        aggs.append(e.cast("long").alias(f"zero_count__{c}"))
    return _long_format(df.agg(*aggs), df.columns, ["zero_count"])


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with ``distinct_values__<col>``: distinct non-NULL values of each column.

    Values are unpivoted into narrow (column, value as text) pairs, de-duplicated
    with a partial aggregation, and counted per column.  -0.0 and 0.0 are one
    value, and so are all NaNs.
    """
    parts = []
    for i, c in enumerate(cols):
        v = F.col(c) + F.lit(0.0) if _is_double(df, c) else F.col(c)
        parts.append(F.struct(F.lit(i).alias("i"), v.cast("string").alias("v")))
    pairs = df.select(F.explode(F.array(*parts)).alias("p")).select("p.i", "p.v") \
        .where(F.col("v").isNotNull()).distinct()
    per = pairs.groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(*[F.coalesce(F.max(F.when(F.col("i") == i, F.col("n"))), F.lit(0)).cast("long")
                     .alias(f"distinct_values__{c}") for i, c in enumerate(cols)])


def quality_report(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NaNs, zeros and distinct non-NULL values."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in df.columns:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"null_count__{c}"))
        aggs.append((F.count_if(F.isnan(col)) if _is_double(df, c) else F.lit(0).cast("long"))
                    .alias(f"nan_count__{c}"))
        aggs.append((F.count_if(col == 0) if _is_numeric(df, c) else F.lit(0).cast("long"))
                    .alias(f"zero_count__{c}"))
    distinct = distinct_counts(df, df.columns).first()  # one row of per-column counts
    row = df.agg(*aggs).withColumns(
        {f"distinct_values__{c}": F.lit(int(distinct[f"distinct_values__{c}"])).cast("long")
         for c in df.columns})
    stats = ["null_count", "nan_count", "zero_count", "distinct_values"]
    out = _long_format(row.withColumns({f"row_count__{c}": F.col("rows") for c in df.columns}),
                       df.columns, ["row_count", *stats])
    return out.select("column_name", *[F.col(s).cast("long").alias(s)
                                       for s in ["row_count", *stats]])


def level_counts(df: DataFrame, cols: Sequence[str], keep_null: bool = True,
                 target: str | None = None) -> DataFrame:
    """Rows per distinct value of each column (values as text).

    With ``target`` the counts are also split into target 0 and 1.
    """
    ids = [target] if target else []
    long = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids, list(cols), "column_name", "level")
    if not keep_null:
        long = long.where(F.col("level").isNotNull())
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if target:
        aggs += [F.count_if(F.col(target) == 0).alias("non_defaults"),
                 F.count_if(F.col(target) == 1).alias("defaults")]
    return long.groupBy("column_name", "level").agg(*aggs)


def box_stats(df: DataFrame, cols: Sequence[str], whis: float = 1.5,
              exact: bool = True) -> DataFrame:
    """Quartiles, whiskers and outlier counts per column over non-NULL, non-NaN values.

    Quartiles are exact (interpolated) or sketch values; whiskers and outliers
    are then exact with respect to the reported quartiles.
    """
    spark = df.sparkSession
    qs, counts = quantiles.quantiles_and_counts(df, cols, [0.25, 0.5, 0.75], exact)
    aggs = []
    live = [c for c in cols if counts[c] > 0]
    for c in live:
        q1, _, q3 = qs[c]
        iqr = q3 - q1
        lo_f, hi_f = q1 - whis * iqr, q3 + whis * iqr
        x = F.when(~F.isnan(F.col(c)), F.col(c)) if _is_double(df, c) else F.col(c)
        aggs += [F.min(F.when(x >= lo_f, x)).alias(f"lw_{c}"),
                 F.max(F.when(x <= hi_f, x)).alias(f"uw_{c}"),
                 F.count_if((x < lo_f) | (x > hi_f)).alias(f"out_{c}")]
    row = df.agg(*aggs).first() if aggs else None
    rows = []
    for c in cols:
        if counts[c] == 0:
            rows.append((c, 0, None, None, None, None, None, 0))
            continue
        q1, med, q3 = qs[c]
        rows.append((c, counts[c], float(q1), float(med), float(q3),
                     float(row[f"lw_{c}"]), float(row[f"uw_{c}"]), int(row[f"out_{c}"])))
    return session.rows_frame(spark, rows, "column_name string, value_count long, q1 double, "
                                       "median double, q3 double, lower_whisker double, "
                                       "upper_whisker double, outliers long")


def describe(df: DataFrame, cols: Sequence[str], name: str = "ratio") -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column."""
    spark = df.sparkSession
    qs, counts = quantiles.quantiles_and_counts(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for c in cols:
        x = F.when(~F.isnan(F.col(c)), F.col(c)) if _is_double(df, c) else F.col(c)
        aggs += [F.avg(x).alias(f"mean_{c}"), F.stddev_samp(x).alias(f"std_{c}"),
                 F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    rows = []
    for c in cols:
        n = counts[c]
        std = row[f"std_{c}"] if n >= 2 else None
        p25, p50, p75 = qs[c]
        rows.append((c, n, row[f"mean_{c}"], None if std is None else float(std),
                     row[f"min_{c}"], p25, p50, p75, row[f"max_{c}"]))
    schema = (f"{name} string, value_count long, mean double, std double, min_value double, "
              "p25 double, p50 double, p75 double, max_value double")
    return session.rows_frame(spark, 
        [tuple(None if v is None else (float(v) if i > 1 else v) for i, v in enumerate(r))
         for r in rows], schema)


def equal_width_histograms(df: DataFrame, cols: Sequence[str], bins: int,
                           name: str = "feature") -> DataFrame:
    """Equal-width bin counts per column over its non-NULL values, empty bins included.

    The range is the column's min to max (widened by 0.5 each way when they
    are equal); the last bin is closed.
    """
    spark = df.sparkSession
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols],
                 *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    ranges = {}
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        if lo is None:
            continue
        lo, hi = float(lo), float(hi)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[c] = (lo, hi, (hi - lo) / bins)
    if not ranges:
        return session.rows_frame(
            spark, [], f"{name} string, bin int, lower double, upper double, row_count long")
    parts = []
    for c, (lo, hi, w) in ranges.items():
        b = F.least(F.lit(bins - 1), F.floor((F.col(c) - F.lit(lo)) / F.lit(w)).cast("int"))
        parts.append(F.struct(F.lit(c).alias(name), F.when(F.col(c).isNotNull(), b).alias("bin")))
    counted = (df.select(F.explode(F.array(*parts)).alias("r")).select("r.*")
               .where(F.col("bin").isNotNull())
               .groupBy(name, "bin").agg(F.count(F.lit(1)).alias("row_count")))
    grid = session.rows_frame(spark, 
        [(c, i, lo + i * w, lo + (i + 1) * w) for c, (lo, hi, w) in ranges.items()
         for i in range(bins)],
        f"{name} string, bin int, lower double, upper double")
    return (grid.join(counted, [name, "bin"], "left")
            .select(name, "bin", "lower", "upper",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")))


def columns_of_type(df: DataFrame, types: Sequence[type]) -> list[str]:
    """Names of the columns whose Spark type is one of ``types`` (e.g. T.StringType)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, tuple(types))]


def shape(df: DataFrame) -> tuple[int, int]:
    """(rows, columns) of a DataFrame; counting rows is one aggregation job."""
    return df.count(), len(df.columns)


def threshold_counts(df: DataFrame, conditions: dict[str, object], target: str) -> DataFrame:
    """Rows per target value, and rows meeting each named condition (NULL never counts)."""
    return df.groupBy(target).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
          for name, cond in conditions.items()])


def group_means(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Rows and the mean of each column (over its non-NULL values) per value of ``by``."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("row_count"),
                              *[F.avg(c).alias(c) for c in cols])
