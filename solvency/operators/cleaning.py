"""Cleaning operators of the company-year panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import LABEL_FIXES, replace_exact
from ..functions.numeric import null_if_zero
from ..schema import IMPUTED_AMOUNTS
from .scan import carry_fill, key_shares

# Rows per fill chunk.  Row ids are unique, so a chunk keyed by
# (company, year, row_id div CHUNK_ROWS) never holds more rows than this,
# whatever the size of the company.
CHUNK_ROWS = 1 << 20


def canonicalize_labels(df: DataFrame, fixes: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Apply exact whole-value spelling fixes per column; other values pass unchanged."""
    fixes = LABEL_FIXES if fixes is None else fixes
    return df.withColumns({c: replace_exact(c, m) for c, m in fixes.items() if c in df.columns})


def zero_as_missing(df: DataFrame, cols: Sequence[str] = IMPUTED_AMOUNTS) -> DataFrame:
    """0, -0.0 and NaN in ``cols`` become NULL."""
    return df.withColumns({c: null_if_zero(c) for c in cols})


def fill_from_history(
    df: DataFrame,
    cols: Sequence[str] = IMPUTED_AMOUNTS,
    entity: str = "company_id",
    period: str = "fiscal_year",
    seq: str = "row_id",
    backward: bool = True,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Fill missing amounts from the same entity's earlier rows, optionally later ones.

    Zero, NaN and NULL count as missing.  Rows of an entity are ordered by
    ``period`` then ``seq``; a missing value takes the nearest earlier present
    value whatever the gap, else (with ``backward``) the nearest later one.
    Rows are shuffled once; the history of a very large entity is cut into runs
    that are scanned by many tasks (see ``scan.carry_fill``).
    """
    d = zero_as_missing(df, cols)
    return carry_fill(
        d, cols, [entity], [period, seq],
        chunk_by=[F.col(period), F.floor(F.col(seq) / F.lit(chunk_rows))],
        backward=backward)


def align_default_to_last_year(
    df: DataFrame,
    entity: str = "company_id",
    period: str = "fiscal_year",
    seq: str = "row_id",
    target: str = "is_default",
    out: str = "default_flag",
) -> DataFrame:
    """Put an entity's default on its last row: 1 there if any row defaulted, else 0.

    The last row is the greatest ``period``, ties to the highest ``seq``.  The
    per-entity summary is a partial aggregation and is joined back on the row
    key, which is unique, so a large entity does not skew the join.
    """
    last = (df.groupBy(entity)
            .agg(F.max_by(F.col(seq), F.struct(period, seq)).alias("_last_seq"),
                 F.max(F.col(target)).alias("_any"))
            .where(F.col("_any") == 1)
            .select(F.col("_last_seq").alias(seq), F.lit(1).alias("_flag")))
    return (df.join(last, seq, "left")
              .withColumn(out, F.coalesce(F.col("_flag"), F.lit(0)))
              .drop("_flag"))


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order``, all columns unchanged.

    A single aggregation with partial (map-side) reduction, so a hot key costs
    one row per map task in the shuffle.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    picked = df.groupBy(*keys).agg(F.max_by(row, F.struct(*order)).alias("_row"))
    return picked.select("_row.*").select(*cols)


def entities_where(df: DataFrame, cond: Column, entity: str = "company_id") -> DataFrame:
    """Every row of each entity that has at least one row matching ``cond``, once each."""
    hits = df.where(cond).select(entity).distinct()
    return df.join(hits, entity, "left_semi")


def flagged_history(df: DataFrame, cond: Column, flag_cols: dict[str, str],
                    history_cols: Sequence[str], entity: str = "company_id") -> DataFrame:
    """The entity's whole history once per flagged row.

    ``flag_cols`` maps output names to columns of the flagged row; the history
    rows keep ``history_cols``.  The history of a very large entity is dealt into
    parts and its flagged rows are copied to each, so that many tasks join it.
    Rows without an entity have no history.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = key_shares(df, entity, tasks)
    parts = F.lit(1)
    if shares:
        known = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        parts = F.coalesce(F.element_at(known, F.col(entity)), F.lit(1))
    flags = df.where(cond).select(
        F.col(entity).alias("_entity"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("_flag_part"),
        *[F.col(src).alias(dst) for dst, src in flag_cols.items()])
    hist = df.select(*history_cols, F.col(entity).alias("_owner"),
                     F.pmod(F.xxhash64(*history_cols), parts).cast("int").alias("_part"))
    return flags.join(hist, (F.col("_entity") == F.col("_owner")) & (F.col("_flag_part") == F.col("_part"))) \
        .select(*flag_cols.keys(), *history_cols)
