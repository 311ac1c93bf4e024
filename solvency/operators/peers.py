"""Position of each row's values among those of its peers, in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from ..functions.labels import match_key
from ..functions.numeric import zero_normalized
from . import scan


def with_shared_text(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: one text for all spellings of ``col`` that differ in case, accents or outer white space.

    Only the distinct texts are compared; the least of them stands for its group.
    """
    texts = df.select(col).where(F.col(col).isNotNull()).distinct()
    shared = (texts.groupBy(match_key(col).alias("_key"))
              .agg(F.min(col).alias(out), F.collect_set(col).alias("_texts"))
              .select(out, F.explode("_texts").alias(col)))
    return df.join(shared, col, "left").select(*df.columns, out)


def peer_positions(df: DataFrame, by: Sequence[str], cols: Sequence[str], row_id: str = "row_id",
                   name: str = "ratio") -> DataFrame:
    """Place each value of ``cols`` among those of the rows that are equal in ``by``.

    Returns ``row_id``, ``name`` (the column), ``<name>_value``, ``peers`` (rows with a
    value, the row itself included), ``peer_median`` and ``percentile``: the share of
    the other peers below it, those with an equal value counted half; null without
    other peers.  Rows with a null in ``by`` have no peers and are left out, as are
    null values.

    Values are counted once per group, column and value, and ranked in blocks of
    neighbouring values, so neither a dominant group nor a very common value lands
    in one task.
    """
    value = f"{name}_value"
    keys = [*by, name]
    long = df.dropna(subset=list(by)).select(row_id, *by, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), zero_normalized(c).alias(value)) for c in cols]))).where(
        F.col(value).isNotNull())
    counts = session.materialize(long.groupBy(*keys, value).agg(F.count("*").alias("n")), "peer_values")
    ranked = session.materialize(
        scan.running_sums(counts, ["n"], value, scan.block_boundaries(counts, value), partition_by=keys)
        .withColumn("below", F.col("cum_n") - F.col("n")), "ranked_peer_values")
    groups = ranked.groupBy(*keys).agg(F.sum("n").alias("peers"))
    last = F.col("peers") - 1
    # The middle value, or the two middle ones, counted from 0.
    middle = ((F.col("below") <= F.floor(F.col("peers") / 2)) & (F.col("cum_n") > F.floor(last / 2)))
    medians = session.materialize(
        ranked.join(groups, keys).where(middle).groupBy(*keys, "peers")
        .agg(((F.min(value) + F.max(value)) / 2).alias("peer_median")), "peer_medians")
    percentile = F.when(last > 0, (F.col("below") + (F.col("n") - 1) / 2) / last)
    placed = ranked.join(medians, keys).select(*keys, value, "peers", "peer_median",
                                               percentile.alias("percentile"))
    return long.join(placed, [*keys, value]).select(
        row_id, name, value, "peers", "peer_median", "percentile")
