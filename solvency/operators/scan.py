"""Ordered scans (fills and running sums) that stay parallel under skew.

A window partitioned by an entity puts each entity in one task, so a single
entity holding a large share of the rows would serialise the job.  The scans
here cut long ordered sequences into bounded *chunks* -- contiguous runs in the
scan order -- scan each chunk in its own task, reduce each chunk to one summary
row, scan the (much smaller) chunk table, and join the carried value back to
the rows of each chunk.  Only the chunk table is ordered per entity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import session

_UNB = Window.unboundedPreceding


def _names(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def key_shares(df: DataFrame, key: str, tasks: int) -> dict:
    """How many tasks the rows of each key would fill, for keys that fill more than one of ``tasks``.

    Such keys are fewer than ``tasks``, whatever the size of the table.
    """
    keyed = df.select(key).where(F.col(key).isNotNull())
    total = keyed.count()
    hot = keyed.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") * tasks > total).collect()
    return {r[key]: math.ceil(r["_rows"] * tasks / total) for r in hot}


def carry_fill(
    df: DataFrame,
    cols: Sequence[str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    chunk_by: Sequence[Column],
    backward: bool = False,
) -> DataFrame:
    """Fill NULLs in ``cols`` from the nearest earlier non-NULL row of the same partition.

    ``order_by`` must be a total order within a partition.  With ``backward`` a
    value still missing is then taken from the nearest later row.  Present values
    never change; rows with NULL keys belong together.  Returns ``df``'s columns
    with ``cols`` filled.

    All rows are shuffled once, by ``partition_by``.  Only partitions too large for
    one task (by ``key_shares`` of the first key; without keys, the whole table)
    are cut into chunks, and what each chunk passes on comes from a table with one
    row per chunk.  ``chunk_by`` are expressions without NULLs whose lexicographic order
    agrees with ``order_by``.
    """
    original = df.columns
    is_large = F.lit(True)
    if partition_by:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        large = key_shares(df, partition_by[0], tasks)
        is_large = F.col(partition_by[0]).isin(list(large)) if large else None
    ck = [f"_chunk{i}" for i in range(len(chunk_by))] if is_large is not None else []
    part = [*partition_by, *ck]
    d = df.withColumns({c: F.when(is_large, e) for c, e in zip(ck, chunk_by)})
    w = Window.partitionBy(*part).rowsBetween(_UNB, 0)
    # Later rows are read in descending order: a frame up to the last row takes quadratic time.
    forth, back = w.orderBy(*order_by), w.orderBy(*[F.desc(o) for o in order_by])
    filled = {c: [F.last(c, True).over(forth)] for c in cols}
    later = {c: [F.last(c, True).over(back)] for c in cols} if backward else {}
    if is_large is None:
        return d.withColumns({c: F.coalesce(*filled[c], *later.get(c, [])) for c in cols}).select(*original)

    key = F.struct(*order_by)
    ends = {f"_last_{c}": F.max_by(c, F.when(F.col(c).isNotNull(), key)) for c in cols}
    if backward:
        ends |= {f"_first_{c}": F.min_by(c, F.when(F.col(c).isNotNull(), key)) for c in cols}
    wc = Window.partitionBy(*partition_by).rowsBetween(_UNB, -1)
    passed = {f"_before_{c}": F.last(f"_last_{c}", True).over(wc.orderBy(*ck)) for c in cols}
    if backward:
        passed |= {f"_after_{c}": F.last(f"_first_{c}", True).over(wc.orderBy(*[F.desc(k) for k in ck]))
                   for c in cols}
    chunks = d.where(is_large).groupBy(*part).agg(
        *[e.alias(n) for n, e in ends.items()]).select(*part, *[e.alias(n) for n, e in passed.items()])

    local = {f"_fwd_{c}": filled[c][0] for c in cols} | {f"_bwd_{c}": e[0] for c, e in later.items()}
    joined = d.withColumns(local).join(chunks, part, "left")
    steps = ["_fwd_", "_before_"] + (["_bwd_", "_after_"] if backward else [])
    return joined.withColumns({c: F.coalesce(*[F.col(s + c) for s in steps]) for c in cols}).select(*original)


def block_boundaries(df: DataFrame, col: str, n_blocks: int | None = None,
                     rel_error: float = 1e-3) -> list[float]:
    """Up to ``n_blocks - 1`` increasing cut points splitting ``col`` into similar-sized blocks.

    Without ``n_blocks`` there is one block per shuffle partition.  Only the cut
    points (a bounded list) reach the driver.
    """
    if n_blocks is None:
        n_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n_blocks <= 1:
        return []
    probs = [i / n_blocks for i in range(1, n_blocks)]
    qs = df.where(F.col(col).isNotNull()).approxQuantile(col, probs, rel_error)
    out: list[float] = []
    for q in qs:
        if q is not None and (not out or q > out[-1]):
            out.append(float(q))
    return out


def block_of(col: str | Column, boundaries: Sequence[float]) -> Column:
    """Block number of a value: how many cut points are at or below it."""
    c = F.col(col) if isinstance(col, str) else col
    if not boundaries:
        return F.lit(0)
    if len(boundaries) <= 16:  # plain comparisons stay in generated code
        return sum((F.when(c >= float(b), 1).otherwise(0) for b in boundaries), F.lit(0))
    # Two short searches, first among every ``step``-th cut point and then among those after it.
    step = math.isqrt(len(boundaries))

    def reached(cuts: Column) -> Column:
        return F.size(F.filter(cuts, lambda b: b <= c))

    before = reached(_doubles(boundaries[step - 1::step])) * step
    return before + reached(F.slice(_doubles(boundaries), before + 1, F.lit(step)))


def _doubles(values: Sequence[float]) -> Column:
    return F.expr("array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")")


def running_sums(
    df: DataFrame,
    cols: Sequence[str],
    order_col: str,
    boundaries: Sequence[float],
    descending: bool = False,
    partition_by: Sequence[str] = (),
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``prefix + c``: the sum of ``c`` over rows at or before each row in scan order.

    The scan order is ``order_col`` ascending (or descending), within
    ``partition_by``.  Values of ``order_col`` must be unique within a
    partition (aggregate first).  Rows are cut into blocks at ``boundaries``;
    each block is summed in its own task and block offsets come from a table
    with one row per block.
    """
    d = df.withColumn("_blk", block_of(order_col, boundaries))
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy(*partition_by, "_blk").orderBy(order).rowsBetween(_UNB, 0)
    d = d.withColumns({f"_run_{c}": F.sum(c).over(w) for c in cols})
    totals = d.groupBy(*partition_by, "_blk").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    border = F.col("_blk").desc() if descending else F.col("_blk").asc()
    wb = Window.partitionBy(*partition_by).orderBy(border).rowsBetween(_UNB, -1)
    offsets = totals.select(
        *partition_by, "_blk",
        *[F.coalesce(F.sum(f"_tot_{c}").over(wb), F.lit(0)).alias(f"_off_{c}") for c in cols])
    out = d.join(offsets, [*partition_by, "_blk"], "left")
    return out.withColumns(
        {f"{prefix}{c}": F.col(f"_run_{c}") + F.col(f"_off_{c}") for c in cols}
    ).drop("_blk", *[f"_run_{c}" for c in cols], *[f"_off_{c}" for c in cols])


def chunked_row_number(df: DataFrame, partition_by: Sequence[str], order_col: str,
                       chunk_rows: int = 1 << 20, out: str = "row_number") -> DataFrame:
    """1-based position of each row within its partition, ordered by a unique long ``order_col``.

    Rows are numbered inside chunks of ``order_col`` ranges (at most
    ``chunk_rows`` rows each); chunk offsets come from running counts over the
    chunk table, so one very large partition is numbered by many tasks.
    """
    original = df.columns
    d = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk_rows)))
    w = Window.partitionBy(*partition_by, "_chunk").orderBy(order_col)
    d = d.withColumn("_local", F.row_number().over(w))
    chunks = d.groupBy(*partition_by, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy(*partition_by).orderBy("_chunk").rowsBetween(_UNB, -1)
    chunks = chunks.select(*partition_by, "_chunk",
                           F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_before"))
    return d.join(chunks, [*partition_by, "_chunk"], "left").withColumn(
        out, (F.col("_before") + F.col("_local")).cast("long")).select(*original, out)


def global_positions(df: DataFrame, order_by: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the position, from 0, of each row in the order of ``order_by`` over the whole table.

    Rows are dealt into sorted ranges, one per task, and the number of rows in
    the ranges before is added.  Rows that are equal in ``order_by`` stand next to
    each other in any order.
    """
    ranges = session.materialize(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id()), "sorted_ranges")
    ranges = ranges.withColumns({"_range": F.shiftright("_place", 33),
                                 "_place": F.col("_place").bitwiseAND((1 << 33) - 1)})
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(_UNB, -1))  # one row per range
    offsets = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(before, F.lit(0)).alias("_before"))
    return ranges.join(offsets, "_range").select(*df.columns, (F.col("_before") + F.col("_place")).alias(out))
