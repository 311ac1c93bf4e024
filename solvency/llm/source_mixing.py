"""Mixes sources to target weights, in whole blocks of words.

Each source gets a target number of words from its weight, but no more than a few
times what it has.  The target total is cut into equal blocks, which go to the
sources by the highest quotients target / (2 k + 1) for k blocks won so far
(Sainte-Laguë), and those of a source to its shards in the same way.  A shard
holds its documents in a seeded order; from a seeded start, blocks are taken
around it until its quota is met, so that few documents are cut.  All of it runs
as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvency import session

BLOCK_WORDS = 16
SHARD_WORDS = 1 << 18
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """``source_size`` and ``target`` of each ``source``, from a table of ``source`` and ``size``.

    Sources in code-point order (null last) take the ``weights`` in turn.  Together
    they get ``share`` of all words.  A target stops at ``most_copies`` times the
    source's size, and the others share the excess by weight.  The windows here see
    one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1)
    cap = F.col("source_size") * float(most_copies)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    # Sources by rising cap per weight: one is capped if the level that those before it leave reaches its cap.
    left = F.col("all") - F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap")
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    found = (totals.withColumns({"weight": weight, "cap": cap, "all": F.sum("source_size").over(everything) * share})
             .withColumn("capped", F.col("cap") <= level * F.col("weight")))
    rest = F.col("all") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    free = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.try_divide(rest * F.col("weight"), free))
    return found.select("source", "source_size", "documents", target.alias("target"))


def apportion(claims: DataFrame, claim: str, seats: Column, within: list[str]) -> DataFrame:
    """Add ``quota``: how many of ``seats`` each row wins by the highest quotients.

    Rows compete with those that are equal in ``within``, and must differ in some
    column.  The divisor that deals out all seats lies within half a seat per row
    of the plain share; a row is sure of the seats that it wins at one end, and
    only those up to the other end, about three a row, are compared.
    """
    group = Window.partitionBy(*within)
    part = F.try_divide(F.col(claim), F.sum(claim).over(group))
    half = F.count("*").over(group) / 2
    bounds = claims.withColumns({
        "_seats": seats, "_sure": F.greatest(F.floor(part * (seats - half) - 0.5), F.lit(0)),
        "_most": F.ceil(part * (seats + half) + 0.5)})
    quotient = F.col(claim) / (2 * F.col("_seat") - 1)
    names = claims.columns
    contested = (bounds.withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
                 .withColumn("_seat", F.explode(F.sequence(
                     F.coalesce("_sure", F.lit(0)) + 1, F.coalesce("_most", F.lit(1)))))
                 .withColumn("_place", F.row_number().over(
                     group.orderBy(quotient.desc(), *[F.asc_nulls_last(c) for c in names]))))
    won = (F.col("_place") <= F.col("_open")) & (F.col(claim) > 0)
    return contested.groupBy(*names, "_sure").agg(F.count_if(won).alias("_won")).select(
        *names, (F.coalesce("_sure", F.lit(0)) + F.col("_won")).alias("quota"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0,
                most_copies: int = 3, seed: int = 1) -> DataFrame:
    """Which words of each document a mix of the sources takes, and how often.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns per row its source,
    ``size`` (number of words), ``source_size`` and ``target`` of the source,
    ``copies`` (how often the whole document is taken) and ``spans`` (word ranges
    from ``first`` to before ``last`` that are taken once more).  Null and empty
    texts have size 0 and are never taken; rows without source form a source of
    their own.  Rows that repeat a doc_id are mixed each on its own.
    """
    sizes = session.materialize(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")), "document_sizes")
    targets = source_targets(sizes, weights, share, most_copies)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    sources = session.materialize(apportion(targets, "target", blocks, []).withColumn(
        "shards", F.ceil((F.col("source_size") + F.col("documents")) / SHARD_WORDS)), "source_quotas")
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    own = sources.withColumnRenamed("source", "_source")
    dealt = (sizes.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumns({"order": order, "shard": F.pmod(F.xxhash64(order), "shards")}))
    shards = (dealt.groupBy("source", "shard", "quota").agg(F.sum("size").alias("shard_size"))
              .withColumnRenamed("quota", "source_quota"))
    quotas = apportion(shards, "shard_size", F.col("source_quota"), ["source"])
    words = F.least(F.col("quota") * BLOCK_WORDS, F.col("shard_size") * most_copies)
    plan = session.materialize(quotas.where("shard_size > 0").select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size",
        F.floor(words / F.col("shard_size")).alias("copies"), (words % F.col("shard_size")).alias("more"),
        F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), "shard_size").alias("from")), "shard_quotas")
    place = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size")
    start = F.sum("size").over(place.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = dealt.withColumn("start", start).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")), "left")

    def overlap(at: Column) -> Column:
        """The part of the document inside the taken stretch that starts at ``at``."""
        return F.struct(F.greatest(at - F.col("start"), F.lit(0)).alias("first"),
                        F.least(at + F.col("more") - F.col("start"), F.col("size")).alias("last"))

    # The stretch may run past the end of the shard and go on at its beginning.
    spans = F.filter(F.array(overlap(F.col("from") - F.col("shard_size")), overlap(F.col("from"))),
                     lambda s: s["first"] < s["last"])
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
                         F.coalesce(spans, F.array().cast(SPANS)).alias("spans"))


SPANS = "array<struct<first:bigint,last:bigint>>"


def taken_words() -> Column:
    """Words that the mix takes of a document, repeats counted."""
    return F.col("copies") * F.col("size") + F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
