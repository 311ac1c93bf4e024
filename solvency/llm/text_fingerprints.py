"""SimHash fingerprints of texts, and the search for near ones.

Each pair of neighbouring words hashes to 64 bits and votes, with the weight of
its length, for the bits it has set; a fingerprint has the bits that won more than half
of the weight.  Similar texts differ in few bits.  All of it runs as built-in
DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvency import session

_HALVES = (1 << 32) | 1
MOST_WEIGHT = 32


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the 64-bit ``fingerprint`` of the column ``text``; equal keys must have equal texts.

    Words are separated by white space and lower-cased.  A text of one word votes
    with that word; null and empty texts share the fingerprint of the empty word.
    """
    words = F.split(F.lower(F.trim(F.coalesce("text", F.lit("")))), r"\s+")
    terms = (texts.select(*keys, words.alias("first"))
             .select(*keys, F.inline(F.arrays_zip(
                 "first", F.expr("slice(first, 2, size(first))").alias("second"))))
             .toDF(*keys, "first", "second")
             # The last word of a longer text has no neighbour; its vote counts alone.
             .select(*keys, F.xxhash64("first", "second").alias("h"),
                     F.least(F.length("first") + F.coalesce(F.length("second"), F.lit(0)) + 1,
                             F.lit(MOST_WEIGHT)).cast("long").alias("w")))
    # Bits i and i + 32 are counted in the two halves of one number.
    votes = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_HALVES)) * F.col("w")).alias(f"v{i}")
             for i in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("w").alias("all"), *votes)

    def bit(i: int) -> Column:
        low = F.col(f"v{i}").bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("all")
        high = F.shiftrightunsigned(f"v{i}", 32) * 2 > F.col("all")
        return F.shiftleft(low.cast("long"), i).bitwiseOR(F.shiftleft(high.cast("long"), i + 32))

    total = bit(0)
    for i in range(1, 32):
        total = total.bitwiseOR(bit(i))
    return counted.select(*keys, total.alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / 64


def within_distance(queries: DataFrame, everything: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both tables have one column, ``fingerprint``, of distinct values.  The 64
    bits are cut into ``radius + 3`` blocks.  Near fingerprints agree in three
    blocks at least, so each choice of three blocks is the key of one table.
    Returns ``fingerprint``, ``near`` and ``distance``.
    """
    n = radius + 3
    edges = [64 * i // n for i in range(n + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
             for chosen in combinations(range(n), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def entries(t: DataFrame, name: str) -> DataFrame:
        tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m))
                                    .alias("key")) for i, m in enumerate(signed)])
        return t.select(F.col("fingerprint").alias(name), F.inline(tables))

    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    return (entries(queries, "fingerprint").join(entries(everything, "near"), ["table", "key"])
            .select("fingerprint", "near", distance.alias("distance"))
            .where(F.col("distance") <= radius).distinct())


def with_next(docs: DataFrame) -> DataFrame:
    """Each document with ``next_id`` and ``next_text`` of the next one, in descending doc_id.

    After the last comes the first.  Documents are dealt into ranges of ids; each
    range also gets the first document of the range below, so no task sees all.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile(
        "id", [i / parts for i in range(1, parts)], 0.2 / parts)
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    ranged = (Bucketizer(splits=splits, inputCol="id", outputCol="range")
              .transform(docs.withColumn("id", F.col("doc_id").cast("double"))).drop("id"))
    # One row per range.
    tops = sorted(ranged.groupBy("range").agg(F.max("doc_id").alias("top")).collect())
    guests = [F.when(F.col("doc_id") == tops[i - 1].top, F.lit(r.range)) for i, r in enumerate(tops)]
    places = F.array(F.struct(F.lit(False).alias("guest"), F.col("range").alias("at")),
                     *[F.struct(F.lit(True).alias("guest"), g.alias("at")) for g in guests])
    order = Window.partitionBy("at").orderBy("guest", F.desc("doc_id"))
    return (ranged.select("doc_id", "text", F.explode(F.filter(places, lambda p: p["at"].isNotNull()))
                          .alias("place"))
            .select("doc_id", "text", "place.*")
            .withColumns({"next_id": F.lead("doc_id").over(order),
                          "next_text": F.lead("text").over(order)})
            .where("not guest").drop("guest", "at"))


def edited_fingerprints(docs: DataFrame, searched: Column, radius: int = 3) -> DataFrame:
    """Compare the fingerprint of each text with that of a half-replaced copy and of the next text.

    The copy has its last half (``n_chars // 2`` code points) replaced by the
    first as many of the next document in descending doc_id.  ``docs`` needs
    ``doc_id`` and ``text``.  Returns per document: ``n_chars``,
    ``edited_sha256``, both fingerprints as 16 hexadecimal digits, and
    ``near_edited`` and ``near_next``, the share of equal bits.  ``n_near`` counts
    the other documents whose fingerprint differs in at most ``radius`` bits, for
    documents that meet the condition ``searched``; else it is null.  Null texts are
    empty; rows without doc_id are left out, and rows that repeat one give one row.
    """
    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Only texts whose id repeats are shuffled to drop repeats.
    shared = session.materialize(rows.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared_ids")
    texts = rows.join(shared, "doc_id", "left_anti").unionByName(
        rows.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    both = with_next(texts).select("doc_id", "next_id", n.alias("n_chars"), "text", edited.alias("edited"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "is_edited"]
    variants = both.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        *keys[:-1], F.inline(F.array(F.struct(F.lit(False).alias("is_edited"), "text"),
                                     F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))))
    one = session.materialize(
        fingerprints(variants, keys).groupBy(*keys[:-1])
        .agg(F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("own"),
             F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited")), "fingerprints")
    following = one.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    prints = one.groupBy(F.col("own").alias("near")).agg(F.count("*").alias("copies"))
    queries = one.where(searched).select(F.col("own").alias("fingerprint")).distinct()
    near = (within_distance(queries, prints.select(F.col("near").alias("fingerprint")), radius)
            .join(prints, "near").groupBy(F.col("fingerprint").alias("own"))
            .agg((F.sum("copies") - 1).alias("n_near")))
    found = one.where(searched).join(near, "own").select("doc_id", "n_near")

    def digits(c: str) -> Column:
        return F.lower(F.lpad(F.hex(c), 16, "0"))

    return one.join(following, "next_id").join(found, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", digits("own").alias("fingerprint"),
        digits("edited").alias("edited_fingerprint"), likeness("own", "edited").alias("near_edited"),
        likeness("own", "next").alias("near_next"), "n_near")
