"""Near-duplicate documents by SuperMinHash banding, exact verification and grouping.

Documents with equal shingle sets collapse into one class first, so a text that
a third of the corpus repeats costs no more than one text.  Classes that share a
band of their signatures are candidates.  Each bucket is first compared with its
least member only; most links show there.  Members of a bucket that are still in
different groups are then compared with each other, by signature in blocks of
bounded size and, if that looks similar enough, on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency import session
from solvency.llm import superminhash
from solvency.llm.components import connected_components
from solvency.llm.shingles import WIDTH, shingle_sets
from solvency.llm.text_blocks import mix64

BLOCK_ROWS = 512
#: A pair whose signature falls this many standard errors short of the threshold is not compared.
MARGIN = 5
#: Signatures by which members of a bucket are compared before their full sets are.
SKETCHES = 4


def _signatures(percent: int, width: int):
    rows = superminhash.rows_per_band(percent / 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, offsets in shingle_sets(batch["text"], width):
                n = np.diff(offsets)
                table = superminhash.signatures(hashes, offsets)
                keys = superminhash.band_keys(table, rows).view(np.int64)
                sums = np.concatenate([[0], np.cumsum(hashes, dtype=np.uint64)]).astype(np.uint64)
                mixed = np.concatenate([[0], np.cumsum(mix64(hashes + np.uint64(1)), dtype=np.uint64)]
                                       ).astype(np.uint64)
                bands = keys.shape[1]
                yield pa.record_batch({
                    "id": batch["id"][row:row + len(n)],
                    "n_shingles": pa.array(n),
                    "set_a": pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)),
                    "set_b": pa.array((mixed[offsets[1:]] - mixed[offsets[:-1]]).view(np.int64)),
                    "keys": pa.ListArray.from_arrays(
                        pa.array(np.arange(len(n) + 1) * bands, pa.int32()), pa.array(keys.ravel()))})

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, offsets in shingle_sets(batch["text"], width):
                sketch = np.concatenate([
                    mix64(superminhash.signatures(mix64(hashes + np.uint64(k)), offsets)).astype(np.uint16)
                    for k in range(SKETCHES)], axis=1)
                yield pa.record_batch({
                    "id": batch["id"][row:row + len(offsets) - 1],
                    "sketch": pa.array([s.tobytes() for s in sketch], pa.binary()),
                    "hashes": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                       pa.array(hashes.view(np.int64)))})

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal keys are never apart."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        same = np.ones(len(table), bool)
        for k in keys:
            column = table[k].to_numpy()
            same &= column == column[-1]
        cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _similar_pairs(percent: int):
    """Pairs of a block whose signatures look similar and that are in different groups so far."""
    share = percent / 100
    least = share - MARGIN * math.sqrt(share * (1 - share) / (SKETCHES * superminhash.SLOTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, ["key", "low", "high"]):
            key, low, high, block, ids, component, n = (
                table[c].to_numpy() for c in ("key", "low", "high", "block", "id", "component",
                                              "n_shingles"))
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16
                                   ).reshape(len(table), -1)
            bands = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            for step in range(1, len(table)):
                same = (key[step:] == key[:-step]) & (low[step:] == low[:-step]) \
                    & (high[step:] == high[:-step])
                if not same.any():
                    break
                a = np.flatnonzero(
                    same & (component[step:] != component[:-step])
                    & ((low[step:] == high[step:]) | (block[step:] != block[:-step]))
                    & (100 * np.minimum(n[step:], n[:-step])
                       >= percent * np.maximum(n[step:], n[:-step])))
                # A pair is looked at in the first bucket that it shares only.
                shared = bands[a] == bands[a + step]
                a = a[bands[a, shared.argmax(axis=1)] == key[a]] if len(a) else a
                a = a[(sketch[a] == sketch[a + step]).mean(axis=1) >= least] if len(a) else a
                if len(a):
                    x, y = ids[a], ids[a + step]
                    yield pa.record_batch({"a": np.minimum(x, y), "b": np.maximum(x, y)})

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("hashes").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("hashes").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common")))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = WIDTH) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest doc_id reachable over links, itself included) and
    ``kept`` (the document is the one of its group that stays).  Null, empty and
    blank texts have no shingles and link with nothing.  Rows that repeat a
    doc_id count as one document.  A row without doc_id links with nothing, has
    no component and is kept.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text"))
    signed = session.materialize(texts.mapInArrow(
        _signatures(percent, width), "id long, n_shingles long, set_a long, set_b long, "
        "keys array<long>"), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = session.materialize(
        signed.where("n_shingles > 0 and id is not null").groupBy(same_set)
        .agg(F.min("id").alias("first_id")), "text_classes")
    firsts = signed.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")

    entries = firsts.select("id", F.explode("keys").alias("key"))
    shared = (entries.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n"))
              .where("n > 1"))
    members = session.materialize(entries.join(shared, "key"), "bucket_members")
    sets = session.materialize(
        texts.join(members.select("id").distinct().hint("shuffle_hash"), "id", "left_semi")
        .mapInArrow(_sets(width), "id long, sketch binary, hashes array<long>"), "shingle_sets")

    to_leader = members.where("id != leader").select(F.col("leader").alias("a"),
                                                     F.col("id").alias("b")).distinct()
    groups = connected_components(_verified(to_leader, sets, percent))

    grouped = (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    apart = (grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("key"))
    n_blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    blocks = (grouped.join(apart, "key", "left_semi")
              .withColumn("block", F.pmod(F.xxhash64("id"), n_blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
              .select("key", "id", "component", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"))
              .join(sets.select("id", F.size("hashes").cast("long").alias("n_shingles"), "sketch"), "id")
              .join(firsts.select("id", "keys"), "id")
              .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))
    rest = blocks.mapInArrow(_similar_pairs(percent), "a long, b long").distinct()
    links = _verified(rest, sets, percent)
    groups = connected_components(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    component_of_class = (
        classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(*same_set, F.coalesce("component", "first_id").alias("component_id")))
    return (signed.select("id", *same_set).join(component_of_class, same_set, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
