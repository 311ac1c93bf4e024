"""Draws documents that resemble a target corpus, by importance resampling.

Documents and target are compared by how often features (runs of words, hashed
into buckets) occur.  A document's weight is the mean log ratio of its buckets,
and Gumbel noise on top turns the greatest scores into a random draw without
replacement.

The scores are ranked by sorting with regular samples: each partition is
sorted where it is, rows taken from the sorted runs at regular steps give the
borders of the segments, each segment is merged in a task of its own, and the
number of rows in the segments before it completes its ranks.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvency import session

#: Lower-cases A-Z and blanks every ASCII sign that is neither a letter nor a digit.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))
PART_BYTES = 1 << 20
#: Rows that the sorted runs send to the driver to choose the borders of segments, about.
SAMPLED_ROWS = 50_000
SEGMENT_ROWS = 1_000_000


@dataclass(frozen=True)
class Features:
    """All runs of 1 to ``longest`` words, hashed into ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Number of words, and bucket of each feature, of a text part by part."""
        text, start, before = text.translate(_WORDS), 0, []
        while start < len(text):
            end = text.find(b" ", start + PART_BYTES)
            end = end if end >= 0 else len(text)
            new = text[start:end].split()
            words = before + new
            runs = list(new)
            for n in range(2, self.longest + 1):
                runs += [b" ".join(words[i:i + n]) for i in
                         range(max(len(before) - n + 1, 0), len(words) - n + 1)]
            yield len(new), np.fromiter(map(crc32, runs), np.int64, len(runs)) % self.buckets
            before = words[len(words) - self.longest + 1:] if self.longest > 1 else []
            start = end


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch["text"]:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def _count(features: Features):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for _, found in features.of(text):
                    if len(found) * 8 > features.buckets:
                        total += np.bincount(found, minlength=features.buckets)
                    else:
                        np.add.at(total, found, 1)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(total[used])})

    return run


def bucket_counts(docs: DataFrame, features: Features = Features()) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    session.ship_package(docs.sparkSession)
    counts = np.zeros(features.buckets, np.int64)
    for r in (docs.select("text").mapInArrow(_count(features), "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # one row a bucket
        counts[r.bucket] = r.n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the documents."""
    n, all_docs, all_target = len(docs), int(docs.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(t + 1) * float(all_docs + n)
                                                / (float(s + 1) * float(all_target + n))))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise of a document in thousandths, from a hash of the seed and its id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def _score(features: Features, gains: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes, weights = [], [], []
            for text in _texts(batch):
                n_words = size = total = 0
                for n, found in features.of(text):
                    n_words, size, total = n_words + n, size + len(found), total + int(gains[found].sum())
                words.append(n_words)
                sizes.append(size)
                weights.append(total // size if size else 0)
            scores = [w + noise(i, seed) for w, i in zip(weights, batch["doc_id"].to_pylist())]
            yield pa.record_batch([batch["doc_id"], batch["carried"],
                                   *[pa.array(x, pa.int64()) for x in (words, sizes, weights, scores)]],
                                  ["doc_id", "carried", "n_words", "n_features", "weight", "score"])

    return run


def _key(score: int, doc_id: int | None) -> tuple[int, bool, int]:
    return -score, doc_id is None, doc_id or 0


def _segments(borders: list[tuple[int, bool, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bisect_right(borders, _key(s, i)) for s, i in
                     zip(batch["score"].to_pylist(), batch["doc_id"].to_pylist())]
            yield batch.append_column("segment", pa.array(found, pa.int32()))

    return run


def rank_greatest(scored: DataFrame, drawable: str, percent: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... for the greatest ``percent`` of scores, else null.

    ``scored`` has ``doc_id``, ``score`` and the boolean column ``drawable``; only
    rows where it holds are ranked, and only they count for the share.  Of equal
    scores the smaller doc_id comes first, and rows without doc_id last.
    """
    spark = scored.sparkSession
    session.ship_package(spark)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # The id of a written row tells its run (upper bits) and its place in the run.
    runs = session.materialize(scored.sortWithinPartitions(F.desc(drawable), *order)
                               .withColumn("place", F.monotonically_increasing_id()), "sorted_runs")
    rows = runs.where(drawable)
    n = rows.count()
    step = max(1, n // SAMPLED_ROWS)
    start = F.pmod(F.xxhash64(F.shiftright("place", 33)), F.lit(step))
    sample = sorted(_key(r.score, r.doc_id) for r in
                    rows.where((F.col("place").bitwiseAND((1 << 33) - 1) + start) % step == 0)
                    .select("score", "doc_id").collect())
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // SEGMENT_ROWS)
    borders = sorted({sample[len(sample) * i // wanted] for i in range(1, wanted)}) if sample else []
    kept = [c for c in runs.columns if c != "place"]
    dealt = rows.select(kept).mapInArrow(_segments(borders), rows.select(kept).withColumn(
        "segment", F.lit(0)).schema)
    drawn, before, starts = n * percent // 100, 0, []
    for r in sorted(rows.select(kept).mapInArrow(_segments(borders), dealt.schema)
                    .groupBy("segment").count().collect()):
        starts.append((r.segment, before))
        before += r["count"]
    firsts = session.rows_table(spark, {"segment": [s for s, _ in starts], "before": [b for _, b in starts]},
                                "segment int, before long")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    last = max((s for s, b in starts if b < drawn), default=-1)
    # Only segments that hold drawn rows are exchanged.
    ranked = (dealt.where(F.col("segment") <= last).join(firsts, "segment")
              .withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
    rest = dealt.where(F.col("segment") > last).unionByName(
        runs.where(~F.col(drawable)).select(*kept, F.lit(None).cast("int").alias("segment")))
    return (ranked.select(*kept, "rank")
            .unionByName(rest.select(*kept, F.lit(None).cast("long").alias("rank"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             features: Features = Features(), seed: int = 2024, carried: tuple[str, ...] = ()) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of them.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``.  Returns per
    row of ``docs``: n_words, n_features, weight, score, rank (null where not
    drawn), and the columns ``carried`` as a struct of that name.  Documents with
    fewer than ``least_words`` words are never drawn.  Null and empty texts have no
    features and weight 0.  Rows that repeat a doc_id are scored and drawn each on
    its own.  Without target texts all buckets are rated by the documents alone.
    """
    gains = bucket_gains(bucket_counts(docs, features), bucket_counts(target, features))
    rows = docs.select(F.col("doc_id").cast("long"), "text", session.carried_columns(carried))
    kind = rows.schema["carried"].dataType.simpleString()
    scored = rows.mapInArrow(_score(features, gains, seed), f"doc_id long, carried {kind}, n_words long, "
                             "n_features long, weight long, score long")
    return rank_greatest(scored.withColumn("long_enough", F.col("n_words") >= least_words),
                         "long_enough", percent).drop("long_enough")
