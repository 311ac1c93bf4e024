"""Removal of long passages that repeat anywhere in a corpus, byte by byte.

Every ``width``-byte window of a text belongs to one anchor, the ``GRAM``-byte
string in it with the least hash.  Equal windows have equal anchors, so windows
only need comparing within the segments of one anchor, and each window lies in
exactly one segment.  Segments that are equal as a whole are settled by counting.
Of the others one copy of each goes, with all segments of its anchor, into the
run-length index of a task, whose matching statistics mark the windows that
repeat.  Anchors with very many different segments are settled by counting single
windows instead, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency import session
from solvency.llm.run_length_index import RunLengthIndex
from solvency.llm.text_blocks import PrefixHash, blocks, mix64

WIDTH = 200
GRAM = 64
#: Different segments of one anchor that may share an index.
GROUP_SEGMENTS = 2000
INDEX_BYTES = 1 << 20
KEY = ["id", "text_key"]


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    forward = np.minimum.accumulate(rows, axis=1).reshape(-1)
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def segments(data: np.ndarray, offsets: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Segments of the documents of a block: row, start in the document, windows, hashes."""
    none = {k: np.zeros(0, np.int64) for k in ("row", "start", "windows", "anchor", "segment")}
    if len(data) < width:
        return none
    hashed = PrefixHash(data)
    gram = min(GRAM, width)
    grams = hashed.windows(gram)
    at = np.arange(len(grams), dtype=np.uint64)
    owner = (least_in_windows((grams >> np.uint64(32) << np.uint64(32)) | at, width - gram + 1)
             & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(owner)]
    whole = np.arange(len(owner)) + width <= offsets[row + 1]
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (owner[1:] != owner[:-1])
    ends = whole.copy()
    ends[:-1] &= ~whole[1:] | (owner[1:] != owner[:-1])
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(first):
        return none
    place = (owner[first] - first).astype(np.uint64)
    return {"row": row[first], "start": first - offsets[row[first]], "windows": last - first + 1,
            "anchor": grams[owner[first]].view(np.int64),
            "segment": mix64(hashed.slices(first, last + width) + place).view(np.int64)}


def _anchored(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                found = segments(data, offsets, width)
                rows = pa.array(found.pop("row") + row)
                yield pa.record_batch({k: batch[k].take(rows) for k in KEY}
                                      | {k: pa.array(v, pa.int64()) for k, v in found.items()})

    return run


def _ranges(repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of true values."""
    edges = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _indexed(width: int):
    """Mark the windows that repeat among the segments of each anchor."""

    def marks(rows: list[tuple]) -> pa.RecordBatch:
        index = RunLengthIndex([r[-1] for r in rows])
        repeated = index.matching_statistics() >= width
        # The last width - 1 positions of a string start no window.
        past = np.zeros(index.size + 1, np.int64)
        ends = index.starts + np.array([len(r[-1]) for r in rows])
        np.add.at(past, ends - width + 1, 1)
        np.add.at(past, ends + 1, -1)
        repeated &= np.cumsum(past)[:-1] == 0
        first, last = _ranges(repeated)
        of = np.searchsorted(index.starts, first, side="right") - 1
        base = np.array([r[3] for r in rows], np.int64)[of] - index.starts[of]
        return pa.record_batch({
            "id": pa.array([rows[i][1] for i in of], pa.int64()),
            "text_key": pa.array([rows[i][2] for i in of], pa.int64()),
            "start": pa.array(base + first), "end": pa.array(base + last + width)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, anchor = [], 0, None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", *KEY, "start", "bytes"))):
                if size > INDEX_BYTES and row[0] != anchor:
                    yield marks(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[-1])
                anchor = row[0]
        if waiting:
            yield marks(waiting)

    return run


def _single_windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in (*KEY, "start", "bytes"))):
                hashed = PrefixHash(np.frombuffer(row[-1], np.uint8)).windows(width)
                n = len(hashed)
                yield pa.record_batch({
                    "id": pa.array([row[0]] * n, pa.int64()),
                    "text_key": pa.array([row[1]] * n, pa.int64()),
                    "start": pa.array(row[2] + np.arange(n)),
                    "window": pa.array(hashed.view(np.int64))})

    return run


def join_common(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``table``, whose column ``copies`` says how many rows have its ``keys``.

    Keys with more than one partition's share of the rows are fewer than there are
    partitions, so they are broadcast and their rows stay where they are.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = F.col("copies") > max(rows.count() // partitions, 1)
    few = F.broadcast(table.where(common).drop("copies"))
    return rows.join(few, keys).unionByName(
        rows.join(few.select(keys), keys, "left_anti").join(table.where(~common).drop("copies"), keys))


def repeated_ranges(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """Byte ranges (id, text_key, start, end) covered by strings that also start elsewhere.

    ``texts`` has ``id``, ``text_key`` (hash of the text) and ``text``.  Ranges
    may overlap.
    """
    session.ship_package(texts.sparkSession)
    anchored = session.materialize(texts.mapInArrow(
        _anchored(width), "id long, text_key long, start long, windows long, anchor long, "
        "segment long"), "segments")
    anchors = session.materialize(
        anchored.groupBy("anchor")
        .agg(F.count("*").alias("copies"), (F.min("segment") < F.max("segment")).alias("varied"))
        .where("copies > 1"), "shared_anchors")
    shared = session.materialize(join_common(anchored, anchors, ["anchor"]), "shared_segments")
    kinds = session.materialize(
        shared.where("varied").groupBy("anchor", "segment")
        .agg(F.count("*").alias("copies"),
             *[F.first(c).alias(c) for c in (*KEY, "start", "windows")]), "segment_kinds")
    copied = (shared.where("not varied").select(*KEY, "start", "windows").union(
        join_common(shared.where("varied"),
                    kinds.where("copies > 1").select("anchor", "segment", "copies"), ["anchor", "segment"])
        .select(*KEY, "start", "windows")))
    copied = copied.select(*KEY, "start", (F.col("start") + F.col("windows") + width - 1).alias("end"))

    open_groups = (kinds.groupBy("anchor").agg(F.min("copies").alias("least"),
                                               F.count("*").alias("kinds")).where("least = 1")
                   .select("anchor", (F.col("kinds") > GROUP_SEGMENTS).alias("crowded")))
    wanted = (kinds.join(open_groups, "anchor").groupBy(*KEY)
              .agg(F.collect_list(F.struct("anchor", "crowded", "start", "windows")).alias("parts")))
    cut = F.transform("parts", lambda p: F.struct(
        p["anchor"].alias("anchor"), p["crowded"].alias("crowded"), p["start"].alias("start"),
        F.substring(F.col("text").cast("binary"), p["start"].cast("int") + 1,
                    (p["windows"] + width - 1).cast("int")).alias("bytes")))
    compared = session.materialize(
        texts.join(wanted.hint("shuffle_hash"), KEY).select(*KEY, F.inline(cut)), "compared_segments")
    by_index = (compared.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
                .select("anchor", *KEY, "start", "bytes")
                .mapInArrow(_indexed(width), "id long, text_key long, start long, end long"))
    windows = compared.where("crowded").select(*KEY, "start", "bytes").mapInArrow(
        _single_windows(width), "id long, text_key long, start long, window long")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    by_window = windows.join(again, "window").select(
        *KEY, "start", (F.col("start") + width).alias("end"))
    return copied.union(by_index).union(by_window)


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges, in order, that cover the same positions."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.concatenate([new[1:], [True]])]


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans, removed = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            data = text.cast(pa.binary()).as_py() or b""
            if ranges.is_valid and len(ranges):
                both = ranges.values.flatten()
                starts, ends = merged(both[0].to_numpy(), both[1].to_numpy())
                edges = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(data)]
                data = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            else:
                starts = ends = np.zeros(0, np.int64)
            kept.append(data)
            removed.append(int((ends - starts).sum()))
            spans.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_removed": pa.array(removed, pa.int64()),
            "carried": batch["carried"], "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
            "kept": pa.array(kept, pa.binary())})


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH,
                             carried: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; texts count as UTF-8 bytes, a null
    text as empty.  All copies go, and strings are judged on the input.  Returns
    per row: ``doc_id``, ``n_removed``, ``spans`` (maximal removed runs, as byte
    offsets), ``kept`` (the remaining bytes, which may start or end within a
    character) and the columns named in ``carried`` as one struct of that name.  Texts shorter than ``width`` stay whole.  Repeated rows are
    copies of each other, whatever their doc_id.
    """
    other = F.struct(*carried) if carried else F.struct(F.lit(None).cast("string").alias("none"))
    texts = docs.select(F.col("doc_id").cast("long"), "text", other.alias("carried")).select(
        "*", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("text_key"))
    ranges = (repeated_ranges(texts.select(*KEY, "text"), width).groupBy(*KEY)
              .agg(F.collect_set(F.struct("start", "end")).alias("ranges")))
    return (texts.join(session.materialize(ranges, "repeated_ranges").hint("shuffle_hash"), KEY, "left")
            .select("doc_id", "text", "carried", "ranges")
            .mapInArrow(_without_ranges, "doc_id long, n_removed long, carried "
                        f"{texts.schema['carried'].dataType.simpleString()}, "
                        "spans array<struct<start: long, end: long>>, kept binary"))
