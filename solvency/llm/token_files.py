"""Token ids of a corpus in a compact binary file format, and back.

Ids are replaced by their rank of frequency, so the commonest 256 take one byte.
A document has two byte strings: ``control`` holds the byte length of each rank
in two bits, four ranks a byte, and ``data`` holds the ranks' bytes.  Keeping
them apart lets a reader find all lengths with one table look-up.

On disk a corpus is a folder of Parquet files: ``documents`` in ascending order
of doc_id, cut into shards, and ``ranks`` with the id of each rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvency import session
from solvency.llm.tokenizing import TextEncoder, tokenizer

SHARD_TOKENS = 1 << 24
BATCH_ROWS = 1000
#: Tokens that are packed or unpacked at once, if they are not all of one document.
TOKENS_AT_ONCE = 1 << 18
#: Byte lengths of the four values that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def _before(sizes: np.ndarray) -> np.ndarray:
    """The sum of the sizes before each one, and at the end that of all."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _controls(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the control bytes of each document start, and the place of each value among those they describe."""
    controls = _before(-(-sizes // 4))
    return controls, np.arange(sizes.sum()) + np.repeat(4 * controls[:-1] - _before(sizes)[:-1], sizes)


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte strings that lie one after another; ``ends`` begins with 0."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                 [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def pack_documents(values: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of each document; ``values`` holds the unsigned 32-bit values of all."""
    values = values.astype("<u4")
    more = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    controls, place = _controls(sizes)
    padded = np.zeros(4 * controls[-1], np.uint8)
    padded[place] = more
    a, b, c, d = padded.reshape(-1, 4).T
    at = _before(more + np.uint8(1))
    data = np.empty(at[-1], np.uint8)
    data[at[:-1]] = values
    for more_bytes in range(1, 4):
        some = np.flatnonzero(more >= more_bytes)
        data[at[some] + more_bytes] = values[some] >> np.uint32(8 * more_bytes)
    return _binaries(a | b << 2 | c << 4 | d << 6, controls), _binaries(data, at[_before(sizes)])


def unpack_documents(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values that ``pack_documents`` was given, from all control and all data bytes."""
    lengths = LENGTHS[control].reshape(-1)[_controls(sizes)[1]]
    at = _before(lengths)[:-1]
    values = data[at].astype("<u4")
    for more_bytes in range(1, 4):
        some = np.flatnonzero(lengths > more_bytes)
        values[some] |= data[at[some] + more_bytes].astype(np.uint32) << np.uint32(8 * more_bytes)
    return values


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    control, data = pack_documents(values, np.array([len(values)]))
    return control[0].as_py(), data[0].as_py()


def unpack_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that ``pack_values`` was given."""
    return unpack_documents(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), np.array([count]))


def _content(column: pa.Array, kind: str = "B") -> np.ndarray:
    """The bytes of all values of a binary column, one after another, as numbers of a kind."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(kind) if data else np.zeros(0, kind)


def _some_documents(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A batch in parts of about ``TOKENS_AT_ONCE`` tokens, with the sizes of their documents."""
    part = _before(sizes)[:-1] // TOKENS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a), sizes[a:b]


_TOKENS = "doc_id long, ids binary, id long, n long"


def _encode(definition: str, end_id: int, kind: str):
    """Rows of documents with their ids, and after them a row for each id with its count."""
    end = np.array([end_id], kind).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, total = TextEncoder(definition, kind), np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                ids = [x + end for x in encode.ids(some["text"].to_pylist())]
                counted = np.bincount(np.frombuffer(b"".join(ids), kind), minlength=len(total))
                counted[:len(total)] += total
                total = counted
                none = pa.nulls(len(ids), pa.int64())
                yield pa.record_batch({"doc_id": some["doc_id"], "ids": pa.array(ids, pa.binary()),
                                       "id": none, "n": none})
        token = np.flatnonzero(total)
        yield pa.record_batch({"doc_id": pa.nulls(len(token), pa.int64()), "ids": pa.nulls(len(token), pa.binary()),
                               "id": pa.array(token, pa.int64()), "n": pa.array(total[token], pa.int64())})

    return run


def _write_shard(rank_of: np.ndarray, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            lengths = pc.binary_length(batch["ids"]).to_numpy(zero_copy_only=False)
            for some, sizes in _some_documents(batch, lengths.astype(np.int64) // np.dtype(kind).itemsize):
                control, data = pack_documents(rank_of[_content(some["ids"], kind)], sizes)
                starts = start + _before(sizes)
                start = int(starts[-1])
                yield pa.record_batch({
                    "shard": pa.array(np.full(len(sizes), shard, np.int32)), "doc_id": some["doc_id"],
                    "start_in_shard": pa.array(starts[:-1]), "n_tokens": pa.array(sizes),
                    "control": control, "data": data})

    return run


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every whole text and write the ids under ``path``, which must not exist.

    ``docs`` needs ``doc_id`` and ``text``; ``definition`` is the tokenizer's
    JSON.  Each document ends with ``end_id``; a null or empty text has that id
    alone.  Rows that repeat a doc_id are all written; rows without one come first.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    tokens_path = session.scratch_path(spark, "token_ids")
    # The ids of most vocabularies fit in 16 bits.
    kind = "H" if max(tokenizer(definition).get_vocab_size() - 1, end_id) < 1 << 16 else "I"
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(_encode(definition, end_id, kind), _TOKENS)
     .write.option("compression", "zstd").parquet(tokens_path))
    tokens = spark.read.schema(_TOKENS).parquet(tokens_path)
    # At most one row for each entry of the vocabulary.
    counts = tokens.where("id is not null").groupBy("id").agg(F.sum("n").alias("n")).collect()
    ids = [r.id for r in sorted(counts, key=lambda r: (-r.n, r.id))]
    session.rows_table(spark, {"rank": range(len(ids)), "id": ids}, "rank int, id long"
                       ).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(ids, default=0) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids))
    shards = max(1, -(-sum(r.n for r in counts) // SHARD_TOKENS))
    (tokens.where("ids is not null").select("doc_id", "ids").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_write_shard(rank_of, kind), "shard int, doc_id long, start_in_shard long, "
                 "n_tokens long, control binary, data binary")
     .write.parquet(f"{path}/documents"))


def _read(id_of: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, sizes in _some_documents(batch, batch["n_tokens"].to_numpy(zero_copy_only=False)):
                ids = id_of[unpack_documents(_content(some["control"]), _content(some["data"]), sizes)]
                ends = 4 * _before(sizes)
                content = memoryview(ids).cast("B")
                yield pa.record_batch({
                    "shard": some["shard"], "doc_id": some["doc_id"],
                    "start_in_shard": some["start_in_shard"], "n_tokens": some["n_tokens"],
                    "ids": _binaries(ids, ends),
                    "ids_crc32": pa.array([zlib.crc32(content[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())})

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token corpus: doc_id, start, n_tokens, ids, ids_crc32.

    ``start`` counts the ids of all documents before it.  ``ids`` are
    little-endian unsigned 32-bit integers and ``ids_crc32`` is their checksum.
    """
    session.ship_package(spark)
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()
    documents = spark.read.parquet(f"{path}/documents")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard of SHARD_TOKENS ids.
    shards = (documents.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))
    return (documents.mapInArrow(_read(ranks["id"].to_numpy("<u4")),
                                 "shard int, doc_id long, start_in_shard long, n_tokens long, "
                                 "ids binary, ids_crc32 long")
            .join(shards, "shard")
            .select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"),
                    "n_tokens", "ids", "ids_crc32"))
