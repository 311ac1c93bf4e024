"""Aligns the tokens that two tokenizers make of the same texts.

Tokens of both are laid over the text's bytes.  Where both have a token that
ends, the text can be cut into groups that hold the same bytes in both; within a
group, tokens are linked if their bytes overlap.  A pair of ids that many
documents link is a translation from one vocabulary to the other.

Each task works on whole Arrow columns: lists of ids are flattened, running sums
of their byte lengths give the place where each token ends, a hash join of both
sides on that place finds the common ends, and grouping counts documents per pair
of ids.  Spark merges these counts.  Their number grows with the vocabularies, so
they are not sent to all tasks: links and their counts meet in chunks of
documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency import session
from solvency.llm.pieces import SPACES

#: Bytes of text aligned at once, and links after which a task starts a new chunk.
BATCH_BYTES = 1 << 20
CHUNK_LINKS = 1 << 22
#: Characters of distinct runs whose ids a task remembers.
KNOWN_CHARS = 1 << 22
IDS = pa.list_(pa.int32())
#: Runs start with a blank between two words; white space at the text's end stays with its last word.
_RUNS = re.compile(f" [{SPACES}]*+[^{SPACES}]*+(?:[{SPACES.replace(' ', '')}][{SPACES}]*+[^{SPACES}]*+)*+"
                   f"(?:[{SPACES}]++\\Z)?")
_JOINED = re.compile("[^ ▁][ ▁]")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    have the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentence-piece model (B) that share their texts.

    Both models are given by content, so that tasks need no files.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(byte_level)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=pieces)
        byte_of = byte_alphabet()
        a_bytes = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            a_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(names)]
        # Runs are independent unless some piece goes on over a blank between words.
        self.cut = not any(_JOINED.search(p) for i, p in enumerate(names) if not self._b.is_byte(i))
        self.a_bytes, self.b_bytes = (pa.array(x, pa.large_binary()) for x in (a_bytes, b_bytes))
        # How a token is written in a digest: its id and the sign after it, which may end a group.
        self.written = pa.array([f"{i}{sign}".encode() for n, signs in
                                 ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for sign in signs
                                 for i in range(n)], pa.large_binary())

    def encode(self, runs: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of A and of B of texts that start with a blank."""
        a = [x.ids for x in self._a.encode_batch_fast(runs, add_special_tokens=False)]
        return pa.array(a, IDS), pa.array(self._b.encode([r[1:] for r in runs], num_threads=1), IDS)


_pairs: dict[tuple[str, bytes], TokenizerPair] = {}


def tokenizer_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """The pair of these models, kept for the life of the Python worker."""
    if (byte_level, pieces) not in _pairs:
        _pairs[byte_level, pieces] = TokenizerPair(byte_level, pieces)
    return _pairs[byte_level, pieces]


class KnownRuns:
    """Ids of A and B of the runs that a task has met, so that each is encoded once."""

    def __init__(self, pair: TokenizerPair):
        self._pair = pair
        self._places: dict[str, int] = {}
        self._sides = [pa.array([], IDS)] * 2
        self._chars = 0

    def ids(self, runs: list[str]) -> list[pa.ListArray]:
        """Ids of A and ids of B of each run."""
        distinct = set(runs)
        new = list(distinct.difference(self._places))
        if self._chars > KNOWN_CHARS:  # what these runs use again stays known
            kept = list(distinct.difference(new))
            places = pa.array([self._places[r] for r in kept], pa.int64())
            self._sides = [pc.take(side, places) for side in self._sides]
            self._places = dict(zip(kept, range(len(kept))))
            self._chars = sum(map(len, kept))
        self._sides = [pa.concat_arrays(both) for both in zip(self._sides, self._pair.encode(new))]
        self._places.update(zip(new, range(len(self._places), len(self._places) + len(new))))
        self._chars += sum(map(len, new))
        places = pa.array(np.fromiter(map(self._places.__getitem__, runs), np.int64, len(runs)))
        return [pc.take(side, places) for side in self._sides]


def id_lists(pair: TokenizerPair, texts: list[str | None], known: KnownRuns) -> list[pa.ListArray]:
    """Ids of A and B of each text, none where the bytes of either side's tokens differ from the text."""
    wholes = [f" {t}" if t else "" for t in texts]
    runs = [_RUNS.findall(t) if pair.cut else [t] for t in wholes]
    ends = np.cumsum([0, *map(len, runs)])
    lists = [pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[ends]), ids.values)
             for ids in known.ids(list(chain.from_iterable(runs)))]
    same = [True] * len(texts)
    for ids, token_bytes in zip(lists, (pair.a_bytes, pair.b_bytes)):
        places, written = _joined(token_bytes, ids.values)
        cuts = places[ids.offsets.to_numpy()].tolist()
        same = [ok and written[s:e] == t.encode() for ok, s, e, t in zip(same, cuts, cuts[1:], wholes)]
    if not all(same):
        lists = [pc.if_else(pa.array(same), ids, pa.scalar([], IDS)) for ids in lists]
    return lists


def _joined(table: pa.Array, codes: pa.Array) -> tuple[np.ndarray, memoryview]:
    """The entries of ``table`` that ``codes`` name, one after the other, and where each starts."""
    taken = pc.take(table, codes)
    if not len(taken):
        return np.zeros(1, np.int64), memoryview(b"")
    return np.frombuffer(taken.buffers()[1], np.int64), memoryview(taken.buffers()[2] or b"").cast("B")


@dataclass
class Alignment:
    """Links of several texts in order: their text, ids of A and B, and whether a group ends there."""

    text: np.ndarray
    a: np.ndarray
    b: np.ndarray
    ends_group: np.ndarray
    digests: list[str]


def _ends(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Table:
    """Place of each token, and the byte of the joined texts where it ends."""
    flat = pc.list_flatten(ids)
    ends = pc.cumulative_sum(pc.take(pc.binary_length(token_bytes), flat))
    return pa.table({"end": ends, "at": pa.array(np.arange(len(flat)))})


def align(pair: TokenizerPair, a: pa.ListArray, b: pa.ListArray) -> Alignment:
    """Align id lists of the same texts; both lists of a text must have the same bytes."""
    # Both sides of a text have the same length, so its end is an end on both sides
    # and no token, group or link reaches into the next text.
    joined = _ends(a, pair.a_bytes).join(_ends(b, pair.b_bytes), "end", join_type="full outer",
                                           right_suffix="_b", use_threads=False).sort_by("end")
    ends_group = pc.and_(pc.is_valid(joined["at"]), pc.is_valid(joined["at_b"])).to_numpy()
    # Between two neighbouring ends lies one token of each side: the next one to end.
    at_a, at_b = (pc.fill_null_backward(joined[c]).to_numpy() for c in ("at", "at_b"))
    ids_a, ids_b = pc.list_flatten(a).to_numpy(), pc.list_flatten(b).to_numpy()
    text = pc.list_parent_indices(a).to_numpy()[at_a] if len(at_a) else np.zeros(0, np.int64)

    last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    last_a[at_a[ends_group]] = last_b[at_b[ends_group]] = True
    # In a digest a token of A comes after the groups before it, one of B also after its group's A tokens.
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    through_a, through_b = (np.concatenate([[0], np.flatnonzero(x) + 1]) for x in (last_a, last_b))
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + through_b[group_a]] = ids_a + len(pair.a_bytes) * last_a
    codes[np.arange(len(ids_b)) + through_a[group_b + 1]] = (
        2 * len(pair.a_bytes) + ids_b + len(pair.b_bytes) * last_b)
    places, data = _joined(pair.written, pa.array(codes))
    cuts = places[a.offsets.to_numpy() + b.offsets.to_numpy()]
    digests = [hashlib.sha256(data[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(cuts, cuts[1:])]
    return Alignment(text, ids_a[at_a], ids_b[at_b], ends_group, digests)


_ROW = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "links binary, pair long, documents long")


def _aligned(byte_level: str, pieces: bytes):
    """Rows of documents with their links, and rows of pairs with their documents, chunk by chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        known = KnownRuns(pair)
        schema = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
                             [f.split()[1]]) for f in _ROW.split(", ")])
        chunk, links, counts = TaskContext.get().partitionId() << 32, 0, []

        def rows(n: int, **columns) -> pa.RecordBatch:
            return pa.record_batch([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

        def counted() -> pa.RecordBatch:
            merged = pa.concat_tables(counts).group_by("pair", use_threads=False).aggregate(
                [("doc_count", "sum")]).combine_chunks()
            return rows(len(merged), chunk=pa.array(np.full(len(merged), chunk)),
                        pair=merged["pair"].combine_chunks(), documents=merged["doc_count_sum"].combine_chunks())

        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
                              .astype(np.int64))
            row = 0
            while row < batch.num_rows:
                before = sizes[row - 1] if row else 0
                end = max(row + 1, int(np.searchsorted(sizes, before + BATCH_BYTES)))
                some, row = batch.slice(row, end - row), end
                a, b = id_lists(pair, some["text"].to_pylist(), known)
                found = align(pair, a, b)
                codes = found.a.astype(np.int64) * len(pair.b_bytes) + found.b
                n = some.num_rows
                n_links = np.bincount(found.text, minlength=n)
                ends = np.cumsum(n_links)
                data = codes.astype("<u4").tobytes()
                yield rows(n, chunk=pa.array(np.full(n, chunk)), doc_id=some["doc_id"],
                           n_a=pc.list_value_length(a).cast(pa.int64()),
                           n_b=pc.list_value_length(b).cast(pa.int64()),
                           n_groups=pa.array(np.bincount(found.text[found.ends_group], minlength=n)),
                           n_links=pa.array(n_links), groups_sha256=pa.array(found.digests, pa.string()),
                           links=pa.array([data[4 * (e - k):4 * e] for k, e in zip(n_links, ends)], pa.binary()))
                counts.append(pa.table({"doc": found.text, "pair": codes})
                              .group_by(["doc", "pair"], use_threads=False).aggregate([])
                              .group_by("pair", use_threads=False).aggregate([("doc", "count")]))
                links += len(codes)
                if links >= CHUNK_LINKS:
                    yield counted()
                    chunk, links, counts = chunk + 1, 0, []
        if counts:
            yield counted()

    return run


def _rate(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add to each document of a chunk what its links' counts give."""
    pairs = pairs.sort_by("pair")
    known, count, best = (pairs[c].to_numpy() for c in ("pair", "documents", "best"))
    n_best, total = [], []
    for links in documents["links"]:
        at = np.searchsorted(known, np.frombuffer(links.as_buffer(), "<u4"))
        n_best.append(int(best[at].sum()))
        total.append(int(count[at].sum()))
    return (documents.drop_columns(["chunk", "links"])
            .append_column("n_best", pa.array(n_best, pa.int64()))
            .append_column("count_sum", pa.array(total, pa.int64())))


@dataclass
class AlignedCorpus:
    """``documents`` with their alignment, and ``pairs`` of ids with the number of documents that link them."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: bytes) -> AlignedCorpus:
    """Align both tokenizers' tokens of every whole text, and count the documents that link each pair of ids.

    ``docs`` needs ``doc_id`` and ``text``; ``byte_level`` is the JSON of tokenizer A
    and ``pieces`` the model of tokenizer B.  A reads a blank and the text, as B
    adds one.  Texts that are null or empty, or that the tokens of A or B don't give
    back byte by byte, have no tokens: their numbers are 0 and their digest is ''.

    ``documents`` has per row of ``docs``: n_a, n_b, n_groups, n_links,
    groups_sha256 (digest of all groups, written ``a1,a2|b1;a3|b2``), n_best (links
    whose pair has the highest count of its id of A) and count_sum (the counts of
    all links added up).  ``pairs`` has a_id, b_id, documents and best.  Rows that
    repeat a doc_id count as documents of their own.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    size = tokenizer_pair(byte_level, pieces)
    width = len(size.b_bytes)
    if len(size.a_bytes) * width > 1 << 32:
        raise ValueError("the vocabularies have more pairs than 32 bits can number")
    rows = session.materialize(docs.select(F.col("doc_id").cast("long"), "text")
                               .mapInArrow(_aligned(byte_level, pieces), _ROW), "alignments")
    partial = rows.where("pair is not null").select("chunk", "pair", "documents")
    counts = partial.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn(
        "a_id", F.floor(F.col("pair") / width))
    most = counts.groupBy("a_id").agg(F.max("documents").alias("most"))
    rated = session.materialize(counts.join(most, "a_id").select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "linked_pairs")
    local = partial.select(F.col("chunk").alias("of_chunk"), "pair").join(rated, "pair")
    own = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    documents = rows.where("pair is null").select("chunk", *own, "links")
    found = documents.groupBy("chunk").cogroup(local.groupBy("of_chunk")).applyInArrow(
        _rate, ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in own)
        + ", n_best long, count_sum long")
    pairs = rated.select(F.floor(F.col("pair") / width).alias("a_id"), (F.col("pair") % width).alias("b_id"),
                         "documents", "best")
    return AlignedCorpus(found, pairs)
