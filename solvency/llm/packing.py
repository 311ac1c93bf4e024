"""Token sequences of fixed length from documents, by vector bin packing.

A sequence has limits on tokens, on segments (pieces of documents) and on
loss-bearing tokens at once.  Sequences are filled one at a time: the piece whose
demands point most in the direction of what is still free comes next (the
dot-product heuristic).  When no whole piece fits, one is cut to fill the rest.
Tasks pack the documents they read, a block at a time, and carry what would leave
a sequence part empty into the next block, so nothing is shuffled and each task
pads one sequence at most.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency import session
from solvency.llm.tokenizing import TextEncoder

BLOCK_PIECES = 1024


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens of a document from ``start``; the first ``free`` of them bear no loss.

    ``ids`` is a view, so that cutting a long document copies nothing.
    """

    doc_id: int | None
    start: int
    ids: memoryview
    free: int
    doc_tokens: int

    @property
    def demand(self) -> tuple[int, int, int]:
        n = len(self.ids) // 4
        return n, 1, n - self.free

    def cut(self, n: int) -> tuple[Piece, Piece]:
        first = Piece(self.doc_id, self.start, self.ids[:4 * n], min(self.free, n), self.doc_tokens)
        return first, Piece(self.doc_id, self.start + n, self.ids[4 * n:], max(self.free - n, 0),
                            self.doc_tokens)


def fill_sequences(pieces: list[Piece], limits: Limits, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences, and the pieces left over; with ``last`` set nothing is left over."""
    size = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    pieces = list(pieces)
    demand = np.array([p.demand for p in pieces], np.int64).reshape(-1, 3)
    waiting = np.ones(len(pieces), bool)
    # A scarce dimension, of which the pieces ask much, counts more.
    weight = demand.mean(axis=0) / size ** 2 if len(pieces) else size
    done = []
    while waiting.any():
        free, chosen = size.copy(), []
        while free.min() > 0 or (free[0] > 0 and free[1] > 0):
            fits = np.flatnonzero(waiting & (demand <= free).all(axis=1))
            if len(fits):
                k = int(fits[np.argmax(demand[fits] @ (weight * free))])
                chosen.append(pieces[k])
                free = free - demand[k]
                waiting[k] = False
                continue
            over = np.flatnonzero(waiting)
            if not len(over):
                break
            room = np.minimum(free[0], free[2] + demand[over, 0] - demand[over, 2])
            k = int(over[np.argmax(room)])
            if room.max() <= 0:
                break
            first, pieces[k] = pieces[k].cut(int(room.max()))
            demand[k] = pieces[k].demand
            chosen.append(first)
            free = free - np.array(first.demand)
        if not waiting.any() and free.min() > 0 and not last:
            return done, chosen
        done.append(chosen)
    return done, []


def _pack(definition: str, end_id: int, limits: Limits, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(definition)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[Piece] = []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal waiting, sequence
            done, waiting = fill_sequences(waiting, limits, last)
            rows = []
            for pieces in done:
                offset = 0
                for p in pieces:
                    n = len(p.ids) // 4
                    rows.append((p.doc_id, p.start, n, zlib.crc32(p.ids), p.doc_tokens, sequence,
                                 offset) + ((bytes(p.ids),) if with_ids else ()))
                    offset += n
                sequence += 1
            names = [f.split()[0] for f in COLUMNS + ["ids binary"] * with_ids]
            kinds = [pa.int64()] * len(COLUMNS) + [pa.binary()] * with_ids
            return pa.record_batch([pa.array([r[i] for r in rows], kind)
                                    for i, kind in enumerate(kinds)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_PIECES):
                some = batch.slice(at, BLOCK_PIECES)
                for doc_id, ids, free in zip(some["doc_id"].to_pylist(),
                                             encode.ids(some["text"].to_pylist()),
                                             some["free"].to_pylist()):
                    n = len(ids) // 4 + 1
                    waiting.append(Piece(doc_id, 0, memoryview(ids + end), min(max(free or 0, 0), n), n))
                yield packed(False)
        yield packed(True)

    return run


COLUMNS = ["doc_id long", "start long", "length long", "ids_crc32 long", "doc_tokens long",
           "sequence_id long", "offset long"]


def pack_documents(docs: DataFrame, definition: str, end_id: int, limits: Limits = Limits(),
                   prompt_tokens: str | None = None, with_ids: bool = True) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack the tokens into sequences.

    ``docs`` needs ``doc_id`` and ``text``; ``definition`` is the tokenizer's
    JSON.  ``prompt_tokens`` names a column with the number of leading tokens
    that bear no loss (null: none); without it all tokens bear loss.  Returns one
    row per piece of a document: where it starts in the document, its length and
    checksum, its sequence and its offset there, and its ``ids`` (little-endian
    unsigned 32-bit integers) unless ``with_ids`` is off.  A null or empty text
    is packed as ``end_id`` alone; rows that repeat a doc_id are all packed.
    """
    session.ship_package(docs.sparkSession)
    free = F.col(prompt_tokens).cast("long") if prompt_tokens else F.lit(0).cast("long")
    return (docs.select(F.col("doc_id").cast("long"), "text", free.alias("free"))
            .mapInArrow(_pack(definition, end_id, limits, with_ids),
                        ", ".join(COLUMNS + ["ids binary"] * with_ids)))
