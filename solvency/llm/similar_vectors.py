"""Groups of near-identical embeddings by an exact metric range join.

On unit vectors a cosine threshold is a radius.  Pivots cut the space into cells:
a vector lives in the cell of its nearest pivot and is also copied to each cell
whose border lies within the radius, so all its partners meet it at home and
cells are joined independently.  A cell with many vectors is joined in pairs of
blocks, so no task grows with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency import session
from solvency.llm.components import connected_components

BLOCK_ROWS = 2048
MOST_PIVOTS = 256
_CELL = ["label", "size", "cell"]


def home_and_borders(unit: np.ndarray, pivots: np.ndarray, radius: float) -> np.ndarray:
    """Which cells each vector belongs to: 2 at home, 1 where a partner may live, else 0."""
    squared = np.maximum(2 - 2 * unit @ pivots.T, 0)
    home = squared.argmin(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    # Distance to the border between the two cells, by the triangle inequality in its tight form.
    to_border = (squared - squared.min(axis=1)[:, None]) / np.maximum(2 * apart, 1e-12)
    cells = (to_border <= radius + 1e-9).astype(np.int8)
    cells[np.arange(len(unit)), home] = 2
    return cells


def _placed(pivots: dict[int, np.ndarray], radius: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                flat = some["vector"].flatten().to_numpy().reshape(-1, size)
                unit = flat / np.abs(flat).max(axis=1)[:, None]  # keeps squares finite
                unit /= np.sqrt((unit ** 2).sum(axis=1))[:, None]
                centres = pivots.get(int(size))
                cells = home_and_borders(unit, centres, radius) if centres is not None \
                    else np.full((len(unit), 1), 2, np.int8)
                row, cell = np.nonzero(cells)
                rows = pa.array(row)
                yield pa.record_batch({
                    "id": some["id"].take(rows), "label": some["label"].take(rows),
                    "size": some["size"].take(rows), "cell": pa.array(cell.astype(np.int32)),
                    "home": pa.array(cells[row, cell] == 2),
                    "unit": pa.array([unit[r].tobytes() for r in row], pa.binary())})

    return run


def _forest(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[list, list]:
    """Edges that join the same rows and columns as the true cells of ``near`` do."""
    a, b = [], []
    open_rows = near.any(axis=1)
    while open_rows.any():
        first = int(open_rows.argmax())
        rows = np.zeros(len(left), bool)
        rows[first] = True
        new, columns = rows.copy(), np.zeros(len(right), bool)
        while new.any():
            reached = near[new].any(axis=0) & ~columns
            columns |= reached
            new = near[:, reached].any(axis=1) & ~rows if reached.any() else np.zeros_like(rows)
            rows |= new
        open_rows &= ~rows
        members = np.concatenate([left[rows], right[columns]])
        a += [left[first]] * len(members)
        b += members.tolist()
    return a, b


def _joined(threshold: float):
    """Links of one pair of blocks: a count per vector at home, and edges that span the groups."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        unit = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
        block = table["block"].to_numpy()
        lefts = np.flatnonzero(table["home"].to_numpy() & (block == table["i"][0].as_py()))
        rights = np.flatnonzero(block == table["j"][0].as_py())
        near = unit[lefts] @ unit[rights].T >= threshold
        near &= ids[lefts][:, None] != ids[rights]
        counts = near.sum(axis=1)
        a, b = _forest(near, ids[lefts], ids[rights])
        linked = np.flatnonzero(counts)
        return pa.table({
            "a": pa.array(np.concatenate([ids[lefts][linked], np.array(a, np.int64)])),
            "b": pa.array([None] * len(linked) + b, pa.int64()),
            "n": pa.array(np.concatenate([counts[linked], np.zeros(len(a), np.int64)]))})

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, reaches ``threshold``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Returns one row per
    row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable over links, itself included) and ``kept`` (the
    vector is the one of its group that stays).  A vector links with nothing if it
    is null, empty or zero, holds a null or non-finite component, or has no label
    or vec_id.  Vectors of different length never link; rows that repeat a vec_id
    count as one vector.
    """
    spark = vectors.sparkSession
    session.ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (rows.where("id is not null and label is not null and size(vector) > 0").where(~bad)
              .where(F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"])
              .withColumn("size", F.size("vector")))
    usable = session.materialize(usable, "vectors")
    largest = usable.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    n_pivots = min(MOST_PIVOTS, math.ceil(largest / BLOCK_ROWS))
    pivots: dict[int, list] = {}
    for r in usable.orderBy(F.xxhash64("id")).limit(n_pivots).collect():
        v = np.array(r.vector) / np.abs(r.vector).max()
        pivots.setdefault(r.size, []).append(v / np.linalg.norm(v))
    radius = math.sqrt(max(2 - 2 * threshold, 0))
    placed = session.materialize(usable.mapInArrow(
        _placed({k: np.array(v) for k, v in pivots.items()}, radius),
        "id long, label string, size int, cell int, home boolean, unit binary"), "cells")

    n_blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    cells = placed.groupBy(_CELL).agg(F.count("*").alias("rows"))
    others = F.sequence(F.lit(0), n_blocks - 1)
    tasks = F.array_distinct(F.concat(
        F.transform(others, lambda i: F.struct(i.alias("i"), F.col("block").alias("j"))),
        F.when(F.col("home"), F.transform(
            others, lambda j: F.struct(F.col("block").alias("i"), j.alias("j"))))
        .otherwise(F.array().cast("array<struct<i: int, j: int>>"))))
    found = session.materialize(
        placed.join(cells, _CELL).withColumn("block", F.pmod(F.xxhash64("id"), n_blocks).cast("int"))
        .select("*", F.inline(tasks)).select(*_CELL, "i", "j", "id", "home", "block", "unit")
        .groupBy(*_CELL, "i", "j").applyInArrow(_joined(threshold), "a long, b long, n long"),
        "vector_links")
    links = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.where("b is not null")).withColumnRenamed("node", "id")
    return (rows.select("id").join(links, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
