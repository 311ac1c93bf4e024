"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvency import session


def find(parent: dict, x: int) -> int:
    """Root of ``x``, shortening the path to it on the way."""
    root = x
    while (up := parent.get(root, root)) != root:
        root = up
    while x != root:
        parent[x], x = root, parent.get(x, x)
    return root


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of one partition: each node points to its least known node."""
    parent: dict[int, int] = {}
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = find(parent, a), find(parent, b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    if nodes:
        yield pa.record_batch({"a": pa.array(nodes, pa.int64()),
                               "b": pa.array([find(parent, x) for x in nodes], pa.int64())})


def _star_round(edges: DataFrame) -> DataFrame:
    """Link every neighbour to the least one, first the greater and then the lesser neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (both.where("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a != b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``edges`` has long columns ``a`` and ``b``; their order, repeated edges and
    loops do not matter, and edges with a null end are ignored.  Returns ``node``
    and ``component`` for each node whose component is not itself.  Each
    partition first shrinks its edges to a forest by union-find; rounds of star
    contraction, each written to the checkpoint folder, then join the forests.
    No task or driver ever holds a whole component.
    """
    session.ship_package(edges.sparkSession)
    edges = session.materialize(
        edges.where("a != b").select("a", "b").mapInArrow(_forest, "a long, b long")
        .where("a != b"), "forest")
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
        edges = session.materialize(_star_round(edges), "stars")
