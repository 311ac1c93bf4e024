"""Chunked scans equal their single-pass definitions and ignore partitioning."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from solvency.operators import scan


def test_running_sums_match_pandas(spark):
    rnd = random.Random(5)
    # made-up keys and values; keys are unique within each group
    rows = [(g, float(k), float(rnd.randint(-5, 5)))
            for g in range(3) for k in rnd.sample(range(500), 200)]
    df = spark.createDataFrame(rows, "g int, k double, v double").repartition(7)
    bounds = scan.block_boundaries(df, "k", 6)
    assert len(bounds) >= 3
    for desc in (False, True):
        got = scan.running_sums(df, ["v"], "k", bounds, descending=desc, partition_by=["g"]) \
            .toPandas().sort_values(["g", "k"])
        ref = pd.DataFrame(rows, columns=["g", "k", "v"]).sort_values(["g", "k"],
                                                                     ascending=[True, not desc])
        ref["cum_v"] = ref.groupby("g")["v"].cumsum()
        ref = ref.sort_values(["g", "k"])
        assert np.allclose(got["cum_v"].to_numpy(), ref["cum_v"].to_numpy())


def test_carry_fill_matches_pandas_and_ignores_partitioning(spark):
    rnd = random.Random(9)
    # made-up entity histories with gaps
    rows = []
    rid = 0
    for e in range(20):
        for y in range(2000, 2000 + rnd.randint(1, 12)):
            for _ in range(rnd.randint(1, 3)):
                rid += 1
                rows.append((rid, e, y, None if rnd.random() < 0.5 else float(rnd.randint(1, 9))))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "row_id long, e long, y int, v double")
    ref = pd.DataFrame(rows, columns=["row_id", "e", "y", "v"]).sort_values(["e", "y", "row_id"])
    ref["f"] = ref.groupby("e")["v"].ffill()
    ref["fb"] = ref.groupby("e")["f"].bfill()
    for parts, chunk in [(1, 1), (5, 3), (3, 1000)]:
        d = df.repartition(parts)
        got = scan.carry_fill(d, ["v"], ["e"], ["y", "row_id"],
                              chunk_by=[F.col("y"), F.floor(F.col("row_id") / chunk)],
                              backward=True).toPandas().set_index("row_id")["v"]
        exp = ref.set_index("row_id")["fb"]
        assert got.sort_index().equals(exp.sort_index()) or np.allclose(
            got.sort_index().fillna(-1).to_numpy(), exp.sort_index().fillna(-1).to_numpy())
        fwd = scan.carry_fill(d, ["v"], ["e"], ["y", "row_id"],
                              chunk_by=[F.col("y"), F.floor(F.col("row_id") / chunk)]) \
            .toPandas().set_index("row_id")["v"].sort_index()
        assert np.allclose(fwd.fillna(-1).to_numpy(),
                           ref.set_index("row_id")["f"].sort_index().fillna(-1).to_numpy())


def test_chunked_row_number(spark):
    rnd = random.Random(4)
    # made-up partitions of very different sizes
    rows = [(i, rnd.choice([0, 0, 0, 1, 2])) for i in rnd.sample(range(10_000), 600)]
    df = spark.createDataFrame(rows, "id long, g int")
    got = scan.chunked_row_number(df, ["g"], "id", chunk_rows=97).toPandas()
    ref = pd.DataFrame(rows, columns=["id", "g"]).sort_values(["g", "id"])
    ref["row_number"] = ref.groupby("g").cumcount() + 1
    m = got.merge(ref, on=["id", "g"])
    assert len(m) == len(rows) and (m.row_number_x == m.row_number_y).all()


def test_asof_values_match_brute_force(spark):
    from solvency.operators import survival
    rnd = random.Random(11)
    # made-up step function and query points, some equal to table keys
    table = [(float(k), float(rnd.randint(0, 100))) for k in sorted(rnd.sample(range(200), 40))]
    queries = [(float(rnd.randint(-5, 210)),) for _ in range(120)] + [(table[3][0],)]
    t = spark.createDataFrame(table, "duration double, h double")
    q = spark.createDataFrame(queries, "t double")
    got = {r.t: r.h for r in survival.asof_values(q, "t", t, "duration", "h", n_blocks=5).collect()}
    for (x,) in queries:
        below = [h for k, h in table if k <= x]
        assert got[x] == (below[-1] if below else None)


def test_fill_of_a_hot_entity_and_of_rows_without_one(spark):
    rnd = random.Random(3)
    # made-up histories: entity 1 holds most rows, and some rows have no entity
    rows = [(i, 1 if i < 300 else None if i < 320 else i % 90, 2000 + rnd.randint(0, 9),
             float(i) if rnd.random() < 0.05 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "row_id long, e long, y int, v double")
    assert list(scan.key_shares(df, "e", 8)) == [1]
    ref = pd.DataFrame(rows, columns=["row_id", "e", "y", "v"]).sort_values(["y", "row_id"])
    ref["v"] = ref.groupby("e", dropna=False)["v"].ffill()
    ref["v"] = ref.groupby("e", dropna=False)["v"].bfill()
    got = scan.carry_fill(df, ["v"], ["e"], ["y", "row_id"], [F.col("y"), F.floor(F.col("row_id") / 7)],
                          backward=True).toPandas()
    pd.testing.assert_series_equal(got.set_index("row_id")["v"].sort_index(),
                                   ref.set_index("row_id")["v"].sort_index())


def test_fill_without_hot_entities_shuffles_once(spark):
    df = spark.range(1000).select(F.col("id").alias("row_id"), (F.col("id") % 100).alias("e"),
                                  F.when(F.col("id") % 3 == 0, F.col("id")).alias("v"))
    filled = scan.carry_fill(df, ["v"], ["e"], ["row_id"], [F.floor(F.col("row_id") / 7)], backward=True)
    assert filled._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
