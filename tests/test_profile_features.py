"""Data-checking and feature jobs against their DuckDB reference SQL, plus properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from solvency.plans import features, features_sql, profile, profile_sql
from tests.frames import assert_same_rows, duck

CASES = [
    ("zero_counts", profile.zero_counts, profile_sql.ZERO_COUNTS_SQL),
    ("panel_quality_report", profile.panel_quality_report, profile_sql.PANEL_QUALITY_REPORT_SQL),
    ("category_levels", profile.category_levels, profile_sql.CATEGORY_LEVELS_SQL),
    ("amount_box_stats", profile.amount_box_stats, profile_sql.AMOUNT_BOX_STATS_SQL),
    ("category_default_counts", profile.category_default_counts,
     profile_sql.CATEGORY_DEFAULT_COUNTS_SQL),
    ("ratio_describe", profile.ratio_describe, profile_sql.RATIO_DESCRIBE_SQL),
    ("margin_threshold_counts", profile.margin_threshold_counts,
     profile_sql.MARGIN_THRESHOLD_COUNTS_SQL),
    ("default_ratio_histograms", profile.default_ratio_histograms,
     profile_sql.DEFAULT_RATIO_HISTOGRAMS_SQL),
    ("default_rate_by_year", profile.default_rate_by_year, profile_sql.DEFAULT_RATE_BY_YEAR_SQL),
    ("ratio_bin_edges", features.ratio_bin_edges, features_sql.RATIO_BIN_EDGES_SQL),
    ("ratio_quintile_codes", features.ratio_quintile_codes, features_sql.RATIO_QUINTILE_CODES_SQL),
    ("category_label_codes", features.category_label_codes, features_sql.CATEGORY_LABEL_CODES_SQL),
    ("sector_one_hot", features.sector_one_hot, features_sql.SECTOR_ONE_HOT_SQL),
    ("woe_table", features.woe_table, features_sql.WOE_TABLE_SQL),
    ("feature_information_values", features.feature_information_values,
     features_sql.FEATURE_INFORMATION_VALUES_SQL),
    ("information_values", features.information_values, features_sql.INFORMATION_VALUES_SQL),
    ("bin_code_histograms", features.bin_code_histograms, features_sql.BIN_CODE_HISTOGRAMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck(d, sql), tol=1e-7)


def _ranks_ok(values, v, p, n, err=0.001):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= p * n + err * n and at_or_below >= p * n - err * n


def test_approx_edges_within_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    from solvency.plans import panel
    rp = panel.ratio_panel(spark, d).select("net_margin", "roa").toPandas()
    got = features.ratio_bin_edges_approx(spark, d).toPandas()
    for r in ["net_margin", "roa"]:
        vals = sorted(rp[r].dropna().tolist())
        edges = got[got.ratio == r].sort_values("edge_index").edge.tolist()
        assert edges[0] == vals[0] and edges[-1] == vals[-1]
        for e, p in zip(edges[1:-1], [0.2, 0.4, 0.6, 0.8]):
            assert _ranks_ok(vals, e, p, len(vals))


def test_approx_box_stats_consistent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(f"{d}/firm_years.parquet").select("revenue", "equity").toPandas()
    got = profile.amount_box_stats_approx(spark, d).toPandas().set_index("column_name")
    for c in ["revenue", "equity"]:
        vals = sorted(raw[c].dropna().tolist())
        row = got.loc[c]
        assert row.value_count == len(vals)
        for p, q in [(0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])]:
            assert _ranks_ok(vals, q, p, len(vals))
        iqr = row.q3 - row.q1
        lo, hi = row.q1 - 1.5 * iqr, row.q3 + 1.5 * iqr
        assert row.lower_whisker == min(v for v in vals if v >= lo)
        assert row.upper_whisker == max(v for v in vals if v <= hi)
        assert row.outliers == sum(1 for v in vals if v < lo or v > hi)


def test_small_statistics(spark):
    from solvency.operators import features as ops, profiling
    # made-up values with one outlier
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]], "x double")
    box = profiling.box_stats(df, ["x"]).first()
    assert (box.q1, box.median, box.q3) == (3.25, 5.5, 7.75)
    assert (box.lower_whisker, box.upper_whisker, box.outliers) == (1.0, 9.0, 1)
    desc = profiling.describe(df, ["x"]).first()
    assert desc.mean == 14.5 and abs(desc.std - 30.152391) < 1e-6
    hist = profiling.equal_width_histograms(df, ["x"], 5).orderBy("bin").collect()
    assert [r.row_count for r in hist] == [9, 0, 0, 0, 1]
    edges = ops.quantile_edges(df, ["x"])["x"]
    assert [round(e, 9) for e in edges[1:-1]] == [2.8, 4.6, 6.4, 8.2]
    tied = spark.createDataFrame([(float(x),) for x in [0, 0, 0, 0, 0, 0, 1, 2, 3, 4]], "x double")
    e2 = ops.quantile_edges(tied, ["x"])["x"]
    assert [round(e, 9) for e in e2[1:-1]] == [0.4, 2.2]
    codes = tied.select(ops.bin_code("x", e2).alias("c")).groupBy("c").count().orderBy("c")
    assert [r["count"] for r in codes.collect()] == [6, 2, 2]


def test_small_woe(spark):
    from solvency.operators import features as ops
    # made-up levels and targets
    rows = ([("A", 1)] * 3 + [("A", 0)] + [("B", 1)] + [("B", 0)] * 3 + [("C", 0)] * 2
            + [(None, 1), (None, 0)])
    df = spark.createDataFrame(rows, "level string, target int")
    woe = {r.level: r for r in ops.woe_levels(df, ["level"], "target", {"level": True}).collect()}
    assert abs(woe["A"].woe - 1.435085) < 1e-6 and abs(woe["A"].iv - 0.656039) < 1e-6
    assert woe["C"].woe is None and woe["C"].iv == 0.0
    assert abs(woe[None].woe - 0.336472) < 1e-6
    total = ops.information_values(ops.woe_levels(df, ["level"], "target", {"level": True}))
    assert abs(total.first().iv - 0.849469) < 1e-6
    numeric = ops.information_values(ops.woe_levels(df, ["level"], "target", {"level": False}))
    assert abs(numeric.first().iv - 0.830242) < 1e-6


def test_exact_quantiles_with_narrowing(spark):
    from solvency.operators import quantiles
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).cast("double").alias("x"))
    got = quantiles.order_statistics(df, {"x": {0, 1234, 4999}}, collect_limit=10)
    assert got == {("x", 0): 0.0, ("x", 1234): 1234.0, ("x", 4999): 4999.0}


def test_ranking_values_equal_sums_over_all_levels(spark):
    from solvency.operators import features as ops
    df = spark.range(2000).select(
        "id", (F.col("id") % 40 == 0).cast("int").alias("y"), (F.col("id") % 7).cast("double").alias("a"),
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("t"), F.col("id") % 11)).alias("b"),
        F.lit(None).cast("int").alias("without_level"))
    names, nulls = ["id", "a", "b", "without_level"], {"b": True}
    expected = {r.feature: r.iv for r in ops.information_values(ops.woe_levels(df, names, "y", nulls)).collect()}
    assert set(expected) == {"id", "a", "b"} and expected["id"] == 0
    for bits in (64, ops.FILTER_BITS):  # in a small filter most levels share a bit
        got = {r.feature: r.iv for r in ops.ranking_values(df, names, "y", nulls, bits).collect()}
        assert got == pytest.approx(expected)
    assert ops.ranking_values(df.where("id < 0"), names, "y", nulls).count() == 0
