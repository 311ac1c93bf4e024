"""Panel preparation jobs against their DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from solvency.plans import panel, panel_sql
from tests.frames import assert_same_rows, duck

CASES = [
    ("load_panel", panel.load_panel, panel_sql.LOAD_PANEL_SQL),
    ("canonicalize_labels", panel.canonicalize_labels, panel_sql.CANONICALIZE_LABELS_SQL),
    ("zero_as_missing", panel.zero_as_missing, panel_sql.ZERO_AS_MISSING_SQL),
    ("impute_amounts", panel.impute_amounts, panel_sql.IMPUTE_AMOUNTS_SQL),
    ("forward_fill_amounts", panel.forward_fill_amounts, panel_sql.FORWARD_FILL_AMOUNTS_SQL),
    ("align_default_to_last_year", panel.align_default_to_last_year,
     panel_sql.ALIGN_DEFAULT_TO_LAST_YEAR_SQL),
    ("clean_panel", panel.clean_panel, panel_sql.CLEAN_PANEL_SQL),
    ("last_row_per_company_year", panel.last_row_per_company_year,
     panel_sql.LAST_ROW_PER_COMPANY_YEAR_SQL),
    ("financial_ratios", panel.financial_ratios, panel_sql.FINANCIAL_RATIOS_SQL),
    ("ratio_panel", panel.ratio_panel, panel_sql.RATIO_PANEL_SQL),
    ("company_age", panel.company_age, panel_sql.COMPANY_AGE_SQL),
    ("experience_band_years", panel.experience_band_years, panel_sql.EXPERIENCE_BAND_YEARS_SQL),
    ("zero_amount_histories", panel.zero_amount_histories, panel_sql.ZERO_AMOUNT_HISTORIES_SQL),
    ("default_flag_histories", panel.default_flag_histories, panel_sql.DEFAULT_FLAG_HISTORIES_SQL),
    ("negative_equity_histories", panel.negative_equity_histories,
     panel_sql.NEGATIVE_EQUITY_HISTORIES_SQL),
    ("ratio_means_by_default", panel.ratio_means_by_default, panel_sql.RATIO_MEANS_BY_DEFAULT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck(d, sql))


def test_load_panel_quarantine_accounts_for_every_row(spark, data_root):
    d = os.path.join(data_root, "odd")
    raw = spark.read.parquet(f"{d}/firm_years.parquet").count()
    kept = panel.load_panel(spark, d).count()
    q = panel.load_panel_quarantine(spark, d)
    assert kept + q.count() == raw
    assert q.where(F.col("reason") != "missing_key").count() == 0


def test_small_fill_case(spark):
    # Hand-made history: zeros and nulls stand for unknown equity.
    from solvency.operators import cleaning
    rows = [(1, 1, 2018, 0.0), (2, 1, 2019, 50.0), (3, 1, 2020, 0.0), (4, 1, 2021, 70.0),
            (5, 2, 2019, 0.0), (6, 2, 2020, None), (7, 3, 2020, -20.0), (8, 3, 2020, 0.0),
            (9, 4, 2021, 10.0)]
    df = spark.createDataFrame(rows, "row_id long, company_id long, fiscal_year int, equity double")
    got = {r.row_id: r.equity for r in cleaning.fill_from_history(df, ["equity"]).collect()}
    assert got == {1: 50.0, 2: 50.0, 3: 50.0, 4: 70.0, 5: None, 6: None, 7: -20.0, 8: -20.0,
                   9: 10.0}
    # Tiny chunks force the carry across chunk boundaries.
    got2 = {r.row_id: r.equity
            for r in cleaning.fill_from_history(df, ["equity"], chunk_rows=1).collect()}
    assert got2 == got
    fwd = {r.row_id: r.equity
           for r in cleaning.fill_from_history(df, ["equity"], backward=False, chunk_rows=2).collect()}
    assert fwd[1] is None and fwd[3] == 50.0 and fwd[5] is None


def test_fill_is_idempotent(spark, data_root):
    from solvency.operators import cleaning
    d = os.path.join(data_root, "odd")
    once = panel.impute_amounts(spark, d)
    twice = cleaning.fill_from_history(once, ["equity", "total_assets", "current_liabilities"])
    assert once.exceptAll(twice).count() == 0


def test_small_flags_and_histories(spark):
    # Hand-made panel: four companies, repeated company-years, zeros for unknown equity.
    from solvency.operators import cleaning
    rows = [(1, 1, 2018, 0, 0.0), (2, 1, 2019, 1, 50.0), (3, 1, 2020, 0, 0.0),
            (4, 1, 2021, 0, 70.0), (5, 2, 2019, 0, 0.0), (6, 2, 2020, 0, None),
            (7, 3, 2020, 1, -20.0), (8, 3, 2020, 0, 0.0), (9, 4, 2021, 1, 10.0)]
    df = spark.createDataFrame(
        rows, "row_id long, company_id long, fiscal_year int, is_default int, equity double")
    flags = {r.row_id: r.default_flag for r in cleaning.align_default_to_last_year(df).collect()}
    assert flags == {1: 0, 2: 0, 3: 0, 4: 1, 5: 0, 6: 0, 7: 0, 8: 1, 9: 1}
    last = cleaning.last_row_per_key(df, ["company_id", "fiscal_year"], ["row_id"])
    assert sorted(r.row_id for r in last.collect()) == [1, 2, 3, 4, 5, 6, 8, 9]
    zero = cleaning.entities_where(df, F.coalesce(F.col("equity") == 0, F.lit(False)))
    assert sorted(r.row_id for r in zero.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    hist = cleaning.flagged_history(df, F.col("is_default") == 1, {"flag_row_id": "row_id"},
                                    ["row_id", "company_id"])
    assert hist.count() == 7


def test_history_of_a_hot_company_is_joined_in_parts(spark):
    from solvency.operators import cleaning, scan
    df = spark.range(400).select(
        F.col("id").alias("row_id"), F.when(F.col("id") < 300, 1).when(F.col("id") < 395, F.col("id")).alias("company_id"),
        (F.col("id") % 50 == 0).alias("flagged"))
    assert scan.key_shares(df, "company_id", 8) == {1: 7}
    got = cleaning.flagged_history(df, F.col("flagged"), {"flag_row_id": "row_id"}, ["row_id", "company_id"])
    rows = [tuple(r) for r in df.collect()]
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        (f[0], h[0], h[1]) for f in rows if f[2] for h in rows if h[1] is not None and h[1] == f[1])
