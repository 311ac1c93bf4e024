"""Raw statement extract: parsing, quarantine and merge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from solvency.plans import extract, extract_sql
from solvency.sources import extract as parser
from solvency.sources import tables
from tests.frames import assert_same_rows, duck

CASES = [
    ("parse_panel_extract", extract.parse_panel_extract, extract_sql.PARSE_PANEL_EXTRACT_SQL),
    ("extract_quarantine", extract.extract_quarantine, extract_sql.EXTRACT_QUARANTINE_SQL),
    ("merge_extract_into_panel", extract.merge_extract_into_panel,
     extract_sql.MERGE_EXTRACT_INTO_PANEL_SQL),
    ("statement_history", extract.statement_history, extract_sql.STATEMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck(d, sql))


def _line(**over):
    vals = {"company_id": "123", "fiscal_year": "2019", "is_default": "0",
            "founded_on": "01/02/1990", "revenue": "1 234 567,89", "net_income": "-12,5",
            "equity": "n.d.", "total_assets": "#N/A", "current_liabilities": "",
            "net_cash": "7", "financial_debt": "0,00", "stock": "1 000",
            "sector": "Santé", "reputation": "", "competition": "x", "info_quality": "y",
            "client_diversity": "a", "supplier_diversity": "b", "social_impact": "c",
            "management_experience": "d", "management_structure": "e", "support": "f",
            "market_position": "g", "legal_form": "SA", "is_listed": "1", "in_group": "0",
            "filed_at": "03/04/2020 10:11:12"}
    vals.update(over)
    return ";".join(vals[c] for c in parser.STATEMENT_COLUMNS)


def test_line_rules(spark):
    # Invented lines covering each rule and each reason.
    lines = [
        ("f", 1, "﻿" + "company_id;fiscal_year;..."),
        ("f", 2, "   "),
        ("f", 3, _line()),
        ("f", 4, _line(founded_on="31/02/1987")),
        ("f", 5, _line(fiscal_year="20l9")),
        ("f", 6, _line(company_id="")),
        ("f", 7, "1;2;3"),
        ("f", 8, _line(revenue="1.234,5")),
        ("f", 9, _line(net_cash="12 EUR")),
        ("f", 10, _line(filed_at="03/04/2020")),
        ("f", 11, _line(is_listed="")),
        ("f", 12, _line(founded_on="")),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    judged = parser.judge_lines(df)
    reasons = {r.line_no: (r.kind, r.reason) for r in judged.collect()}
    assert reasons[1] == ("header", None) and reasons[2] == ("blank", None)
    assert reasons[3] == ("data", None) and reasons[12] == ("data", None)
    assert reasons[4][1] == "bad_value" and reasons[5][1] == "bad_key"
    assert reasons[6][1] == "missing_key" and reasons[7][1] == "field_count"
    assert all(reasons[i][1] == "bad_value" for i in (8, 9, 10, 11))
    row = parser.valid_statements(judged).where(F.col("line_no") == 3).first()
    assert row.revenue == 1234567.89 and row.net_income == -12.5 and row.stock == 1000.0
    assert row.equity is None and row.total_assets is None and row.current_liabilities is None
    assert row.financial_debt == 0.0 and row.reputation is None and row.sector == "Santé"
    assert str(row.founded_on) == "1990-02-01" and str(row.filed_at) == "2020-04-03 10:11:12"


def test_every_data_line_lands_once(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{d}/panel_extract.parquet")
    judged = parser.judge_lines(lines)
    data = judged.where(F.col("kind") == "data").count()
    assert extract.parse_panel_extract(spark, d).count() + extract.extract_quarantine(
        spark, d).count() == data


def test_merge_is_idempotent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    merged = extract.merge_extract_into_panel(spark, d)
    assert merged.select("company_id", "fiscal_year").distinct().count() == merged.count()
    again = extract.upsert_extract(merged, extract.parse_panel_extract(spark, d))
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_last_versions_are_the_merged_statements(spark, sf001):
    from solvency.operators.merge import COMPANY_YEAR, CONTENT_COLUMNS
    last = extract.statement_history(spark, sf001).where(F.col("valid_to").isNull())
    merged = extract.merge_extract_into_panel(spark, sf001)
    columns = [*COMPANY_YEAR, *CONTENT_COLUMNS]
    assert last.count() == merged.count()
    assert last.select(columns).exceptAll(merged.select(columns)).count() == 0


def test_versions_shuffle_the_statements_once(spark, sf001):
    from solvency.operators.merge import statement_versions
    candidates = extract.panel_candidates(tables.load_panel(spark, sf001))
    plan = statement_versions(candidates)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
