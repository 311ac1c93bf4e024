"""Streaming intake on small invented files: equals the batch judgement and upsert."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from solvency.operators.merge import latest_per_key
from solvency.sources import extract
from solvency.streaming import intake


def _line(company, year, filed, revenue="1 000,50"):
    fields = {c: "" for c in extract.STATEMENT_COLUMNS}
    fields.update(company_id=str(company), fiscal_year=str(year), is_default="0",
                  revenue=revenue, is_listed="0", in_group="1", sector="Commerce",
                  filed_at=filed)
    return ";".join(fields[c] for c in extract.STATEMENT_COLUMNS)


def test_intake_matches_batch(spark):
    # made-up statement files: a restatement, a resent line, a bad line and a header
    header = "company_id;fiscal_year;..."
    files = {
        "a.csv": [header, _line(1, 2020, "01/02/2021 10:00:00"),
                  _line(2, 2020, "01/02/2021 10:00:00"), "1;2;3"],
        "b.csv": [header, _line(1, 2020, "05/03/2021 09:00:00", "2 000,00"),
                  _line(2, 2020, "01/02/2021 10:00:00"), ""],
        "c.csv": [_line(3, 2019, "31/02/2020 10:00:00"), _line(3, 2019, "01/03/2020 10:00:00")],
    }
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, lines in files.items():
        rows = [(name, i + 1, text) for i, text in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, line_no int, line string") \
            .coalesce(1).write.parquet(f"{root}/incoming/{name}")
    paths = intake.IntakePaths(f"{root}/incoming/*", f"{root}/out", f"{root}/ck")
    intake.run_until_caught_up(spark, paths, files_per_batch=1)
    got = {(r.company_id, r.fiscal_year): r for r in intake.read_result(spark, paths).collect()}
    assert set(got) == {(1, 2020), (2, 2020), (3, 2019)}
    assert got[(1, 2020)].revenue == 2000.0 and got[(1, 2020)].file_name == "b.csv"
    assert got[(2, 2020)].file_name == "a.csv"
    q = {(r.file_name, r.line_no): r.reason for r in intake.read_quarantine(spark, paths).collect()}
    assert q == {("a.csv", 4): "field_count", ("c.csv", 1): "bad_value"}
    all_lines = spark.read.parquet(f"{root}/incoming/*")
    judged = extract.judge_lines(all_lines)
    batch = latest_per_key(extract.valid_statements(judged).withColumn(
        "source", F.lit("extract")).withColumn("row_id", F.lit(None).cast("long")))
    assert batch.select(*intake.RESULT_COLUMNS).exceptAll(
        intake.read_result(spark, paths)).count() == 0
