"""Jobs over the raw statement extract: parse, quarantine, and merge into the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators.merge import latest_per_key, statement_versions
from ..schema import STATEMENT_COLUMNS
from ..sources import extract, tables
from . import panel


def judged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.judge_lines(tables.read_table(spark, data_dir, "panel_extract"))


def written_extract(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid statements and quarantined lines of the extract, written once per application."""
    def build():
        judged = judged_lines(spark, data_dir).persist()
        try:
            return (session.materialize(extract.valid_statements(judged), "parsed_extract"),
                    session.materialize(extract.quarantined_lines(judged), "extract_quarantine"))
        finally:
            if session.checkpoint_root(spark) is not None:
                judged.unpersist()
    return session.memoized(spark, ("written_extract", data_dir), build)


def parsed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_extract(spark, data_dir)[0]


def parse_panel_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed company-year rows of every valid data line of the received files."""
    return parsed_extract(spark, data_dir)


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received data lines failing validation, with the first reason."""
    return written_extract(spark, data_dir)[1]


def panel_candidates(panel_rows: DataFrame) -> DataFrame:
    """Panel rows in the merged-table layout."""
    return panel_rows.select(*STATEMENT_COLUMNS, F.lit("panel").alias("source"), "row_id",
                             F.lit(None).cast("string").alias("file_name"),
                             F.lit(None).cast("int").alias("line_no"))


def extract_candidates(extract_rows: DataFrame) -> DataFrame:
    """Extract statements in the merged-table layout."""
    return extract_rows.select(*STATEMENT_COLUMNS, F.lit("extract").alias("source"),
                               F.lit(None).cast("long").alias("row_id"), "file_name", "line_no")


def upsert_extract(current: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Upsert extract statements into a merged table: latest filing per company-year wins.

    ``current`` has the merged-table layout; running it again with the same
    extract rows on its own output changes nothing.
    """
    return latest_per_key(current.unionByName(extract_candidates(extract_rows)))


def merge_statements(panel_rows: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """One statement per company-year, the most recently filed, from panel and extract."""
    return upsert_extract(panel_candidates(panel_rows), extract_rows)


def merge_extract_into_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with valid extract statements upserted, latest filing per company-year."""
    merged = merge_statements(panel.typed_panel(spark, data_dir), parsed_extract(spark, data_dir))
    return session.memoized(spark, ("merged_panel", data_dir),
                            lambda: session.materialize(merged, "merged_panel"))


def statement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each statement in panel and extract with its period of validity, written.

    A past rating can be reproduced from the versions in force at its date.
    """
    candidates = panel_candidates(panel.typed_panel(spark, data_dir)).unionByName(
        extract_candidates(parsed_extract(spark, data_dir)))
    return session.memoized(spark, ("statement_history", data_dir), lambda: session.materialize(
        statement_versions(candidates), "statement_history"))
