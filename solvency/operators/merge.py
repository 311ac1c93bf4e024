"""Upsert of statements: keep the most recently filed statement per company-year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import STATEMENT_COLUMNS

COMPANY_YEAR = ["company_id", "fiscal_year"]
# What a statement says, without whose it is and when it was filed.
CONTENT_COLUMNS = [c for c in STATEMENT_COLUMNS if c not in (*COMPANY_YEAR, "filed_at")]


def filing_priority() -> Column:
    """Ordering key, smallest first: latest filing, then panel rows, then highest row id,
    then the smallest (file_name, line_no)."""
    return F.struct(
        (-F.unix_micros(F.col("filed_at"))).alias("a"),
        F.when(F.col("source") == "panel", 0).otherwise(1).alias("b"),
        (-F.coalesce(F.col("row_id"), F.lit(0))).alias("c"),
        F.coalesce(F.col("file_name"), F.lit("")).alias("d"),
        F.coalesce(F.col("line_no"), F.lit(0)).alias("e"))


def latest_per_key(candidates: DataFrame, keys: Sequence[str] = ("company_id", "fiscal_year")
                   ) -> DataFrame:
    """One candidate per key, the first by ``filing_priority``.

    A single aggregation with map-side partial reduction: a key holding many
    candidates (one company filing many statements) costs one row per map task.
    """
    cols = candidates.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), filing_priority())
    return candidates.groupBy(*keys).agg(best.alias("_r")).select("_r.*").select(*cols)


def statement_versions(candidates: DataFrame) -> DataFrame:
    """Every version of each company-year's statement, with the period in which it was in force.

    A filing is a new version when its content differs from the filing before it;
    of several filings at one time the first by ``filing_priority`` counts.  A
    version holds from ``valid_from`` until ``valid_to``, which is null for the last.
    Candidates need a company, a year and a filing time.

    The wide candidates are shuffled and sorted once, by company-year and filing
    time; all comparisons then read neighbouring rows.
    """
    order = [*COMPANY_YEAR, "filed_at"]
    at_one_time = Window.partitionBy(*order).orderBy(filing_priority())
    by_time = Window.partitionBy(*COMPANY_YEAR).orderBy("filed_at")
    filings = candidates.repartition(*COMPANY_YEAR).withColumn(
        "_place", F.row_number().over(at_one_time)).where("_place = 1")
    content = F.struct(*CONTENT_COLUMNS)
    versions = filings.withColumn("_earlier", F.lag(content).over(by_time)).where(
        ~content.eqNullSafe(F.col("_earlier")))
    return versions.select(
        *COMPANY_YEAR, F.row_number().over(by_time).alias("version"), F.col("filed_at").alias("valid_from"),
        F.lead("filed_at").over(by_time).alias("valid_to"), "source", *CONTENT_COLUMNS)
