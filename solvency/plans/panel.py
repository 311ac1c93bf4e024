"""Panel preparation jobs: load, clean, fill, realign defaults, derive ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import dates, labels, ratios
from ..functions.numeric import null_if_zero
from ..operators import cleaning, profiling
from ..schema import IMPUTED_AMOUNTS, PANEL_COLUMNS, RATIO_COLUMNS
from ..sources import tables

# Reference date of company ages.  A fixed date keeps results repeatable.
AGE_AS_OF = dt.date(2025, 1, 1)


def typed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded panel as a lazy projection of the raw scan (cheap to recompute)."""
    return tables.load_panel(spark, data_dir)


def written_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed panel and its quarantine, written once per application."""
    def build():
        kept, quarantine = tables.split_panel(tables.read_table(spark, data_dir, "firm_years"))
        return (session.materialize(kept, "typed_panel"),
                session.materialize(quarantine, "panel_quarantine"))
    return session.memoized(spark, ("written_panel", data_dir), build)


def cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel, written once per application."""
    def build():
        fixed = cleaning.canonicalize_labels(typed_panel(spark, data_dir))
        return session.materialize(
            cleaning.fill_from_history(fixed, IMPUTED_AMOUNTS).select(*PANEL_COLUMNS), "clean_panel")
    return session.memoized(spark, ("clean_panel", data_dir), build)


def with_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(ratios.ratio_columns())


def ratio_panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel with its five ratios: a projection of the written clean panel."""
    return with_ratios(cleaned_panel(spark, data_dir))


# --- jobs -----------------------------------------------------------------

def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed panel rows with a company and a fiscal year (NaN amounts as NULL), written."""
    return written_panel(spark, data_dir)[0]


def load_panel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows set aside by the load for lacking a company or fiscal year, written."""
    return written_panel(spark, data_dir)[1]


def canonicalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row id and the five assessment columns after the fixed spelling corrections."""
    raw = tables.read_table(spark, data_dir, "firm_years")
    cols = list(labels.LABEL_FIXES)
    return cleaning.canonicalize_labels(raw.select("row_id", *cols))


def zero_as_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity, total assets and current liabilities with 0 and NaN as NULL."""
    raw = tables.read_table(spark, data_dir, "firm_years")
    return raw.select("row_id", *[null_if_zero(c).alias(c) for c in IMPUTED_AMOUNTS])


def impute_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three key amounts filled from the company's earlier, else later, rows."""
    p = typed_panel(spark, data_dir).select("row_id", "company_id", "fiscal_year", *IMPUTED_AMOUNTS)
    return cleaning.fill_from_history(p, IMPUTED_AMOUNTS, backward=True)


def forward_fill_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three key amounts filled only from the company's earlier rows."""
    p = typed_panel(spark, data_dir).select("row_id", "company_id", "fiscal_year", *IMPUTED_AMOUNTS)
    return cleaning.fill_from_history(p, IMPUTED_AMOUNTS, backward=False)


def align_default_to_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each defaulting company's flag moved to its last recorded row."""
    p = typed_panel(spark, data_dir).select("row_id", "company_id", "fiscal_year", "is_default")
    return cleaning.align_default_to_last_year(p).select(
        "row_id", "company_id", "fiscal_year", "is_default", "default_flag")


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel: spelling fixed, key amounts imputed, all 28 columns."""
    return cleaned_panel(spark, data_dir)


def last_row_per_company_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One statement per company and fiscal year: the last one in sheet order."""
    p = typed_panel(spark, data_dir)
    return cleaning.last_row_per_key(p, ["company_id", "fiscal_year"], ["row_id"])


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five ratios from the amounts as stored."""
    raw = tables.read_table(spark, data_dir, "firm_years")
    return raw.select("row_id", *[e.alias(n) for n, e in ratios.ratio_columns().items()])


def ratio_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel plus the five ratios from the imputed amounts, written."""
    return session.memoized(spark, ("ratio_panel", data_dir), lambda: session.materialize(
        ratio_panel_table(spark, data_dir), "ratio_panel"))


def company_age_frame(df: DataFrame, as_of=AGE_AS_OF) -> DataFrame:
    return df.select(
        "row_id", "founded_on",
        dates.age_days("founded_on", as_of).alias("age_days"),
        dates.age_years("founded_on", as_of).alias("age"),
    ).withColumn("age_rounded", dates.round_up_from_half("age"))


def company_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company age at 2025-01-01 in days and years, with one-sided rounding."""
    return company_age_frame(cleaned_panel(spark, data_dir))


def experience_band_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The management experience band as a number of years where it allows."""
    raw = tables.read_table(spark, data_dir, "firm_years")
    return raw.select("row_id", "management_experience",
                      labels.label_to_number("management_experience").alias("experience_years"))


def zero_amount_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history of each company that reported a zero key amount in any year."""
    p = typed_panel(spark, data_dir)
    cond = None
    for c in IMPUTED_AMOUNTS:
        term = F.coalesce(F.col(c) == F.lit(0.0), F.lit(False))
        cond = term if cond is None else (cond | term)
    return cleaning.entities_where(p, cond).select(
        "row_id", "company_id", "fiscal_year", *IMPUTED_AMOUNTS)


def default_flag_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company history once per row flagged as a default."""
    p = typed_panel(spark, data_dir)
    return cleaning.flagged_history(
        p, F.col("is_default") == 1,
        {"flag_row_id": "row_id", "flag_fiscal_year": "fiscal_year"},
        ["row_id", "company_id", "fiscal_year", "is_default"])


def negative_equity_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company history, with ratios, once per row with a negative equity ratio."""
    p = ratio_panel_table(spark, data_dir)
    return cleaning.flagged_history(
        p, F.col("equity_ratio") < 0,
        {"flag_row_id": "row_id", "flag_equity_ratio": "equity_ratio"},
        ["row_id", "company_id", "fiscal_year", "equity_ratio", "is_default"])


def ratio_means_by_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each ratio for defaulting and healthy company-years."""
    return profiling.group_means(ratio_panel_table(spark, data_dir), "is_default", RATIO_COLUMNS)
