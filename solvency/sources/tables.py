"""Typed reads of the panel tables and the panel load with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import nan_to_null
from ..schema import AMOUNT_COLUMNS, EXTRACT_SCHEMA, PANEL_COLUMNS, PANEL_SCHEMA, RATING_REQUEST_SCHEMA

SCHEMAS: dict[str, T.StructType] = {
    "firm_years": PANEL_SCHEMA,
    "panel_extract": EXTRACT_SCHEMA,
    "rating_requests": RATING_REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    if fmt == "csv":
        return reader.option("header", True).csv(f"{data_dir.rstrip('/')}/{name}.csv")
    raise ValueError(f"unsupported format {fmt!r}")


def split_panel(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(panel, quarantine) from raw panel rows.

    Amount NaNs become NULL.  Rows without a company or fiscal year go to the
    quarantine with ``reason = 'missing_key'``; every other row, repeats
    included, is kept unchanged.
    """
    typed = raw.withColumns({c: nan_to_null(c) for c in AMOUNT_COLUMNS}).select(*PANEL_COLUMNS)
    has_key = F.col("company_id").isNotNull() & F.col("fiscal_year").isNotNull()
    panel = typed.where(has_key)
    quarantine = typed.where(~has_key).withColumn("reason", F.lit("missing_key"))
    return panel, quarantine


def load_panel(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The typed panel: declared schema, NaN amounts as NULL, keyless rows set aside."""
    return split_panel(read_table(spark, data_dir, "firm_years", fmt))[0]


def panel_quarantine(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw panel rows lacking a company or fiscal year, with their reason."""
    return split_panel(read_table(spark, data_dir, "firm_years", fmt))[1]
