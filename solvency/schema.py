"""Declared schemas and column groups of the company-year panel."""

from __future__ import annotations

from pyspark.sql import types as T

# Panel columns in table order, with their Spark types.
PANEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("row_id", T.LongType()),
    ("company_id", T.LongType()),
    ("fiscal_year", T.IntegerType()),
    ("is_default", T.IntegerType()),
    ("founded_on", T.DateType()),
    ("revenue", T.DoubleType()),
    ("net_income", T.DoubleType()),
    ("equity", T.DoubleType()),
    ("total_assets", T.DoubleType()),
    ("current_liabilities", T.DoubleType()),
    ("net_cash", T.DoubleType()),
    ("financial_debt", T.DoubleType()),
    ("stock", T.DoubleType()),
    ("sector", T.StringType()),
    ("reputation", T.StringType()),
    ("competition", T.StringType()),
    ("info_quality", T.StringType()),
    ("client_diversity", T.StringType()),
    ("supplier_diversity", T.StringType()),
    ("social_impact", T.StringType()),
    ("management_experience", T.StringType()),
    ("management_structure", T.StringType()),
    ("support", T.StringType()),
    ("market_position", T.StringType()),
    ("legal_form", T.StringType()),
    ("is_listed", T.IntegerType()),
    ("in_group", T.IntegerType()),
    ("filed_at", T.TimestampType()),
]

PANEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PANEL_FIELDS])
PANEL_COLUMNS = [n for n, _ in PANEL_FIELDS]
# The 27 statement fields, i.e. the panel without its sheet row number.
STATEMENT_COLUMNS = PANEL_COLUMNS[1:]

AMOUNT_COLUMNS = [n for n, t in PANEL_FIELDS if isinstance(t, T.DoubleType)]
# Amounts where 0 is entered for "unknown" and which are filled from the
# company's other years.
IMPUTED_AMOUNTS = ["equity", "total_assets", "current_liabilities"]
TEXT_COLUMNS = [n for n, t in PANEL_FIELDS if isinstance(t, T.StringType)]
FLAG_COLUMNS = ["is_listed", "in_group"]
QUALITATIVE_COLUMNS = TEXT_COLUMNS + FLAG_COLUMNS

RATIO_COLUMNS = ["net_margin", "roa", "equity_ratio", "cash_ratio", "asset_turnover"]
BIN_COLUMNS = [f"{r}_bin" for r in RATIO_COLUMNS]
CATEGORY_FEATURES = ["competition", "info_quality", "reputation", "sector"]
CATEGORY_CODE_COLUMNS = [f"{c}_code" for c in CATEGORY_FEATURES]
# Covariates of the default model, in model order.
COVARIATES = CATEGORY_CODE_COLUMNS + BIN_COLUMNS

RATING_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("horizon_years", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

EXTRACT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
