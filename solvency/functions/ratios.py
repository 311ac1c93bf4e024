"""The five financial ratios of a company-year."""

from __future__ import annotations

from pyspark.sql import Column

from .numeric import safe_ratio

# ratio name -> (numerator, denominator).  equity_ratio is equity over total
# assets, a solvency ratio (a high value means little debt).
RATIO_DEFINITIONS: dict[str, tuple[str, str]] = {
    "net_margin": ("net_income", "revenue"),
    "roa": ("net_income", "total_assets"),
    "equity_ratio": ("equity", "total_assets"),
    "cash_ratio": ("net_cash", "current_liabilities"),
    "asset_turnover": ("revenue", "total_assets"),
}


def ratio_columns() -> dict[str, Column]:
    """name -> expression for each ratio, NULL when undefined."""
    return {name: safe_ratio(a, b) for name, (a, b) in RATIO_DEFINITIONS.items()}
