"""DuckDB reference SQL for the data-checking jobs (tables as views under their names)."""

from __future__ import annotations

from .panel_sql import CLEAN_PANEL_CTE, RATIO_PANEL_CTE, TYPED_PANEL_CTE, _COLUMNS, _LABEL_FIXES

_DOUBLES = ["revenue", "net_income", "equity", "total_assets", "current_liabilities",
            "net_cash", "financial_debt", "stock"]
_INTS = ["row_id", "company_id", "fiscal_year", "is_default", "is_listed", "in_group"]
_TEXTS = ["sector", "reputation", "competition", "info_quality", "client_diversity",
          "supplier_diversity", "social_impact", "management_experience",
          "management_structure", "support", "market_position", "legal_form"]
_RATIOS = ["net_margin", "roa", "equity_ratio", "cash_ratio", "asset_turnover"]


def _zero(c: str) -> str:
    if c in _DOUBLES or c in _INTS:
        return f"count(*) FILTER (WHERE {c} = 0)"
    return "0"


ZERO_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({_zero(c) if _zero(c) != '0' else 'count(*) FILTER (WHERE false)'}"
    f" AS BIGINT) AS zero_count FROM firm_years"
    for c in _COLUMNS)

PANEL_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count,
  CAST({f"count(*) FILTER (WHERE isnan({c}))" if c in _DOUBLES else "0"} AS BIGINT) AS nan_count,
  CAST({_zero(c)} AS BIGINT) AS zero_count,
  CAST(count(DISTINCT {f"{c} + 0.0" if c in _DOUBLES else c}) AS BIGINT) AS distinct_values
FROM firm_years""" for c in _COLUMNS)


def _fixed(c: str) -> str:
    return _LABEL_FIXES.get(c, c)


CATEGORY_LEVELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, '{c}' AS column_name, {expr} AS level, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM firm_years GROUP BY 3"
    for stage in ("raw", "cleaned") for c in _TEXTS
    for expr in [c if stage == "raw" else f"({_fixed(c)})"])

_BOX_PARTS = []
for _c in _DOUBLES:
    _BOX_PARTS.append(f"""SELECT '{_c}' AS column_name, value_count, q1, median, q3,
  (SELECT min(v) FROM {_c}_v WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(v) FROM {_c}_v WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT CAST(count(*) AS BIGINT) FROM {_c}_v
     WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT CAST(count(*) AS BIGINT) AS value_count, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM {_c}_v)""")
AMOUNT_BOX_STATS_SQL = "WITH " + ",\n".join(
    f"{c}_v AS (SELECT {c} AS v FROM firm_years WHERE {c} IS NOT NULL AND NOT isnan({c}))"
    for c in _DOUBLES) + "\n" + "\nUNION ALL\n".join(_BOX_PARTS)

_QUAL = _TEXTS + ["is_listed", "in_group"]
CATEGORY_DEFAULT_COUNTS_SQL = f"WITH {CLEAN_PANEL_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, "
    f"CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE is_default = 0) AS BIGINT) AS non_defaults, "
    f"CAST(count(*) FILTER (WHERE is_default = 1) AS BIGINT) AS defaults "
    f"FROM clean WHERE {c} IS NOT NULL GROUP BY 2" for c in _QUAL)

RATIO_DESCRIBE_SQL = f"WITH {RATIO_PANEL_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS ratio, CAST(count({r}) AS BIGINT) AS value_count, avg({r}) AS mean, "
    f"CASE WHEN count({r}) >= 2 THEN stddev_samp({r}) END AS std, min({r}) AS min_value, "
    f"quantile_cont({r}, 0.25) AS p25, quantile_cont({r}, 0.5) AS p50, "
    f"quantile_cont({r}, 0.75) AS p75, max({r}) AS max_value FROM ratio_panel" for r in _RATIOS)

MARGIN_THRESHOLD_COUNTS_SQL = f"""WITH {RATIO_PANEL_CTE}
SELECT is_default, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE net_margin > 1) AS BIGINT) AS margin_above_one,
  CAST(count(*) FILTER (WHERE net_margin < 0) AS BIGINT) AS margin_below_zero
FROM ratio_panel GROUP BY is_default"""


def histogram_sql(source_cte: str, source: str, cols: list[str], bins: int) -> str:
    """Equal-width histograms of ``cols`` over the rows of ``source``."""
    parts = []
    for c in cols:
        parts.append(f"""SELECT '{c}' AS feature, CAST(b.i AS INTEGER) AS bin,
  r.lo + b.i * r.w AS lower, r.lo + (b.i + 1) * r.w AS upper,
  CAST((SELECT count(*) FROM {source} s WHERE s.{c} IS NOT NULL AND
        least({bins - 1}, CAST(floor((s.{c} - r.lo) / r.w) AS INTEGER)) = b.i) AS BIGINT)
    AS row_count
FROM (SELECT lo, (hi - lo) / {bins} AS w FROM (
        SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo,
               CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi
        FROM {source}) WHERE lo IS NOT NULL) r,
     range(0, {bins}) b(i)""")
    return f"WITH {source_cte}\n" + "\nUNION ALL\n".join(parts)


DEFAULT_RATIO_HISTOGRAMS_SQL = histogram_sql(
    RATIO_PANEL_CTE + ",\ndefaults AS (SELECT * FROM ratio_panel WHERE is_default = 1)",
    "defaults", _RATIOS, 20)

DEFAULT_RATE_BY_YEAR_SQL = f"""WITH {TYPED_PANEL_CTE},
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY company_id, fiscal_year ORDER BY row_id DESC) AS rn FROM typed)
  WHERE rn = 1)
SELECT fiscal_year, CAST(count(*) AS BIGINT) AS companies,
  CAST(count(*) FILTER (WHERE is_default = 1) AS BIGINT) AS defaults,
  count(*) FILTER (WHERE is_default = 1) / count(*) AS default_rate
FROM last GROUP BY fiscal_year"""
