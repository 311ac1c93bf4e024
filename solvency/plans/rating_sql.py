"""DuckDB reference SQL for the rating jobs (tables as views under their names)."""

from __future__ import annotations

from .panel_sql import RATIO_PANEL_CTE

_RATIOS = ["net_margin", "roa", "equity_ratio", "cash_ratio", "asset_turnover"]

SECTOR_PEER_COMPARISON_SQL = f"""WITH {RATIO_PANEL_CTE},
statements AS (
  SELECT *, lower(strip_accents(regexp_replace(sector, '^\\s+|\\s+$', '', 'g'))) AS peer_sector
  FROM ratio_panel
  QUALIFY row_number() OVER (PARTITION BY company_id, fiscal_year ORDER BY row_id DESC) = 1
),
long AS (
  {" UNION ALL ".join(f"SELECT row_id, fiscal_year, peer_sector, '{r}' AS ratio, {r} AS ratio_value FROM statements"
                      for r in _RATIOS)}
),
ranked AS (
  SELECT *, count(*) OVER g AS peers, median(ratio_value) OVER g AS peer_median,
    rank() OVER (PARTITION BY fiscal_year, peer_sector, ratio ORDER BY ratio_value) - 1 AS lower,
    count(*) OVER (PARTITION BY fiscal_year, peer_sector, ratio, ratio_value) - 1 AS others_equal
  FROM long WHERE ratio_value IS NOT NULL AND peer_sector IS NOT NULL
  WINDOW g AS (PARTITION BY fiscal_year, peer_sector, ratio)
)
SELECT row_id, ratio, ratio_value, peers, peer_median,
  CASE WHEN peers > 1 THEN (lower + others_equal / 2) / (peers - 1) END AS percentile
FROM ranked"""
