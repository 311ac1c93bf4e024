"""DuckDB reference SQL for the monitoring jobs (tables as views under their names)."""

from __future__ import annotations

from .features_sql import _MODEL_FEATS, CODED_CTE

_LEVELS = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS level, fiscal_year FROM coded"
    + ("" if null_level else f" WHERE {f} IS NOT NULL") for f, null_level in _MODEL_FEATS)

FEATURE_STABILITY_BY_YEAR_SQL = f"""WITH {CODED_CTE},
levels AS ({_LEVELS}),
years AS (SELECT DISTINCT feature, fiscal_year FROM levels),
counts AS (
  SELECT y.feature, y.fiscal_year, l.level,
    count(*) FILTER (WHERE l.fiscal_year = y.fiscal_year) AS now,
    count(*) FILTER (WHERE l.fiscal_year < y.fiscal_year) AS earlier
  FROM years y JOIN levels l ON l.feature = y.feature AND l.fiscal_year <= y.fiscal_year
  GROUP BY 1, 2, 3
),
totals AS (
  SELECT *, sum(now) OVER w AS row_count, sum(earlier) OVER w AS earlier_rows
  FROM counts WINDOW w AS (PARTITION BY feature, fiscal_year)
)
SELECT feature, fiscal_year, CAST(row_count AS BIGINT) AS row_count,
  CAST(earlier_rows AS BIGINT) AS earlier_rows,
  sum(CASE WHEN now > 0 AND earlier > 0
      THEN (now / row_count - earlier / earlier_rows)
           * ln((now / row_count) / (earlier / earlier_rows)) ELSE 0.0 END) AS stability_index
FROM totals WHERE earlier_rows > 0 GROUP BY feature, fiscal_year, row_count, earlier_rows"""
