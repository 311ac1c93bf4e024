"""DuckDB reference SQL for the feature jobs (tables as views under their names)."""

from __future__ import annotations

from .panel_sql import CLEAN_PANEL_CTE, RATIO_PANEL_CTE, _COLUMNS
from .profile_sql import histogram_sql

_RATIOS = ["net_margin", "roa", "equity_ratio", "cash_ratio", "asset_turnover"]
_CATS = ["competition", "info_quality", "reputation", "sector"]
_BINS = [f"{r}_bin" for r in _RATIOS]

# Kept quintile edges per ratio: candidates at 0, 0.2, ..., 1, an edge dropped
# when it exceeds the candidate before it by at most 1e-8.
EDGES_CTE = RATIO_PANEL_CTE + ",\ncandidates AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS ratio, q.i AS i, q.v AS v FROM (SELECT unnest(quantile_cont({r}, "
    f"[0.0, 0.2, 0.4, 0.6, 0.8, 1.0])) AS v, unnest([0, 1, 2, 3, 4, 5]) AS i FROM ratio_panel "
    f"WHERE {r} IS NOT NULL HAVING count(*) > 0) q" for r in _RATIOS) + """
),
kept AS (
  SELECT ratio, i, v FROM (
    SELECT ratio, i, v, lag(v) OVER (PARTITION BY ratio ORDER BY i) AS prev FROM candidates)
  WHERE prev IS NULL OR v - prev > 1e-8
),
edges AS (
  SELECT ratio, CAST(row_number() OVER (PARTITION BY ratio ORDER BY i) - 1 AS INTEGER)
      AS edge_index, v AS edge FROM kept
),
inner_edges AS (
  SELECT e.ratio, e.edge FROM edges e
  JOIN (SELECT ratio, max(edge_index) AS top FROM edges GROUP BY ratio) t USING (ratio)
  WHERE e.edge_index > 0 AND e.edge_index < t.top
)"""

RATIO_BIN_EDGES_SQL = f"WITH {EDGES_CTE} SELECT ratio, edge_index, edge FROM edges"


def _code(r: str) -> str:
    return (f"CASE WHEN p.{r} IS NULL THEN NULL ELSE CAST((SELECT count(*) FROM inner_edges e "
            f"WHERE e.ratio = '{r}' AND p.{r} >= e.edge - 1e-9) AS INTEGER) END")


CODED_CTE = EDGES_CTE + ",\ncoded AS (\n  SELECT p.*, " + ", ".join(
    f"{_code(r)} AS {r}_bin" for r in _RATIOS) + "\n  FROM ratio_panel p\n)"

RATIO_QUINTILE_CODES_SQL = f"WITH {CODED_CTE} SELECT row_id, " + ", ".join(_BINS) + " FROM coded"

LEVEL_CODES_CTE = ",\n".join(
    f"{c}_levels AS (SELECT {c} AS level, CAST(row_number() OVER (ORDER BY {c}) - 1 AS INTEGER)"
    f" AS code FROM (SELECT DISTINCT {c} FROM clean WHERE {c} IS NOT NULL))" for c in _CATS)

CATEGORY_LABEL_CODES_SQL = f"WITH {CLEAN_PANEL_CTE},\n{LEVEL_CODES_CTE}\nSELECT p.row_id, " + \
    ", ".join(f"(SELECT code FROM {c}_levels l WHERE l.level = p.{c}) AS {c}_code" for c in _CATS) + \
    "\nFROM clean p"

SECTOR_ONE_HOT_SQL = f"""WITH {CLEAN_PANEL_CTE},
levels AS (SELECT DISTINCT sector AS level FROM clean WHERE sector IS NOT NULL)
SELECT p.row_id, p.sector,
  list(CASE WHEN p.sector = l.level THEN 1 ELSE 0 END ORDER BY l.level) AS sector_vector
FROM clean p, levels l GROUP BY p.row_id, p.sector"""


def _woe_sql(source: str, feats: list[tuple[str, bool]]) -> str:
    """Level rows (feature, level, events, non_events, woe, iv) of ``source``."""
    parts = []
    for f, null_level in feats:
        cond = "" if null_level else f"WHERE {f} IS NOT NULL"
        parts.append(f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS level, "
                     f"count(*) FILTER (WHERE is_default = 1) AS events, "
                     f"count(*) FILTER (WHERE is_default = 0) AS non_events "
                     f"FROM {source} {cond} GROUP BY 2")
    return f"""levels AS (
{chr(10).join(("UNION ALL " if i else "") + p for i, p in enumerate(parts))}
),
totals AS (SELECT count(*) FILTER (WHERE is_default = 1) AS E,
                  count(*) FILTER (WHERE is_default = 0) AS N FROM {source}),
woe AS (
  SELECT feature, level, CAST(events AS BIGINT) AS events, CAST(non_events AS BIGINT) AS non_events,
    CASE WHEN events > 0 AND non_events > 0 THEN ln((events / E) / (non_events / N)) END AS woe,
    CASE WHEN events > 0 AND non_events > 0
         THEN (events / E - non_events / N) * ln((events / E) / (non_events / N)) ELSE 0.0 END AS iv
  FROM levels, totals
)"""


_MODEL_FEATS = [(c, True) for c in _CATS] + [(b, False) for b in _BINS]
WOE_TABLE_SQL = f"WITH {CODED_CTE},\n{_woe_sql('coded', _MODEL_FEATS)}\nSELECT * FROM woe"

FEATURE_INFORMATION_VALUES_SQL = f"""WITH {CODED_CTE},
{_woe_sql('coded', _MODEL_FEATS)}
SELECT feature, levels, iv,
  CAST(row_number() OVER (ORDER BY iv DESC, feature) AS INTEGER) AS iv_rank
FROM (SELECT feature, CAST(count(*) AS BIGINT) AS levels, sum(iv) AS iv FROM woe GROUP BY feature)"""

_TEXTS = {"sector", "reputation", "competition", "info_quality", "client_diversity",
          "supplier_diversity", "social_impact", "management_experience",
          "management_structure", "support", "market_position", "legal_form"}
_DOUBLES = {"revenue", "net_income", "equity", "total_assets", "current_liabilities",
            "net_cash", "financial_debt", "stock", "age"}
_ALL_FEATS = [c for c in _COLUMNS if c != "is_default"] + _RATIOS + ["age"]
_IV_SELECT = ", ".join(
    [f"{c} + 0.0 AS {c}" if c in _DOUBLES - {"age"} else c
     for c in _COLUMNS if c not in _RATIOS] +
    [f"{r}_bin AS {r}" for r in _RATIOS] +
    ["datediff('day', founded_on, DATE '2025-01-01') / 365.25 AS age"])
INFORMATION_VALUES_SQL = f"""WITH {CODED_CTE},
iv_source AS (SELECT {_IV_SELECT} FROM coded),
{_woe_sql('iv_source', [(f, f in _TEXTS) for f in _ALL_FEATS])}
SELECT feature, sum(iv) AS iv FROM woe GROUP BY feature"""

BIN_CODE_HISTOGRAMS_SQL = histogram_sql(
    CODED_CTE + ",\ndefaults AS (SELECT * FROM coded WHERE is_default = 1)", "defaults", _BINS, 5)
