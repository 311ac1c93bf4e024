"""DuckDB reference SQL for the model-frame jobs that have a closed form."""

from __future__ import annotations

from .features_sql import CODED_CTE, LEVEL_CODES_CTE

_COVS = ["competition_code", "info_quality_code", "reputation_code", "sector_code",
         "net_margin_bin", "roa_bin", "equity_ratio_bin", "cash_ratio_bin", "asset_turnover_bin"]
_AGE = "(datediff('day', founded_on, DATE '2025-01-01') / 365.25)"
_ROUNDED = f"CASE WHEN {_AGE} >= 0 AND {_AGE} - floor({_AGE}) >= 0.5 THEN floor({_AGE}) + 1 " \
           f"ELSE {_AGE} END"

MODEL_FRAME_CTE = CODED_CTE.replace("WITH ", "", 1) + ",\n" + LEVEL_CODES_CTE.replace(
    "FROM clean", "FROM coded") + f""",
frame_rows AS (
  SELECT p.row_id, p.company_id, p.fiscal_year, {_ROUNDED} AS duration, p.is_default AS event,
    (SELECT code FROM competition_levels l WHERE l.level = p.competition) AS competition_code,
    (SELECT code FROM info_quality_levels l WHERE l.level = p.info_quality) AS info_quality_code,
    (SELECT code FROM reputation_levels l WHERE l.level = p.reputation) AS reputation_code,
    (SELECT code FROM sector_levels l WHERE l.level = p.sector) AS sector_code,
    p.net_margin_bin, p.roa_bin, p.equity_ratio_bin, p.cash_ratio_bin, p.asset_turnover_bin
  FROM coded p
),
model_frame AS (
  SELECT * FROM frame_rows
  WHERE duration > 0 AND event IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in _COVS)}
)"""

SURVIVAL_FRAME_SQL = f"WITH {MODEL_FRAME_CTE} SELECT * FROM model_frame"

COMPANY_SURVIVAL_RECORDS_SQL = f"""WITH {MODEL_FRAME_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY fiscal_year DESC, row_id DESC) AS rn,
         max(event) OVER (PARTITION BY company_id) AS any_event
  FROM model_frame)
SELECT company_id, row_id, fiscal_year, duration, any_event AS event, {", ".join(_COVS)}
FROM ranked WHERE rn = 1"""

# Test companies: a seeded md5 hash of the company number below the test share.
COMPANY_TRAIN_TEST_SPLIT_SQL = f"""WITH {MODEL_FRAME_CTE}
SELECT row_id, company_id,
  CASE WHEN ('0x' || substr(md5('42:' || CAST(company_id AS VARCHAR)), 1, 8))::BIGINT
            / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM model_frame"""


def _km(source: str, by: str | None) -> str:
    part = f"PARTITION BY {by} " if by else ""
    sel = f"{by}, " if by else ""
    grp = f"{by}, duration" if by else "duration"
    return f"""per_t AS (
  SELECT {sel}duration, count(*) AS n, sum(event) AS events FROM {source} GROUP BY {grp}
),
risk AS (
  SELECT *, sum(n) OVER ({part}ORDER BY duration DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS at_risk FROM per_t
)
SELECT {sel}duration, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
  CAST(n - events AS BIGINT) AS censored,
  CASE WHEN sum(CASE WHEN events = at_risk THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
       ELSE exp(sum(CASE WHEN events < at_risk THEN ln(1 - events / at_risk) ELSE 0 END) OVER w)
  END AS survival
FROM risk
WINDOW w AS ({part}ORDER BY duration ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


KAPLAN_MEIER_CURVE_SQL = f"WITH {MODEL_FRAME_CTE},\n{_km('model_frame', None)}"

KAPLAN_MEIER_BY_SECTOR_SQL = f"""WITH {MODEL_FRAME_CTE},
with_sector AS (SELECT m.*, c.sector FROM model_frame m JOIN clean c USING (row_id)),
{_km('with_sector', 'sector')}"""
