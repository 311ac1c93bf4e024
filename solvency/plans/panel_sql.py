"""DuckDB reference SQL for the panel preparation jobs.

Each constant states, over the raw tables registered as views under their own
names, what the job of the same name returns.  The tests run both and compare.
"""

from __future__ import annotations

_AMOUNTS = ["revenue", "net_income", "equity", "total_assets", "current_liabilities",
            "net_cash", "financial_debt", "stock"]
_IMPUTED = ["equity", "total_assets", "current_liabilities"]
_COLUMNS = ["row_id", "company_id", "fiscal_year", "is_default", "founded_on", *_AMOUNTS,
            "sector", "reputation", "competition", "info_quality", "client_diversity",
            "supplier_diversity", "social_impact", "management_experience",
            "management_structure", "support", "market_position", "legal_form",
            "is_listed", "in_group", "filed_at"]


def _select_list(overrides: dict[str, str]) -> str:
    return ",\n    ".join(f"{overrides[c]} AS {c}" if c in overrides else c for c in _COLUMNS)


def _ratio(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL OR isnan({a}) OR isnan({b}) OR {b} = 0 "
            f"THEN NULL ELSE {a} / {b} END")


_RATIOS = {
    "net_margin": ("net_income", "revenue"),
    "roa": ("net_income", "total_assets"),
    "equity_ratio": ("equity", "total_assets"),
    "cash_ratio": ("net_cash", "current_liabilities"),
    "asset_turnover": ("revenue", "total_assets"),
}
RATIO_SELECT = ",\n    ".join(f"{_ratio(a, b)} AS {n}" for n, (a, b) in _RATIOS.items())

# Typed panel: NaN amounts as NULL, rows without company or year left out.
TYPED_PANEL_CTE = f"""typed AS (
  SELECT
    {_select_list({c: f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" for c in _AMOUNTS})}
  FROM firm_years
  WHERE company_id IS NOT NULL AND fiscal_year IS NOT NULL
)"""

_LABEL_FIXES = {
    "client_diversity": "CASE WHEN client_diversity IN ("
        "'Diversification très forte par produits,clients, situation geographique', "
        "'Diversification très forte par produits, clients, situation geographique') "
        "THEN 'Diversification tres forte par produits, clients, situation geographique' "
        "ELSE client_diversity END",
    "supplier_diversity": "CASE WHEN supplier_diversity = 'Tres grande diversite' "
        "THEN 'Très grande diversite' ELSE supplier_diversity END",
    "social_impact": "CASE WHEN social_impact = "
        "'Aucun impact social ou environnemental, soumis e une reglementation' "
        "THEN 'Aucun impact social ou environnemental, soumis à une reglementation' "
        "ELSE social_impact END",
    "competition": "CASE WHEN competition = 'Tres forte concurrence' "
        "THEN 'Très forte concurrence' ELSE competition END",
    "reputation": "CASE WHEN reputation = 'Tres bonne' THEN 'Très bonne' ELSE reputation END",
}


def _fill(c: str, backward: bool) -> str:
    z = f"CASE WHEN {c} = 0 OR isnan({c}) THEN NULL ELSE {c} END"
    w = "PARTITION BY company_id ORDER BY fiscal_year, row_id"
    fwd = f"last_value({z} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    if not backward:
        return fwd
    bwd = f"first_value({z} IGNORE NULLS) OVER ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return f"coalesce({fwd}, {bwd})"


CLEAN_PANEL_CTE = TYPED_PANEL_CTE + f""",
clean AS (
  SELECT
    {_select_list({**_LABEL_FIXES, **{c: _fill(c, True) for c in _IMPUTED}})}
  FROM typed
)"""

RATIO_PANEL_CTE = CLEAN_PANEL_CTE + f""",
ratio_panel AS (
  SELECT *,
    {RATIO_SELECT}
  FROM clean
)"""

LOAD_PANEL_SQL = f"WITH {TYPED_PANEL_CTE} SELECT * FROM typed"

CANONICALIZE_LABELS_SQL = f"""
SELECT row_id, {", ".join(f"{e} AS {c}" for c, e in _LABEL_FIXES.items())}
FROM firm_years"""

ZERO_AS_MISSING_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} = 0 OR isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _IMPUTED
) + " FROM firm_years"

IMPUTE_AMOUNTS_SQL = f"""WITH {TYPED_PANEL_CTE}
SELECT row_id, company_id, fiscal_year, {", ".join(f"{_fill(c, True)} AS {c}" for c in _IMPUTED)}
FROM typed"""

FORWARD_FILL_AMOUNTS_SQL = f"""WITH {TYPED_PANEL_CTE}
SELECT row_id, company_id, fiscal_year, {", ".join(f"{_fill(c, False)} AS {c}" for c in _IMPUTED)}
FROM typed"""

ALIGN_DEFAULT_TO_LAST_YEAR_SQL = f"""WITH {TYPED_PANEL_CTE},
ranked AS (
  SELECT row_id, company_id, fiscal_year, is_default,
    row_number() OVER (PARTITION BY company_id ORDER BY fiscal_year DESC, row_id DESC) AS rn,
    max(is_default) OVER (PARTITION BY company_id) AS any_default
  FROM typed
)
SELECT row_id, company_id, fiscal_year, is_default,
  CAST(CASE WHEN rn = 1 AND any_default = 1 THEN 1 ELSE 0 END AS INTEGER) AS default_flag
FROM ranked"""

CLEAN_PANEL_SQL = f"WITH {CLEAN_PANEL_CTE} SELECT * FROM clean"

LAST_ROW_PER_COMPANY_YEAR_SQL = f"""WITH {TYPED_PANEL_CTE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id, fiscal_year ORDER BY row_id DESC) AS rn
  FROM typed) WHERE rn = 1"""

FINANCIAL_RATIOS_SQL = f"SELECT row_id, {RATIO_SELECT} FROM firm_years"

RATIO_PANEL_SQL = f"WITH {RATIO_PANEL_CTE} SELECT * FROM ratio_panel"

_AGE = "datediff('day', founded_on, DATE '2025-01-01') / 365.25"
COMPANY_AGE_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT row_id, founded_on,
  CAST(datediff('day', founded_on, DATE '2025-01-01') AS INTEGER) AS age_days,
  {_AGE} AS age,
  CASE WHEN {_AGE} >= 0 AND {_AGE} - floor({_AGE}) >= 0.5 THEN floor({_AGE}) + 1
       ELSE {_AGE} END AS age_rounded
FROM clean"""

EXPERIENCE_BAND_YEARS_SQL = r"""
SELECT row_id, management_experience,
  CASE WHEN management_experience = 'Plus de 10 ans' THEN 11.0
       WHEN regexp_full_match(management_experience, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(management_experience AS DOUBLE)
  END AS experience_years
FROM firm_years"""

ZERO_AMOUNT_HISTORIES_SQL = f"""WITH {TYPED_PANEL_CTE}
SELECT row_id, company_id, fiscal_year, equity, total_assets, current_liabilities
FROM typed
WHERE company_id IN (SELECT company_id FROM typed
                     WHERE equity = 0 OR total_assets = 0 OR current_liabilities = 0)"""

DEFAULT_FLAG_HISTORIES_SQL = f"""WITH {TYPED_PANEL_CTE}
SELECT f.row_id AS flag_row_id, f.fiscal_year AS flag_fiscal_year,
       h.row_id, h.company_id, h.fiscal_year, h.is_default
FROM typed f JOIN typed h ON f.company_id = h.company_id
WHERE f.is_default = 1"""

NEGATIVE_EQUITY_HISTORIES_SQL = f"""WITH {RATIO_PANEL_CTE}
SELECT f.row_id AS flag_row_id, f.equity_ratio AS flag_equity_ratio,
       h.row_id, h.company_id, h.fiscal_year, h.equity_ratio, h.is_default
FROM ratio_panel f JOIN ratio_panel h ON f.company_id = h.company_id
WHERE f.equity_ratio < 0"""

RATIO_MEANS_BY_DEFAULT_SQL = f"""WITH {RATIO_PANEL_CTE}
SELECT is_default, count(*) AS row_count,
  avg(net_margin) AS net_margin, avg(roa) AS roa, avg(equity_ratio) AS equity_ratio,
  avg(cash_ratio) AS cash_ratio, avg(asset_turnover) AS asset_turnover
FROM ratio_panel GROUP BY is_default"""
