"""DuckDB reference SQL for the extract jobs."""

from __future__ import annotations

from .panel_sql import TYPED_PANEL_CTE

_FIELDS = ["company_id", "fiscal_year", "is_default", "founded_on", "revenue", "net_income",
           "equity", "total_assets", "current_liabilities", "net_cash", "financial_debt", "stock",
           "sector", "reputation", "competition", "info_quality", "client_diversity",
           "supplier_diversity", "social_impact", "management_experience",
           "management_structure", "support", "market_position", "legal_form", "is_listed",
           "in_group", "filed_at"]
_AMOUNTS = ["revenue", "net_income", "equity", "total_assets", "current_liabilities",
            "net_cash", "financial_debt", "stock"]
_FLAGS = ["is_default", "is_listed", "in_group"]
_AMOUNT_RE = "^-?[0-9]+([  ][0-9]+)*(,[0-9]+)?$"


def _f(c: str) -> str:
    return f"f[{_FIELDS.index(c) + 1}]"


def _typed(c: str) -> str:
    f = _f(c)
    if c == "company_id":
        return f"CASE WHEN regexp_full_match({f}, '[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"
    if c in ("fiscal_year", *_FLAGS):
        return f"CASE WHEN regexp_full_match({f}, '[0-9]+') THEN TRY_CAST({f} AS INTEGER) END"
    if c in _AMOUNTS:
        return (f"CASE WHEN regexp_full_match({f}, '{_AMOUNT_RE}') THEN TRY_CAST(replace("
                f"regexp_replace({f}, '[  ]', '', 'g'), ',', '.') AS DOUBLE) END")
    if c == "founded_on":
        return (f"CASE WHEN regexp_full_match({f}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
                f"THEN CAST(try_strptime({f}, '%d/%m/%Y') AS DATE) END")
    if c == "filed_at":
        return (f"CASE WHEN regexp_full_match({f}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} "
                f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN CAST(try_strptime({f}, '%d/%m/%Y %H:%M:%S') AS TIMESTAMP) END")
    return f"CASE WHEN {f} <> '' THEN {f} END"


def _value_ok(c: str) -> str:
    f = _f(c)
    if c in _FLAGS:
        return f"{_typed(c)} IS NOT NULL"
    if c in _AMOUNTS:
        return f"({f} = '' OR {f} IN ('n.d.', '#N/A') OR {_typed(c)} IS NOT NULL)"
    if c == "founded_on":
        return f"({f} = '' OR {_typed(c)} IS NOT NULL)"
    if c == "filed_at":
        return f"{_typed(c)} IS NOT NULL"
    return "TRUE"


JUDGED_LINES_CTE = f"""split_lines AS (
  SELECT file_name, line_no, line, string_split(line, ';') AS f,
    CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
         WHEN starts_with(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                          'company_id;') THEN 'header'
         ELSE 'data' END AS kind
  FROM panel_extract
),
judged AS (
  SELECT *,
    CASE WHEN kind <> 'data' THEN NULL
         WHEN len(f) <> 27 THEN 'field_count'
         WHEN f[1] = '' OR f[2] = '' THEN 'missing_key'
         WHEN {_typed('company_id')} IS NULL OR {_typed('fiscal_year')} IS NULL THEN 'bad_key'
         WHEN NOT ({' AND '.join(_value_ok(c) for c in _FIELDS if _value_ok(c) != 'TRUE')})
           THEN 'bad_value'
    END AS reason
  FROM split_lines
),
parsed AS (
  SELECT file_name, line_no, {", ".join(f"{_typed(c)} AS {c}" for c in _FIELDS)}
  FROM judged WHERE kind = 'data' AND reason IS NULL
)"""

PARSE_PANEL_EXTRACT_SQL = f"WITH {JUDGED_LINES_CTE} SELECT * FROM parsed"

EXTRACT_QUARANTINE_SQL = f"""WITH {JUDGED_LINES_CTE}
SELECT file_name, line_no, line, reason FROM judged WHERE kind = 'data' AND reason IS NOT NULL"""

_CANDIDATES_CTE = f"""candidates AS (
  SELECT {", ".join(_FIELDS)}, 'panel' AS source, row_id, CAST(NULL AS VARCHAR) AS file_name,
         CAST(NULL AS INTEGER) AS line_no FROM typed
  UNION ALL
  SELECT {", ".join(_FIELDS)}, 'extract' AS source, CAST(NULL AS BIGINT) AS row_id, file_name,
         line_no FROM parsed
)"""

MERGE_EXTRACT_INTO_PANEL_SQL = f"""WITH {TYPED_PANEL_CTE}, {JUDGED_LINES_CTE},
{_CANDIDATES_CTE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id, fiscal_year
    ORDER BY filed_at DESC, CASE WHEN source = 'panel' THEN 0 ELSE 1 END, row_id DESC NULLS LAST,
             file_name, line_no) AS rn
  FROM candidates) WHERE rn = 1"""

_CONTENT = ", ".join(c for c in _FIELDS if c not in ("company_id", "fiscal_year", "filed_at"))

STATEMENT_HISTORY_SQL = f"""WITH {TYPED_PANEL_CTE}, {JUDGED_LINES_CTE},
{_CANDIDATES_CTE},
filings AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY company_id, fiscal_year, filed_at
    ORDER BY CASE WHEN source = 'panel' THEN 0 ELSE 1 END, row_id DESC NULLS LAST, file_name, line_no) = 1
),
versions AS (
  SELECT * FROM filings
  WINDOW w AS (PARTITION BY company_id, fiscal_year ORDER BY filed_at)
  QUALIFY row_number() OVER w = 1 OR row({_CONTENT}) IS DISTINCT FROM lag(row({_CONTENT})) OVER w
)
SELECT company_id, fiscal_year, CAST(row_number() OVER w AS INTEGER) AS version, filed_at AS valid_from,
  lead(filed_at) OVER w AS valid_to, source, {_CONTENT}
FROM versions WINDOW w AS (PARTITION BY company_id, fiscal_year ORDER BY filed_at)"""
