"""Parsing and validation of the raw delimited statement files.

Each received line is judged with column expressions only (split, regular
expressions, strict date parsing), so parsing is a narrow, codegen'd
projection over the lines: no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import PANEL_FIELDS, STATEMENT_COLUMNS

FIELD_COUNT = len(STATEMENT_COLUMNS)  # 27 fields, panel order without row_id
_TYPES = dict(PANEL_FIELDS)
KEY_FIELDS = ["company_id", "fiscal_year"]
FLAG_FIELDS = ["is_default", "is_listed", "in_group"]
AMOUNT_FIELDS = [c for c in STATEMENT_COLUMNS if _TYPES[c].typeName() == "double"]
TEXT_FIELDS = [c for c in STATEMENT_COLUMNS if _TYPES[c].typeName() == "string"]

BOM = "\ufeff"
HEADER_PREFIX = "company_id;"
# Missing-amount markers found in received files.
MISSING_MARKERS = ["n.d.", "#N/A"]
DIGITS = r"^[0-9]+$"
# Optional minus, digit groups separated by a blank or no-break space, optional decimal comma.
AMOUNT = "^-?[0-9]+([ \u00a0][0-9]+)*(,[0-9]+)?$"
DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
TIMESTAMP = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _field(i: int) -> Column:
    """The i-th field, NULL when the line has fewer fields."""
    return F.get(F.col("_fields"), i)


def _amount_value(f: Column) -> Column:
    cleaned = F.regexp_replace(F.regexp_replace(f, "[ \u00a0]", ""), ",", ".")
    return F.when(f.rlike(AMOUNT), cleaned.try_cast("double"))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Classify every line and type its fields.

    Adds ``kind`` ('blank', 'header', 'data'), ``reason`` (NULL for a valid
    data line, else the first failing rule: 'field_count', 'missing_key',
    'bad_key', 'bad_value') and the 27 typed statement fields.  Each field is
    split, matched and parsed once; the checks then read the typed values.
    """
    text = F.col("line")
    no_bom = F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)
    kind = (F.when(text.rlike(r"^\s*$"), F.lit("blank"))
            .when(no_bom.startswith(HEADER_PREFIX), F.lit("header"))
            .otherwise(F.lit("data")))
    base = [c for c in lines.columns]
    d = lines.select(*base, kind.alias("kind"), F.split(text, ";", -1).alias("_fields"))
    idx = {c: i for i, c in enumerate(STATEMENT_COLUMNS)}
    typed: dict[str, Column] = {}
    for c in STATEMENT_COLUMNS:
        f = _field(idx[c])
        t = _TYPES[c].typeName()
        if c in KEY_FIELDS or c in FLAG_FIELDS:
            typed[c] = F.when(f.rlike(DIGITS), f.try_cast("long" if t == "long" else "int"))
        elif c in AMOUNT_FIELDS:
            typed[c] = _amount_value(f)  # NULL for empty fields and missing markers
        elif c == "founded_on":
            typed[c] = F.when(f.rlike(DATE), F.try_to_date(f, "dd/MM/yyyy"))
        elif c == "filed_at":
            typed[c] = F.when(f.rlike(TIMESTAMP),
                              F.try_to_timestamp(F.concat(f, F.lit(" +00:00")),
                                                 F.lit("dd/MM/yyyy HH:mm:ss XXX")))
        else:
            typed[c] = F.when(f != "", f)
    # one projection computes every typed value once
    d = d.select(*base, "kind", "_fields", F.size("_fields").alias("_n"),
                 *[e.alias(f"_v_{c}") for c, e in typed.items()])
    ok_value = F.lit(True)
    for c in STATEMENT_COLUMNS:
        f, v = _field(idx[c]), F.col(f"_v_{c}")
        if c in FLAG_FIELDS or c == "filed_at":
            ok_value = ok_value & v.isNotNull()
        elif c in AMOUNT_FIELDS:
            ok_value = ok_value & ((f == "") | f.isin(MISSING_MARKERS) | v.isNotNull())
        elif c == "founded_on":
            ok_value = ok_value & ((f == "") | v.isNotNull())
    keys_present = (_field(0) != "") & (_field(1) != "")
    keys_ok = F.col("_v_company_id").isNotNull() & F.col("_v_fiscal_year").isNotNull()
    reason = (F.when(F.col("_n") != FIELD_COUNT, F.lit("field_count"))
              .when(~keys_present, F.lit("missing_key"))
              .when(~keys_ok, F.lit("bad_key"))
              .when(~ok_value, F.lit("bad_value")))
    d = d.select(*base, "kind", *[f"_v_{c}" for c in STATEMENT_COLUMNS],
                 F.when(F.col("kind") == "data", reason).alias("reason"))
    good = F.col("reason").isNull() & (F.col("kind") == "data")
    return d.select(*base, "kind", "reason",
                    *[F.when(good, F.col(f"_v_{c}")).alias(c) for c in STATEMENT_COLUMNS])


def valid_statements(judged: DataFrame) -> DataFrame:
    """Valid data lines as typed rows: file_name, line_no and the 27 fields."""
    return judged.where((F.col("kind") == "data") & F.col("reason").isNull()) \
        .select("file_name", "line_no", *STATEMENT_COLUMNS)


def quarantined_lines(judged: DataFrame) -> DataFrame:
    """Data lines failing validation, with the first reason."""
    return judged.where((F.col("kind") == "data") & F.col("reason").isNotNull()) \
        .select("file_name", "line_no", "line", "reason")
