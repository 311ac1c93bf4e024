"""Fixed spelling corrections of the analyst assessment texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of

# Whole-value spelling corrections per column: variant text -> canonical text.
# Comparison is exact (binary); accented letters are composed code points.
LABEL_FIXES: dict[str, dict[str, str]] = {
    "client_diversity": {
        "Diversification très forte par produits,clients, situation geographique":
            "Diversification tres forte par produits, clients, situation geographique",
        "Diversification très forte par produits, clients, situation geographique":
            "Diversification tres forte par produits, clients, situation geographique",
    },
    "supplier_diversity": {
        "Tres grande diversite": "Très grande diversite",
    },
    "social_impact": {
        "Aucun impact social ou environnemental, soumis e une reglementation":
            "Aucun impact social ou environnemental, soumis à une reglementation",
    },
    "competition": {
        "Tres forte concurrence": "Très forte concurrence",
    },
    "reputation": {
        "Tres bonne": "Très bonne",
    },
}

# Management experience band that stands for "more than ten years".
EXPERIENCE_BAND_YEARS = {"Plus de 10 ans": 11.0}


def replace_exact(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; any other value passes unchanged."""
    c = col_of(c)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None
                else expr.when(c == F.lit(old), F.lit(new)))
    return c if expr is None else expr.otherwise(c)


def match_key(c: Column | str) -> Column:
    """A text that compares equal to others regardless of case, accents and outer white space."""
    return F.collate(F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", ""), "UNICODE_CI_AI")


def label_to_number(c: Column | str, mapping: dict[str, float] | None = None) -> Column:
    """A band text as a number: a mapped band, else a plain decimal number, else NULL."""
    mapping = EXPERIENCE_BAND_YEARS if mapping is None else mapping
    c = col_of(c)
    plain = F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), c.try_cast("double"))
    expr = None
    for text, value in mapping.items():
        expr = (F.when(c == F.lit(text), F.lit(float(value))) if expr is None
                else expr.when(c == F.lit(text), F.lit(float(value))))
    return plain if expr is None else expr.otherwise(plain)
