"""Feature jobs: quintile bins, label codes, one-hot sector, WoE and information values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..operators import features, profiling
from ..schema import BIN_COLUMNS, CATEGORY_FEATURES, PANEL_COLUMNS, RATIO_COLUMNS
from . import panel


def ratio_edges(spark: SparkSession, data_dir: str, exact: bool = True) -> dict[str, list[float]]:
    """Kept quintile edges of each ratio over the whole ratio panel."""
    return session.memoized(spark, ("ratio_edges", data_dir, exact), lambda: features.quantile_edges(
        panel.ratio_panel_table(spark, data_dir), RATIO_COLUMNS, 5, exact=exact))


def with_bin_codes(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    edges = ratio_edges(spark, data_dir)
    return df.withColumns({f"{r}_bin": features.bin_code(r, edges[r]) for r in RATIO_COLUMNS})


def category_levels_fitted(spark: SparkSession, data_dir: str) -> dict[str, list[str]] | None:
    return session.memoized(spark, ("category_levels", data_dir), lambda: features.distinct_levels(
        panel.cleaned_panel(spark, data_dir), CATEGORY_FEATURES))


def with_label_codes(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """Add the four ``<column>_code`` columns, numbered over the whole cleaned panel."""
    levels = category_levels_fitted(spark, data_dir)
    if levels is None:
        fitted = features.label_codes(panel.cleaned_panel(spark, data_dir), CATEGORY_FEATURES)
        codes = fitted.select("row_id", *[f"{c}_code" for c in CATEGORY_FEATURES])
        return df.join(codes, "row_id", "left")
    exprs = {}
    for c in CATEGORY_FEATURES:
        lv = levels[c]
        if lv:
            m = F.create_map(*[x for i, t in enumerate(lv) for x in (F.lit(t), F.lit(i))])
            exprs[f"{c}_code"] = F.element_at(m, F.col(c)).cast("int")
        else:
            exprs[f"{c}_code"] = F.lit(None).cast("int")
    return df.withColumns(exprs)


# --- jobs -----------------------------------------------------------------

def ratio_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quintile edges of each ratio, near-duplicate edges dropped."""
    return features.edges_frame(spark, ratio_edges(spark, data_dir, exact=True))


def ratio_bin_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile edges from sketches with rank error below 0.1% (exact min and max)."""
    return features.edges_frame(spark, ratio_edges(spark, data_dir, exact=False))


def ratio_quintile_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ratio coded 0 to 4 by the fitted quintile edges."""
    p = panel.ratio_panel_table(spark, data_dir)
    return with_bin_codes(spark, data_dir, p).select("row_id", *BIN_COLUMNS)


def sector_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector as a 0/1 vector over its sorted levels, none dropped."""
    p = panel.cleaned_panel(spark, data_dir).select("row_id", "sector")
    return features.one_hot(p, "sector", "sector_vector")


def category_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four categorical model inputs as integers in sorted text order."""
    p = panel.cleaned_panel(spark, data_dir).select("row_id", *CATEGORY_FEATURES)
    return with_label_codes(spark, data_dir, p).select(
        "row_id", *[f"{c}_code" for c in CATEGORY_FEATURES])


WOE_FEATURES = CATEGORY_FEATURES + BIN_COLUMNS


def _woe(spark: SparkSession, data_dir: str) -> DataFrame:
    p = with_bin_codes(spark, data_dir, panel.ratio_panel_table(spark, data_dir))
    return features.woe_levels(p, WOE_FEATURES, "is_default", {f: f in CATEGORY_FEATURES for f in WOE_FEATURES})


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE and IV share of every level of the nine model features."""
    return _woe(spark, data_dir)


def feature_information_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine model features ranked by information value."""
    iv = features.information_values(_woe(spark, data_dir))
    w = Window.orderBy(F.col("iv").desc(), F.col("feature").asc())
    return iv.withColumn("iv_rank", F.row_number().over(w).cast("int"))


def information_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV of every panel column, the ratios coded by their quintiles, plus company age."""
    p = panel.ratio_panel_table(spark, data_dir)
    coded = with_bin_codes(spark, data_dir, p)
    coded = coded.withColumns({r: F.col(f"{r}_bin") for r in RATIO_COLUMNS})
    coded = coded.withColumn("age", panel.dates.age_years("founded_on", panel.AGE_AS_OF))
    feats = [c for c in PANEL_COLUMNS if c != "is_default"] + RATIO_COLUMNS + ["age"]
    null_level = {f: coded.schema[f].dataType.typeName() == "string" for f in feats}
    return features.ranking_values(coded, feats, "is_default", null_level)


def bin_code_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width bins of each ratio code over defaulted company-years."""
    p = with_bin_codes(spark, data_dir, panel.ratio_panel_table(spark, data_dir))
    return profiling.equal_width_histograms(p.where(F.col("is_default") == 1), BIN_COLUMNS, 5)
