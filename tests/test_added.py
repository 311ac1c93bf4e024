"""Model-frame drop report and default-probability calibration."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from solvency.plans import model, panel


def test_dropped_rows_add_up(spark, data_root):
    d = os.path.join(data_root, "odd")
    r = model.survival_frame_dropped_rows(spark, d).first()
    assert r.ratio_panel_rows == panel.ratio_panel(spark, d).count()
    assert r.model_rows == model.survival_frame(spark, d).count()
    assert r.dropped_rows == r.ratio_panel_rows - r.model_rows >= 0


def test_calibration_covers_every_row(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    cal = model.default_probability_calibration(spark, d).toPandas()
    assert cal.row_count.sum() == model.survival_frame(spark, d).count()
    assert cal.mean_predicted.between(0, 1).all() and cal.observed_share.between(0, 1).all()
    assert cal.sort_values("decile").mean_predicted.is_monotonic_increasing
    assert cal.decile.min() >= 0 and cal.decile.max() <= 9


def test_quarantines_are_written_and_complete(spark, data_root):
    d = os.path.join(data_root, "odd")
    raw = spark.read.parquet(f"{d}/firm_years.parquet").count()
    q = panel.load_panel_quarantine(spark, d)
    assert panel.load_panel(spark, d).count() + q.count() == raw
    assert q.where(F.col("reason") != "missing_key").count() == 0
