"""Longer histories are computed in more tasks, not in larger ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from peakcast.operators import cells

LIMIT = 500
JOBS = [
    "scoring_feature_check",
    "next_year_peak_test",
    "peak_risk_replay",
    "monthly_peak_summary",
    "label_peak_hours",
    "peak_call_review",
    "peak_day_chance",
    "peak_days_by_year",
    "peak_hour_histogram",
    "auc_summary",
    "class_balance",
    "stratified_folds",
    "temperature_sensitivity",
    "mean_roc",
    "peak_day_weather_contrast",
    "roc_by_fold",
    "roc_on_grid",
]


def test_hours_of_a_day_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(cells, "ROWS_PER_TASK", 100, raising=False)
    hours = spark.range(2400).selectExpr("id % 5 AS area_id", "1L AS zone_id", "date_add(DATE'2018-01-01', CAST(id / 120 AS int)) AS date",
                                         "CAST(id / 5 AS int) % 24 + 1 AS hour", "CAST(id AS double) AS demand")
    made = cells.demand_cells(hours).select("area_id", "date", F.spark_partition_id().alias("task")).cache()
    assert made.count() == 2400
    assert made.select("task").distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert made.distinct().count() == 100
