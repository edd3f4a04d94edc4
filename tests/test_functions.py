"""Worked cases of the column functions and small operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peakcast.functions import hour_ending_parts, hour_ending_ts, row_stats, weekday_monday0
from peakcast.operators.interpolate import time_spine
from peakcast.operators.profile import drop_sparse_columns, profile_columns
from peakcast.plans import features as fe
from peakcast.sources import sinks


def test_hour_24_is_next_midnight(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 31), 24)], "date date, hour int")
    r = df.select(hour_ending_ts().alias("ts")).first()
    assert r["ts"] == dt.datetime(2019, 1, 1, 0, 0)
    d, h = hour_ending_parts(F.lit("2019-01-01 00:00:00").cast("timestamp_ntz"))
    back = df.select(d.alias("d"), h.alias("h")).first()
    assert (back["d"], back["h"]) == (dt.date(2018, 12, 31), 24)


def test_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2018, 6, 25),)], "d date")
    assert df.select(weekday_monday0("d").alias("w")).first()["w"] == 0


def test_row_stats_skip_nulls_and_literal_mean(spark):
    df = spark.createDataFrame([(10.0, 20.0, None, 60.0)], "a double, b double, c double, d double")
    r = df.select(*row_stats(["a", "b", "c", "d"], "x")).first()
    assert (r["x_max"], r["x_min"], r["x_mean"]) == (60.0, 10.0, 30.0)
    lit = df.select(*row_stats(["a", "b", "c", "d"], "x", mean_includes_max=True)).first()
    assert lit["x_mean"] == 37.5


def test_sparse_rule_keeps_79_drops_80(spark):
    rows = [(i, None if i < 79 else 1.0, None if i < 80 else 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    prof = {r["column"]: r["kept"] for r in profile_columns(df).collect()}
    assert prof == {"id": True, "a": True, "b": False}
    assert drop_sparse_columns(df).columns == ["id", "a"]


@pytest.mark.parametrize("start,days", [(dt.datetime(2018, 11, 6, 15), 6), (dt.datetime(2018, 11, 6, 0), 5)])
def test_horizon_days(spark, start, days):
    # A made-up 120-hour weather horizon starting at the given hour.
    bounds = spark.createDataFrame([(1, start)], "station_id long, start timestamp_ntz")
    spine = time_spine(bounds, ["station_id"], "start", periods=120).withColumns(
        {"temp": F.lit(1.0), "hum": F.lit(2.0), "press": F.lit(3.0)})
    daily = fe._daily_weather(spine, ["station_id"])
    assert spine.count() == 120
    assert daily.count() == days


def test_snapshot_partition_pruned(spark, scratch):
    rows = spark.createDataFrame(
        [(1, dt.date(2018, 12, 1), dt.date(2018, 12, 2), 1, 5), (1, dt.date(2018, 12, 2), dt.date(2018, 12, 2), 1, 6)],
        "area_id long, issue_date date, date date, hour int, demand int")
    path = f"{scratch}/snapshots_test"
    sinks.write_partitions(rows, path, ["issue_date"])
    sinks.write_partitions(rows.where("demand = 6").withColumn("demand", F.lit(7)), path, ["issue_date"])
    got = sinks.read_snapshot(spark, path, dt.date(2018, 12, 2))
    assert [r["demand"] for r in got.collect()] == [7]
    assert "PartitionFilters: [isnotnull(issue_date" in got._jdf.queryExecution().executedPlan().toString()
    assert sinks.read_snapshot(spark, path, dt.date(2018, 12, 1)).count() == 1
