"""Written tables, stream sources and rounding at their edges."""

from __future__ import annotations

import datetime as dt

import numpy as np

from peakcast import jobs
from peakcast.plans import demand_reports as dr
from peakcast.session import output_path
from peakcast.sources.sinks import newest_version
from peakcast.sources.tables import table_path
from peakcast.streaming.upsert import state_folder


def test_refresh_with_no_row_in_range_is_empty(spark, sf_small):
    assert jobs.refresh_demand_history(spark, sf_small, dt.date(2040, 1, 1)).count() == 0


def test_delay_rounds_down(spark):
    rows = spark.createDataFrame([(1, dt.date(2018, 1, 5), dt.datetime(2018, 1, 31, 12))], "area_id long, date date, loaded_at timestamp_ntz")
    assert dr.late_rows_report(rows).first().max_delay_days == -1


def test_area_has_one_zone_on_odd_rows(spark, odd_dir):
    got = jobs.area_peak_rank(spark, odd_dir)
    assert got.count() == got.select("area_id", "year").distinct().count()


def test_merged_forecast_is_written(spark, sf_small):
    got = jobs.latest_forecast_merge(spark, sf_small)
    root = state_folder(output_path(spark, "current_forecast"), table_path(sf_small, "forecast_reports"))
    assert spark.read.parquet(newest_version(spark, root)).count() == got.count() > 0


def test_stream_reads_a_table_of_parts(spark, sf_small, scratch):
    spark.read.parquet(f"{sf_small}/demand_hourly.parquet").repartition(3).write.parquet(f"{scratch}/parts/demand_hourly.parquet")
    one, parts = (jobs.demand_stream_upsert(spark, d).select("area_id", "date", "hour", "demand") for d in (sf_small, f"{scratch}/parts"))
    assert one.count() == parts.count() > 0 and one.exceptAll(parts).count() == 0
