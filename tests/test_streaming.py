"""Streaming upserts equal the batch rule however the input is split or restarted."""

from __future__ import annotations

from pyspark.sql import functions as F

from peakcast import jobs
from peakcast.operators.cells import valid_demand
from peakcast.plans.forecast_feeds import upsample_weather
from peakcast.sources.tables import read_table
from peakcast.streaming import demand_upsert as du
from peakcast.streaming import weather_latest as wl
from peakcast.streaming.upsert import winners


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def demand_rule(demand):
    return winners(valid_demand(demand), du.KEY, du.ORDER, du.ORDER).select(*du.COLUMNS)


def split_into_files(df, folder, parts, seed):
    shuffled = df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    shuffled.repartition(parts).write.mode("overwrite").parquet(folder)


def add_files(src_folder, dest_folder):
    import glob
    import shutil
    for i, f in enumerate(sorted(glob.glob(f"{src_folder}/part-*.parquet"))):
        shutil.copy(f, f"{dest_folder}/late-{i}.parquet")


def test_demand_upsert_batches_and_restart(spark, odd_dir, scratch):
    demand = read_table(spark, odd_dir, "demand_hourly")
    want = rows(demand_rule(demand), du.COLUMNS)
    src = f"{scratch}/stream_src_demand"
    first, second = demand.randomSplit([0.5, 0.5], seed=11)
    split_into_files(first, src, 3, 1)
    state = f"{scratch}/stream_state_demand"
    partial = du.demand_stream_upsert(spark, src, state, max_files_per_trigger=1)
    assert partial.count() > 0
    split_into_files(second, f"{scratch}/stream_tmp_b", 4, 2)
    add_files(f"{scratch}/stream_tmp_b", src)
    got = du.demand_stream_upsert(spark, src, state, max_files_per_trigger=2)
    assert rows(got, du.COLUMNS) == want
    quarantine = spark.read.parquet(f"{state}/quarantine/batch=*")
    assert quarantine.count() == demand.count() - valid_demand(demand).count()


def test_demand_job_matches_rule(spark, sf_small):
    demand = read_table(spark, sf_small, "demand_hourly")
    assert rows(jobs.demand_stream_upsert(spark, sf_small), du.COLUMNS) == rows(demand_rule(demand), du.COLUMNS)


def test_weather_stream_matches_rule(spark, odd_dir, scratch):
    forecasts = read_table(spark, odd_dir, "weather_forecasts")
    stations = read_table(spark, odd_dir, "weather_stations")
    hourly = upsample_weather(forecasts, stations)
    want = rows(winners(hourly, wl.KEY, wl.ORDER, wl.PAYLOAD).select(*wl.COLUMNS), wl.COLUMNS)
    src = f"{scratch}/stream_src_weather"
    split_into_files(forecasts, src, 3, 5)
    got = wl.weather_forecast_stream_latest(spark, src, stations, f"{scratch}/stream_state_weather",
                                            max_files_per_trigger=1)
    assert rows(got, wl.COLUMNS) == want


def test_weather_job_matches_rule(spark, sf_small):
    forecasts = read_table(spark, sf_small, "weather_forecasts")
    stations = read_table(spark, sf_small, "weather_stations")
    want = rows(winners(upsample_weather(forecasts, stations), wl.KEY, wl.ORDER, wl.PAYLOAD).select(*wl.COLUMNS),
                wl.COLUMNS)
    assert rows(jobs.weather_forecast_stream_latest(spark, sf_small), wl.COLUMNS) == want
