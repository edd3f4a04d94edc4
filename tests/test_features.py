"""Feature tables against reference SQL; scoring and training schemas agree."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from peakcast import jobs
from peakcast.plans import features as fe


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_hourly_training_table(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(jobs.hourly_training_table(spark, tables_dir), duck(tables_dir), fe.HOURLY_TRAINING_TABLE_SQL)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_daily_training_table(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    df = jobs.daily_training_table(spark, tables_dir)
    assert df.columns == ["area_id", "date", *fe.DAILY_FEATURES, "label"]
    assert len(fe.DAILY_FEATURES) == 111
    assert_same(df, duck(tables_dir), fe.DAILY_TRAINING_TABLE_SQL)


def test_scoring_table_shares_training_schema(spark, sf_small):
    train = jobs.daily_training_table(spark, sf_small)
    score = jobs.daily_scoring_table(spark, sf_small)
    want = [(f.name, f.dataType) for f in train.schema.fields if f.name != "label"]
    assert [(f.name, f.dataType) for f in score.schema.fields] == want
    rows = score.collect()
    assert rows, "no scoring rows"
    for r in rows:
        assert r["temp_mean"] is not None


def test_hourly_series_long(spark, sf_small):
    train = jobs.hourly_training_table(spark, sf_small)
    long = jobs.hourly_series_long(spark, sf_small)
    want = sum(train.where(f"{m} IS NOT NULL").count() for m in fe.HOURLY_SERIES)
    assert long.count() == want
    assert long.select("area_id", "metric", "ts").distinct().count() == want


def test_outlook_steps_and_max(spark, sf_small):
    df = jobs.forecast_outlook(spark, sf_small).toPandas()
    assert set(df.measure) <= {"demand", "temp", "hum", "press"}
    for _, g in df.groupby(["area_id", "measure"]):
        g = g.sort_values("step")
        assert list(g.step) == list(range(1, len(g) + 1)) and len(g) <= 120
        assert list(g.ts) == sorted(g.ts)
        assert g.horizon_max.iloc[0] == g.value.max()


def test_literal_mean_and_rolled_hour_24(spark, sf_small):
    from peakcast.sources.tables import read_table
    demand = read_table(spark, sf_small, "demand_hourly")
    weather = read_table(spark, sf_small, "weather_hourly")
    areas = read_table(spark, sf_small, "load_areas")
    plain = fe.daily_training_table(demand, weather, areas)
    literal = fe.daily_training_table(demand, weather, areas, literal_mean=True)
    r = plain.join(literal.select("area_id", "date", literal["demand_mean"].alias("lit")), ["area_id", "date"]).first()
    n = sum(1 for h in range(1, 25) if r[f"demand_{h}"] is not None)
    assert r["lit"] == pytest.approx((r["demand_mean"] * n + r["demand_max"]) / (n + 1))
    rolled = fe.daily_scoring_table(read_table(spark, sf_small, "forecast_reports"),
                                    read_table(spark, sf_small, "weather_forecasts"),
                                    read_table(spark, sf_small, "weather_stations"), areas,
                                    jobs.DEFAULT_SCORING_DATE, roll_hour_24=True)
    assert rolled.columns == jobs.daily_scoring_table(spark, sf_small).columns


def test_hourly_series_long_sql(spark, odd_dir):
    assert_same(jobs.hourly_series_long(spark, odd_dir), duck(odd_dir), fe.HOURLY_SERIES_LONG_SQL)


def test_hours_are_shuffled_before_they_become_wide_days(spark):
    """The pivot starts and ends in one task; its half-filled rows of a day never cross the network."""
    demand = spark.range(48).selectExpr(
        "id div 48 + 1 as area_id", "1L as zone_id", "date_add(date'2018-01-01', cast(id div 24 as int)) as date",
        "cast(id % 24 + 1 as int) as hour", "cast(id as double) as demand")
    weather = spark.range(48).selectExpr(
        "id div 48 + 7 as station_id", "cast(timestamp'2018-01-01' + make_dt_interval(0, cast(id as int)) as timestamp_ntz) as ts",
        "cast(id as double) as temp", "50d as hum", "1000d as press")
    areas = spark.sql("select 1L as area_id, 7L as station_id")
    table = fe.daily_training_table(demand, weather, areas)
    plan = table._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("partial_avg(CASE" in line for line in plan)
    assert not [line for above, line in zip(plan, plan[1:]) if "Exchange" in above and "partial_avg(CASE" in line]
    assert [(r["demand_1"], r["demand_24"], r["temp_0"], r["temp_23"]) for r in table.orderBy("date").collect()] == [
        (0, 23, 0, 23), (24, 47, 24, 47)]
