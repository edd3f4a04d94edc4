"""Weather reports against reference SQL, brute force and worked cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from conftest import assert_same, duck
from peakcast import jobs
from peakcast.operators.interpolate import interpolate_linear
from peakcast.plans import weather_reports as wr

CASES = [
    ("weather_hourly_dedup", wr.WEATHER_HOURLY_DEDUP_SQL),
    ("weather_daily_max", wr.WEATHER_DAILY_MAX_SQL),
    ("degree_days", wr.DEGREE_DAYS_SQL),
    ("weather_flag_summary", wr.WEATHER_FLAG_SUMMARY_SQL),
    ("area_weather_coverage", wr.AREA_WEATHER_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, tables_dir), duck(tables_dir), sql)


def test_interpolation_worked_case(spark):
    base = dt.datetime(2018, 1, 1)
    vals = [None, 10.0, None, None, 16.0, None]
    df = spark.createDataFrame([(1, base + dt.timedelta(hours=i), v) for i, v in enumerate(vals)],
                               "k long, ts timestamp_ntz, v double")
    got = [r["v"] for r in interpolate_linear(df, ["k"], ["v"]).orderBy("ts").collect()]
    assert got == [None, 10.0, 12.0, 14.0, 16.0, 16.0]


def test_column_profile_threshold(spark, odd_dir):
    prof = {r["column"]: r for r in jobs.weather_column_profile(spark, odd_dir).collect()}
    con = duck(odd_dir)
    n = con.execute("SELECT count(*) FROM weather_hourly").fetchone()[0]
    for col in ("temp", "humidex", "weather", "station_id"):
        nn = con.execute(f"SELECT count({col}) FROM weather_hourly").fetchone()[0]
        assert prof[col]["non_null"] == nn
        assert abs(prof[col]["null_share"] - (1 - nn / n)) < 1e-12
        assert prof[col]["kept"] == ((1 - nn / n) < 0.8)
    assert prof["temp"]["spark_type"] == "double"
    assert prof["ts"]["spark_type"] == "timestamp_ntz"


def test_fill_gaps_matches_numpy_interp(spark, odd_dir):
    got = jobs.fill_weather_gaps(spark, odd_dir).toPandas()
    con = duck(odd_dir)
    known = con.execute("""SELECT station_id, ts, avg(temp) AS temp, avg(hum) AS hum, avg(press) AS press
                           FROM weather_hourly WHERE ts IS NOT NULL GROUP BY 1, 2""").fetchdf()
    for sid, grp in got.groupby("station_id"):
        k = known[known.station_id == sid]
        span = (k.ts.max() - k.ts.min()) / np.timedelta64(1, "h") + 1
        assert len(grp) == span
        secs = grp.ts.astype("datetime64[s]").astype("int64").to_numpy()
        for m in ("temp", "hum", "press"):
            kk = k[k[m].notna()].sort_values("ts")
            if kk.empty:
                assert grp[m].isna().all()
                continue
            xs = kk.ts.astype("datetime64[s]").astype("int64").to_numpy()
            want = np.interp(secs, xs, kk[m].to_numpy())
            want[secs < xs[0]] = np.nan
            have = grp[m].to_numpy(dtype=float)
            assert np.allclose(np.nan_to_num(have, nan=-1e9), np.nan_to_num(want, nan=-1e9), atol=1e-9)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_fill_gaps_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(jobs.fill_weather_gaps(spark, tables_dir), duck(tables_dir), wr.FILL_WEATHER_GAPS_SQL)


def test_readings_are_not_broadcast(spark, sf_small, capsys):
    jobs.area_weather_coverage(spark, sf_small).explain()
    assert "SortMergeJoin [station_id" in capsys.readouterr().out
