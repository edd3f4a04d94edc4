"""Demand reports against DuckDB reference SQL on the landed tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from peakcast import jobs
from peakcast.plans import demand_reports as dr

CASES = [
    ("peak_days_by_year", dr.PEAK_DAYS_BY_YEAR_SQL),
    ("top_hours_by_year", dr.TOP_HOURS_BY_YEAR_SQL),
    ("zone_hourly_totals", dr.ZONE_HOURLY_TOTALS_SQL),
    ("zone_peak_days", dr.ZONE_PEAK_DAYS_SQL),
    ("coincident_peak_share", dr.COINCIDENT_PEAK_SHARE_SQL),
    ("peak_hour_histogram", dr.PEAK_HOUR_HISTOGRAM_SQL),
    ("area_peak_rank", dr.AREA_PEAK_RANK_SQL),
    ("monthly_peak_summary", dr.MONTHLY_PEAK_SUMMARY_SQL),
    ("weekday_hour_profile", dr.WEEKDAY_HOUR_PROFILE_SQL),
    ("year_bounds", dr.YEAR_BOUNDS_SQL),
    ("demand_gap_report", dr.DEMAND_GAP_REPORT_SQL),
    ("demand_revision_report", dr.DEMAND_REVISION_REPORT_SQL),
    ("late_rows_report", dr.LATE_ROWS_REPORT_SQL),
    ("validate_demand_rows", dr.VALIDATE_DEMAND_ROWS_SQL),
    ("trailing_years", dr.TRAILING_YEARS_SQL),
    ("seasonal_naive_error", dr.SEASONAL_NAIVE_ERROR_SQL),
    ("forecast_horizon_frame", dr.FORECAST_HORIZON_FRAME_SQL),
    ("label_peak_hours", dr.LABEL_PEAK_HOURS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql)


def test_quantiles_within_rank_bound(spark, sf_small):
    df = jobs.demand_quantiles_approx(spark, sf_small)
    con = duck(sf_small)
    cells = con.execute(f"WITH {dr.CELLS_SQL} SELECT area_id, year(date) AS y, demand FROM cells").fetchall()
    groups = {}
    for a, y, d in cells:
        groups.setdefault((a, y), []).append(d)
    rows = df.collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = sorted(groups[(r["area_id"], r["year"])])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            import math
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "returned value is not a cell value"
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_worked_peak_hour_tie_goes_to_earliest(spark):
    # Made-up rows for the test: a tie at hours 17 and 18, an hour 25 and a null demand.
    rows = [
        (1, 9, "2018-06-25", 14, 50.0), (1, 9, "2018-06-25", 17, 80.0),
        (1, 9, "2018-06-25", 18, 80.0), (1, 9, "2018-06-26", 3, 10.0),
        (1, 9, "2018-06-26", 25, 999.0), (1, 9, "2018-06-26", 4, None),
    ]
    import datetime as dt
    df = spark.createDataFrame(
        [(a, z, dt.date.fromisoformat(d), h, v, v, "f", dt.datetime(2018, 7, 1)) for a, z, d, h, v in rows],
        "area_id long, zone_id long, date date, hour int, market_demand double, demand double, "
        "source_file string, loaded_at timestamp_ntz")
    got = {(r["date"].isoformat(), r["rank"]): (r["daily_max"], r["peak_hour"])
           for r in dr.peak_days_by_year(df).collect()}
    assert got == {("2018-06-25", 1): (80.0, 17), ("2018-06-26", 2): (10.0, 3)}
