"""Reviews of past forecasts and models against plain Python and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same, duck
from peakcast import jobs
from peakcast.plans import demand_reports as dr
from peakcast.plans import peak_reviews as pr
from peakcast.plans.features import DAILY_FEATURES


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_versions_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(jobs.demand_version_history(spark, tables_dir), duck(tables_dir), dr.DEMAND_VERSION_HISTORY_SQL)


def test_returning_value_is_a_new_version(spark):
    loads = [(1, 100.0), (2, 100.0), (3, 103.0), (3, 90.0), (4, 100.0)]
    rows = [(7, dt.date(2018, 1, 1), 5, v, dt.datetime(2018, 2, d)) for d, v in loads]
    table = spark.createDataFrame(rows, "area_id long, date date, hour int, demand double, loaded_at timestamp_ntz")
    got = dr.demand_version_history(table).orderBy("version").collect()
    assert [(r.version, r.demand, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [(1, 100, 1, 3), (2, 103, 3, 4), (3, 100, 4, None)]


def call_review(daily, reports):
    """Every report ranked by itself."""
    peaks = set()
    for area, year in {(a, d.year) for a, d in daily}:
        peaks |= set(sorted((k for k in daily if k[0] == area and k[1].year == year), key=lambda k: (-daily[k], k[1]))[:5])
    out = {}
    for (area, issued), days in reports.items():
        for day in days:
            if (area, day) not in daily:
                continue
            ranked = [(-v, d) for d, v in days.items() if d.year == day.year]
            ranked += [(-v, d) for (a, d), v in daily.items() if a == area and d < issued and d.year == day.year]
            called, peak = day in [d for _, d in sorted(ranked)[:5]], (area, day) in peaks
            row = out.setdefault((day - issued).days, [0, 0, 0, 0])
            for i, met in enumerate((True, called, peak, called and peak)):
                row[i] += met
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_peak_calls_match_each_report(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    daily = {(a, d): m for a, d, m in duck(tables_dir).execute(
        f"WITH {dr.CELLS_SQL} SELECT area_id, date, max(demand) FROM cells GROUP BY ALL").fetchall()}
    reports = {}
    for r in jobs._forecast_rows(spark, tables_dir).where("hour between 1 and 24 and demand is not null and date >= issue_date").collect():
        days = reports.setdefault((r.area_id, r.issue_date), {})
        days[r.date] = max(days.get(r.date, 0), r.demand)
    want = call_review(daily, reports)
    got = jobs.peak_call_review(spark, tables_dir).collect()
    assert {r.lead_day: [r.days, r.calls, r.peaks, r.hits] for r in got} == want
    assert all(r.precision == (r.hits / r.calls if r.calls else None) and r.recall == (r.hits / r.peaks if r.peaks else None) for r in got)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_chances_match_all_past_forecasts(spark, request, which):
    tables_dir, as_of = request.getfixturevalue(which), dt.date(2018, 12, 10)
    daily = {(a, d): m for a, d, m in duck(tables_dir).execute(
        f"WITH {dr.CELLS_SQL} SELECT area_id, date, max(demand) FROM cells GROUP BY ALL").fetchall() if d < as_of}
    issues, days = {}, {}
    for r in jobs._forecast_rows(spark, tables_dir).collect():
        if r.issue_date <= as_of:
            issues[r.area_id] = max(issues.get(r.area_id, r.issue_date), r.issue_date)
        if r.hour in range(1, 25) and r.demand is not None and r.date >= r.issue_date:
            key = r.area_id, r.issue_date, r.date
            days[key] = max(days.get(key, r.demand), r.demand)
    past = [((d - i).days, f, daily[a, d]) for (a, i, d), f in days.items() if f > 0 and (a, d) in daily]
    want = {}
    for (a, i, d), f in days.items():
        if issues.get(a) == i and d >= as_of:
            highest = sorted((m for (b, e), m in daily.items() if b == a and e.year == d.year), reverse=True)
            beat = highest[4] if len(highest) > 4 else None
            pairs = [(p, m) for lead, p, m in past if lead == (d - i).days]
            chance = 1.0 if beat is None else sum(f * m > beat * p for p, m in pairs) / len(pairs) if pairs else None
            want[a, d] = ((d - i).days, f, beat, len(pairs), chance)
    got = jobs.peak_day_chance(spark, tables_dir, as_of).collect()
    assert want and len(got) == len(want)
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[r.area_id, r.date])


def test_counts_above_break_no_ties(spark):
    values = [(g, x) for g in (1, 2) for x in (0.0, 0.5, 0.5, 0.50001, 1.0, 3.0, 12.0, 40.0)] + [(1, 1.0)] * 50
    queries = [(g, x, i) for i, (g, x) in enumerate((g, x) for g in (1, 2, 3) for x in (-1.0, 0.0, 0.5, 0.9, 1.0, 12.0, 39.0, float("inf")))]
    got = pr.count_above(spark.createDataFrame(queries, "g int, ratio double, id int"), spark.createDataFrame(values, "g int, ratio double"), "g").collect()
    assert {r.id: r.above for r in got} == {i: sum(h == g and y > x for h, y in values) for g, x, i in queries}
