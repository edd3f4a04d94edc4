"""Peak-day watch reports and the raw-folder reader, against SQL, plain Python and small planted cases."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from conftest import assert_same, duck
from peakcast import jobs
from peakcast.plans import watch_reports as wt
from peakcast.plans.features import DAILY_FEATURES
from peakcast.plans.forecast_feeds import newest_report_rows
from peakcast.plans.history import read_raw_folder
from peakcast.sources.tables import read_table


def test_restatement_matches_reference_sql(spark, odd_dir):
    assert_same(jobs.peak_day_restatement(spark, odd_dir), duck(odd_dir), wt.PEAK_DAY_RESTATEMENT_SQL)


def test_restatement_lists_agree_once_all_is_known(spark, sf_small):
    rows = jobs.peak_day_restatement(spark, sf_small, dt.datetime(2100, 1, 1)).collect()
    assert rows and all(r.old_rank == r.new_rank and r.old_max == r.new_max for r in rows)


def test_watch_ranks_forecasts_among_recorded_days(spark, sf_small):
    as_of = dt.date(2018, 12, 1)
    past, upcoming = defaultdict(list), defaultdict(dict)
    cells = duck(sf_small).execute("""SELECT area_id, date, max(d) FROM (SELECT area_id, date, hour, avg(demand) AS d FROM demand_hourly
        WHERE hour BETWEEN 1 AND 24 AND demand >= 0 AND date >= DATE '2018-01-01' GROUP BY ALL) GROUP BY ALL""").fetchall()
    for area, date, top in cells:
        if date < as_of:
            past[area].append((-top, date))
    snapshot = newest_report_rows(read_table(spark, sf_small, "forecast_reports"), as_of).collect()
    for r in snapshot:
        if r.date >= as_of and r.demand is not None:
            day = upcoming[r.area_id].setdefault(r.date, [])
            day.append((-r.demand, r.hour))
    found = jobs.peak_day_watch(spark, sf_small, as_of).collect()
    assert len(found) == sum(map(len, upcoming.values())) > 0
    for r in found:
        top, hour = min(upcoming[r.area_id][r.date])
        same_year = [(min(v)[0], d) for d, v in upcoming[r.area_id].items() if d.year == r.date.year]
        recorded = sorted(past[r.area_id]) if r.date.year == as_of.year else []
        assert (r.forecast_max, r.peak_hour) == (-top, hour)
        assert r.year_rank == sorted(same_year + recorded).index((top, r.date)) + 1
        assert r.expected_peak == (r.year_rank <= 5)
        assert r.to_beat == (pytest.approx(-recorded[4][0]) if len(recorded) >= 5 else None)


def test_feature_check_counts_nulls_and_values_out_of_range(spark):
    def table(rows):
        columns = "area_id long, " + ", ".join(f"{c} double" for c in DAILY_FEATURES)
        return spark.createDataFrame([(a, v, *[1.0] * (len(DAILY_FEATURES) - 1)) for a, v in rows], columns)

    first = DAILY_FEATURES[0]
    found = wt.scoring_feature_check(table([(1, 1.0), (1, 3.0), (2, None), (2, None)]), table([(1, 3.0), (1, 4.0), (2, 9.0), (3, None)]))
    rows = {r.feature: r for r in found.collect()}
    assert set(rows) == set(DAILY_FEATURES)
    assert tuple(rows[first])[1:] == (0.5, 0.25, 2.0, pytest.approx(16 / 3), 1)
    assert rows[DAILY_FEATURES[1]].outside == 0
    empty = wt.scoring_feature_check(table([]), table([])).collect()
    assert len(empty) == len(DAILY_FEATURES) and empty[0].train_null_share is None and empty[0].outside == 0


def test_raw_folder_is_read_at_any_depth(spark, tmp_path):
    # Made-up files: a cut demand line, one without a value, a copy in a subfolder, hour 24.
    demand = "\\\\Report\nDate,Hour,Market Demand,Area Demand\n2016-12-31,24,,299\n2001-01-01,1,5,\n2001-01-01,2,7,6\n2001-01-01,3,7,6"
    weather = '\ufeff"Climate Identifier","C1"\n\n"Date/Time","Year"\n"2018-10-01 05:00","2018","10","01","05:00","3.5"\n"2018-10-0'
    deep = tmp_path / "a" / "b c"
    deep.mkdir(parents=True)
    for folder in (tmp_path, deep):
        (folder / "PUB_Demand_LA+1 x_2016.csv").write_text(demand, encoding="utf-8")
    (deep / "eng-hourly.csv").write_text(weather, encoding="utf-8")
    rows = sorted(map(tuple, read_raw_folder(spark, str(tmp_path)).collect()), key=str)
    one = ("demand", "LA+1 x", dt.datetime(2001, 1, 1, 2), 7.0, 6.0, None, None, None, None)
    two = ("demand", "LA+1 x", dt.datetime(2017, 1, 1), None, 299.0, None, None, None, None)
    assert rows == [one, one, two, two, ("weather", "C1", dt.datetime(2018, 10, 1, 5), None, None, 3.5, None, None, None)]
