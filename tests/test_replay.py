"""Past daily runs, report profiles and the choice of readable reports and files."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from peakcast import jobs
from peakcast.plans import features as fe
from peakcast.plans import forecast_feeds as ff
from peakcast.plans import history as hi
from peakcast.sources import landed_text as lt
from peakcast.sources.tables import read_table

CUTOFF = dt.date(2018, 12, 1)


def reports_of(spark, tables_dir):
    return read_table(spark, tables_dir, "forecast_reports")


def test_past_scoring_tables_equal_each_days_own(spark, sf_small):
    tables = [read_table(spark, sf_small, n) for n in ("forecast_reports", "weather_forecasts", "weather_stations", "load_areas")]
    past = fe.past_scoring_tables(*tables, CUTOFF).cache()
    dates = [r.issue_date for r in past.select("issue_date").distinct().orderBy("issue_date").collect()]
    assert dates and min(dates) >= CUTOFF
    for day in (dates[0], dates[-1]):
        issued = past.where(F.col("issue_date") == day).drop("issue_date")
        own = fe.daily_scoring_table(*tables, day).join(issued.select("area_id").distinct(), "area_id", "left_semi")
        assert issued.count() == own.count() > 0
        assert issued.select(own.columns).exceptAll(own).count() == 0


def first_values(xml):
    """A report's days from its elements: the first known value of each hour."""
    days = {}
    name = lambda e: e.tag.rsplit("}", 1)[-1]
    child = lambda e, n: [c for c in e if name(c) == n]
    for day in child(child(ElementTree.fromstring(xml), "DocBody")[0], "ZonalDemands")[:35]:
        date = dt.date.fromisoformat(child(day, "DeliveryDate")[0].text.strip())
        for entry in child(child(child(day, "ZonalDemand")[0], "Total")[0], "Demand"):
            hour, value = (child(entry, n)[0].text for n in ("DeliveryHour", "EnergyMW"))
            if value and value.strip() and 1 <= int(hour) <= 24:
                days.setdefault(date, {}).setdefault(int(hour), int(value))
    return days


def test_day_profiles_keep_first_values(spark, sf_small):
    reports = reports_of(spark, sf_small)
    # Made up: the report's first hour is given again with another value.
    again = F.regexp_replace("xml", r"(?s)(<Demand>\s*<DeliveryHour>1</DeliveryHour>.*?</Demand>)",
                             "$1<Demand><DeliveryHour>1</DeliveryHour><EnergyMW>7</EnergyMW></Demand>")
    table = reports.withColumn("xml", again)
    want = {}
    for r in table.orderBy("received_at", "report_id").collect():
        key = r.area_id, dt.datetime.strptime(re.search(r"_(\d{8})\.xml$", r.file_name)[1], "%Y%m%d").date()
        try:
            want[key] = first_values(r.xml)
        except ElementTree.ParseError:
            want[key] = {}
    got = ff.forecast_day_profiles(table).collect()
    assert len(got) == sum(map(len, want.values())) > 0
    for r in got:
        hours = want[r.area_id, r.issue_date][r.date]
        assert [r[f"demand_{h}"] for h in range(1, 25)] == [hours.get(h) for h in range(1, 25)]
        assert (r.demand_max, r.demand_min) == (max(hours.values()), min(hours.values()))
        assert r.demand_mean == pytest.approx(sum(hours.values()) / len(hours))


@pytest.mark.parametrize("broken", [0, 1, 3])
def test_unreadable_reports_give_way_to_older_ones(spark, sf_small, broken):
    reports = reports_of(spark, sf_small)
    readable = ff.parsed_reports(reports).where("ok").select("area_id", "issue_date").collect()
    dates = {}
    for r in readable:
        dates.setdefault(r.area_id, set()).add(r.issue_date)
    cut = {a: sorted(d)[-broken:] if broken else [] for a, d in dates.items()}
    names = [f"{a}:{d:%Y%m%d}" for a, days in cut.items() for d in days]
    key = F.concat_ws(":", "area_id", F.regexp_extract("file_name", r"_(\d{8})\.xml$", 1))
    table = reports.withColumn("xml", F.when(key.isin(names), F.left("xml", F.lit(500))).otherwise(F.col("xml")))
    got = {r.area_id: r.issue_date for r in ff.newest_report_rows(table, None).select("area_id", "issue_date").distinct().collect()}
    assert got == {a: max(d - set(cut[a])) for a, d in dates.items() if d - set(cut[a])}


def test_only_the_latest_bodies_are_read_and_none_is_shuffled(spark, scratch):
    rows = [("a/PUB_Demand_X_2018.csv", "demand", dt.datetime(2018, 1, d), body) for d, body in ((1, "old"), (2, "new"), (2, "newer"), (2, "newer"))]
    spark.createDataFrame(rows, "file_path string, kind string, fetched_at timestamp_ntz, body string").repartition(2).write.parquet(f"{scratch}/landed.parquet")
    latest = lt.latest_fetch(spark.read.parquet(f"{scratch}/landed.parquet"))
    assert [r.body for r in latest.collect()] == ["newer"]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.split("\n") if "Exchange" in line]
    assert exchanges and not any("body" in line for line in exchanges)


def test_repeated_files_are_all_laid_out(spark, sf_small, scratch):
    files = read_table(spark, sf_small, "landed_files")
    twice = files.unionAll(files)
    assert lt.write_bodies(twice, f"{scratch}/bodies") == 2 * files.count()
    one, two = jobs.read_raw_folder(spark, sf_small), hi.read_raw_folder(spark, f"{scratch}/bodies")
    assert two.count() == 2 * one.count() > 0
    assert two.exceptAll(one.unionAll(one)).count() == 0
