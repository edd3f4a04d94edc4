"""Forecast feeds against a plain-Python reading of the same documents."""

from __future__ import annotations

import datetime as dt
import json
import xml.etree.ElementTree as ET

import numpy as np
import pytest

from conftest import duck
from peakcast import jobs
from peakcast.plans import forecast_feeds as ff


def local(tag):
    return tag.rsplit("}", 1)[-1]


def children(el, name):
    return [c for c in el if local(c.tag) == name]


def brute_reports(tables_dir):
    con = duck(tables_dir)
    recs = con.execute("SELECT report_id, area_id, file_name, received_at, xml FROM forecast_reports").fetchall()
    latest = {}
    for r in recs:
        cur = latest.get(r[2])
        if cur is None or (r[3], r[0]) > (cur[3], cur[0]):
            latest[r[2]] = r
    rows = {}
    for rid, area, fname, _, xml in latest.values():
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            continue
        issue = dt.datetime.strptime(fname[-12:-4], "%Y%m%d").date()
        body = children(root, "DocBody")[0]
        for zd in children(body, "ZonalDemands")[:35]:
            date = dt.date.fromisoformat(children(zd, "DeliveryDate")[0].text.strip())
            first = children(zd, "ZonalDemand")[0]
            for dem in children(children(first, "Total")[0], "Demand"):
                hour = int(children(dem, "DeliveryHour")[0].text)
                mw = children(dem, "EnergyMW")[0].text
                val = int(mw) if mw and mw.strip() else None
                rows[(area, issue, date, hour)] = val
    return rows


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_ingest_reports_matches_python_parse(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {(r["area_id"], r["issue_date"], r["date"], r["hour"]): r["demand"]
           for r in jobs.ingest_forecast_reports(spark, tables_dir).collect()}
    assert got == brute_reports(tables_dir)


def test_report_check(spark, odd_dir):
    con = duck(odd_dir)
    recs = con.execute("SELECT report_id, file_name, xml FROM forecast_reports").fetchall()
    names = [r[1] for r in recs]
    got = {r["report_id"]: r for r in jobs.forecast_report_check(spark, odd_dir).collect()}
    for rid, fname, xml in recs:
        row = got[rid]
        assert row["copies"] == names.count(fname)
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            assert row["well_formed"] is False and row["days"] is None
            continue
        days = children(children(root, "DocBody")[0], "ZonalDemands")
        entries = [d for zd in days[:35]
                   for d in children(children(children(zd, "ZonalDemand")[0], "Total")[0], "Demand")]
        empty = sum(1 for d in entries if not (children(d, "EnergyMW")[0].text or "").strip())
        assert (row["well_formed"], row["days"], row["hours"], row["empty_values"]) == \
            (True, len(days), len(entries), empty)


def test_latest_merge_is_order_free(spark, sf_small):
    rows = brute_reports(sf_small)
    want = {}
    for (area, issue, date, hour), v in rows.items():
        if v is None:
            continue
        key = (area, date, hour)
        cur = want.get(key)
        if cur is None:
            want[key] = [issue, v, {issue}]
        else:
            cur[2].add(issue)
            if issue > cur[0]:
                cur[0], cur[1] = issue, v
    got = {(r["area_id"], r["date"], r["hour"]): (r["issue_date"], r["demand"], r["issues"])
           for r in jobs.latest_forecast_merge(spark, sf_small).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}


def test_hour_24_rolls_to_next_day(spark, sf_small):
    df = jobs.forecast_hour_24_rolled(spark, sf_small)
    bad = df.where("(clock_hour = 0) AND NOT (clock_date = date_add(to_date(ts), 0))").count()
    assert bad == 0
    r = df.where("clock_hour = 0").select("ts", "clock_date").first()
    assert r["ts"].hour == 0 and r["clock_date"] == r["ts"].date()


def brute_upsample(body, offset):
    pts = {}
    for p in json.loads(body)["list"]:
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=p["dt"], hours=offset)
        m = p.get("main") or {}
        pts.setdefault(t, []).append((m.get("temp"), m.get("humidity"), m.get("pressure")))
    start = min(pts)
    spine = [start + dt.timedelta(hours=i) for i in range(120)]
    secs = np.array([(s - start).total_seconds() for s in spine])
    out = {}
    for j, name in enumerate(("temp", "hum", "press")):
        known = sorted((t, np.mean([v[j] for v in vs if v[j] is not None]))
                       for t, vs in pts.items() if any(v[j] is not None for v in vs))
        xs = np.array([(t - start).total_seconds() for t, _ in known])
        ys = np.array([v for _, v in known])
        vals = np.interp(secs, xs, ys) if len(xs) else np.full(120, np.nan)
        vals[secs < (xs[0] if len(xs) else np.inf)] = np.nan
        out[name] = vals / (10.0 if name == "press" else 1.0)
    return spine, out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_ingest_weather_matches_numpy(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duck(tables_dir)
    recs = con.execute("""SELECT f.forecast_id, f.body, s.utc_offset_hours FROM weather_forecasts f
                          LEFT JOIN weather_stations s USING (station_id)""").fetchall()
    got = jobs.ingest_weather_forecasts(spark, tables_dir).toPandas()
    n_valid = 0
    for fid, body, offset in recs:
        try:
            json.loads(body)
        except ValueError:
            assert (got.forecast_id == fid).sum() == 0
            continue
        n_valid += 1
        spine, want = brute_upsample(body, offset or 0)
        g = got[got.forecast_id == fid].sort_values("ts")
        assert len(g) == 120
        assert [t.to_pydatetime() for t in g.ts] == spine
        for m in ("temp", "hum", "press"):
            assert np.allclose(np.nan_to_num(g[m].to_numpy(float), nan=-1e9),
                               np.nan_to_num(want[m], nan=-1e9), atol=1e-9)
    assert len(got) == 120 * n_valid


def test_weather_check_counts(spark, odd_dir):
    con = duck(odd_dir)
    got = {r["forecast_id"]: r for r in jobs.weather_forecast_check(spark, odd_dir).collect()}
    for fid, body in con.execute("SELECT forecast_id, body FROM weather_forecasts").fetchall():
        row = got[fid]
        try:
            lst = json.loads(body)["list"]
        except ValueError:
            assert row["valid"] is False and row["points"] is None
            continue
        dts = [p.get("dt") for p in lst]
        assert row["valid"] is True
        assert row["points"] == len(lst)
        assert row["no_main"] == sum(1 for p in lst if p.get("main") is None)
        assert row["null_temp"] == sum(1 for p in lst if (p.get("main") or {}).get("temp") is None)
        assert row["spacing_ok"] == all(b - a == 10800 for a, b in zip(dts, dts[1:]))


def test_revision_spread_and_snapshot(spark, odd_dir):
    rows = brute_reports(odd_dir)
    cells = {}
    for (area, issue, date, hour), v in rows.items():
        if v is not None:
            cells.setdefault((area, date, hour), {})[issue] = v
    want = {}
    for key, by_issue in cells.items():
        if len(by_issue) >= 2:
            vals = list(by_issue.values())
            want[key] = (len(by_issue), min(vals), max(vals), max(vals) - min(vals), by_issue[max(by_issue)])
    got = {(r["area_id"], r["date"], r["hour"]): (r["issues"], r["min_demand"], r["max_demand"], r["spread"],
                                                   r["latest_demand"])
           for r in jobs.forecast_revision_spread(spark, odd_dir).collect()}
    assert got == want
    day = dt.date(2018, 12, 1)
    snap = {(r["area_id"], r["issue_date"], r["date"], r["hour"]): r["demand"]
            for r in jobs.read_forecast_snapshot(spark, odd_dir, day).collect()}
    assert snap == {k: v for k, v in rows.items() if k[1] == day}


def test_forecast_accuracy(spark, sf_small):
    rows = brute_reports(sf_small)
    con = duck(sf_small)
    actual = {(a, d, h): v for a, d, h, v in con.execute(
        """SELECT area_id, date, hour, avg(demand) FROM demand_hourly
           WHERE hour BETWEEN 1 AND 24 AND demand IS NOT NULL AND demand >= 0 GROUP BY 1, 2, 3""").fetchall()}
    groups = {}
    for (area, issue, date, hour), v in rows.items():
        if v is None or (area, date, hour) not in actual:
            continue
        groups.setdefault((area, (date - issue).days), []).append((v, actual[(area, date, hour)]))
    got = {(r["area_id"], r["lead_day"]): r for r in jobs.forecast_accuracy(spark, sf_small).collect()}
    assert set(got) == set(groups)
    for key, pairs in groups.items():
        err = np.array([f - a for f, a in pairs])
        r = got[key]
        assert r["pairs"] == len(pairs)
        assert r["mae"] == pytest.approx(np.abs(err).mean())
        assert r["bias"] == pytest.approx(err.mean())
        pos = [abs(f - a) / a for f, a in pairs if a > 0]
        assert (r["mape"] is None and not pos) or r["mape"] == pytest.approx(np.mean(pos))


@pytest.mark.parametrize("name", ["weather_forecast_check", "weather_api_range"])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_weather_feed_sql(spark, request, which, name):
    from conftest import assert_same
    tables_dir = request.getfixturevalue(which)
    sql = {"weather_forecast_check": ff.WEATHER_FORECAST_CHECK_SQL, "weather_api_range": ff.WEATHER_API_RANGE_SQL}[name]
    assert_same(getattr(jobs, name)(spark, tables_dir), duck(tables_dir), sql)


def test_outlook_demand_matches_chosen_report(spark, sf_small):
    as_of = dt.date(2018, 12, 1)
    rows = brute_reports(sf_small)
    newest = {}
    for (area, issue, _, _) in rows:
        if issue <= as_of and issue > newest.get(area, dt.date.min):
            newest[area] = issue
    want = {}
    for (area, issue, date, hour), v in rows.items():
        if newest.get(area) == issue:
            ts = dt.datetime.combine(date, dt.time()) + dt.timedelta(hours=hour)
            want.setdefault(area, []).append((ts, v))
    got = jobs.forecast_outlook(spark, sf_small, as_of).where("measure = 'demand'").toPandas()
    assert set(got.area_id) == set(want)
    for area, pts in want.items():
        pts = sorted(pts)[:120]
        g = got[got.area_id == area].sort_values("step")
        assert list(g.step) == list(range(1, len(pts) + 1))
        assert [t.to_pydatetime() for t in g.ts] == [t for t, _ in pts]
        vals = [v for _, v in pts]
        assert [None if np.isnan(x) else x for x in g.value] == [None if v is None else float(v) for v in vals]
        top = max(v for v in vals if v is not None)
        assert (g.horizon_max == top).all()


def test_documents_are_parsed_once(spark, sf_small):
    plan = jobs.read_forecast_snapshot(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") == 1


@pytest.mark.parametrize("name", ["daily_scoring_table", "forecast_outlook"])
def test_only_the_newest_documents_are_parsed(spark, sf_small, monkeypatch, name):
    read, parse = [], ff.parsed_reports
    monkeypatch.setattr(ff, "parsed_reports", lambda reports: read.append(reports.select("area_id", "file_name").collect()) or parse(reports))
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_xml" not in plan  # what was parsed has been written down
    files = [r.file_name for rows in read for r in rows]
    assert len(files) == len(set(files)) and len(read[0]) == len({r.area_id for r in read[0]})
    issued = {(r[0], r[1]) for r in brute_reports(sf_small) if r[1] <= dt.date(2018, 12, 1)}
    assert 0 < len(files) < len(issued)


def test_forecast_hours_are_not_broadcast(spark, sf_small, capsys):
    jobs.forecast_accuracy(spark, sf_small).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
