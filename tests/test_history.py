"""Landed file parsing against a plain-Python reading of the same bodies."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pytest

from conftest import duck
from peakcast import jobs

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def latest(tables_dir, kind):
    rows = duck(tables_dir).execute(
        f"SELECT file_path, fetched_at, body FROM landed_files WHERE kind = '{kind}'").fetchall()
    best = {}
    for p, f, b in rows:
        if p not in best or f > best[p][0]:
            best[p] = (f, b)
    return {p: b for p, (f, b) in best.items()}


def brute_demand(tables_dir, years=(2016, 2018)):
    out = []
    for path, body in latest(tables_dir, "demand").items():
        lines = [ln.rstrip("\r") for ln in body.split("\n")]
        hdr = lines.index("Date,Hour,Market Demand,Area Demand") + 1
        name = path.rsplit("/", 1)[-1]
        code = re.match(r"PUB_Demand_(.*)_[^_]*$", name).group(1)
        for ln in lines[hdr:]:
            if not ln:
                continue
            parts = ln.split(",")
            if len(parts) != 4 or not re.match(r"^\d{4}-\d{2}-\d{2}$", parts[0].strip()):
                continue
            if not re.match(r"^\d+$", parts[1].strip()) or not 1 <= int(parts[1]) <= 24:
                continue
            if not NUMBER.match(parts[3].strip()):
                continue
            d = dt.date.fromisoformat(parts[0].strip())
            if not years[0] <= d.year <= years[1]:
                continue
            mk = float(parts[2]) if parts[2].strip() else None
            out.append((code, d, int(parts[1]), mk, float(parts[3]), path))
    return sorted(out, key=lambda t: (t[5], t[1], t[2]))


def test_refresh_demand_history(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    got = jobs.refresh_demand_history(spark, tables_dir).collect()
    have = sorted(((r["area_code"], r["date"], r["hour"], r["market_demand"], r["demand"], r["file_path"])
                   for r in got), key=lambda t: (t[5], t[1], t[2]))
    assert have == brute_demand(tables_dir)
    assert all(r["year"] == r["date"].year for r in got)


def brute_weather(tables_dir):
    out = []
    for path, body in latest(tables_dir, "weather").items():
        lines = [ln.rstrip("\r") for ln in body.lstrip("\ufeff").split("\n")]
        climate = next(re.match(r'^"Climate Identifier","(.*)"$', ln).group(1)
                       for ln in lines if ln.startswith('"Climate Identifier"'))
        hdr = next(i for i, ln in enumerate(lines) if ln.startswith('"Date/Time"')) + 1
        for ln in lines[hdr:]:
            if not ln:
                continue
            fields = next(csv.reader(io.StringIO(ln)))
            try:
                ts = dt.datetime.strptime(fields[0], "%Y-%m-%d %H:%M")
            except ValueError:
                continue
            if not re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$", fields[0]):
                continue
            fields += [""] * (24 - len(fields))

            def val(i):
                v = fields[i]
                return None if v.strip() in ("", "NA") else v

            def num(i):
                return float(val(i)) if val(i) is not None else None

            out.append((climate, ts, num(5), val(6), num(7), num(9), num(11), num(13), num(15), num(17),
                        num(19), num(21), val(23), path))
    return sorted(out, key=lambda t: (t[13], t[1]))


def test_refresh_weather_history(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    cols = ["climate_id", "ts", "temp", "temp_flag", "dew", "hum", "wind_dir", "wind_spd", "visibility",
            "press", "humidex", "wind_chill", "weather", "file_path"]
    got = jobs.refresh_weather_history(spark, tables_dir).collect()
    have = sorted((tuple(r[c] for c in cols) for r in got), key=lambda t: (t[13], t[1]))
    assert have == brute_weather(tables_dir)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_landed_file_check(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    recs = duck(tables_dir).execute("SELECT file_path, kind, fetched_at, body FROM landed_files").fetchall()
    got = jobs.landed_file_check(spark, tables_dir).collect()
    assert len(got) == len(recs)
    by_key = {}
    for r in got:
        by_key.setdefault((r["file_path"], r["fetched_at"]), []).append(r)
    for path, kind, fetched, body in recs:
        lines = [ln.rstrip("\r") for ln in body.lstrip("\ufeff").split("\n")]
        prefix = "Date," if kind == "demand" else '"Date/Time"'
        hdr = next((i + 1 for i, ln in enumerate(lines) if ln.startswith(prefix)), None)
        data = [ln for ln in lines[hdr:] if ln] if hdr else []
        row = by_key[(path, fetched)][0]
        assert row["header_line"] == hdr
        assert row["data_lines"] == len(data)
        assert row["cut"] == (not body.endswith("\n"))
        parsed = short = 0
        for ln in data:
            if kind == "demand":
                parts = ln.split(",")
                ok = (len(parts) == 4 and re.match(r"^\d{4}-\d{2}-\d{2}$", parts[0].strip())
                      and re.match(r"^\d+$", parts[1].strip()) and 1 <= int(parts[1]) <= 24
                      and NUMBER.match(parts[3].strip()))
                parsed += bool(ok)
            else:
                fields = next(csv.reader(io.StringIO(ln)))
                ok = bool(re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$", fields[0]))
                parsed += ok
                short += ok and len(fields) < 24
        assert (row["parsed_lines"], row["short_lines"]) == (parsed, short)
