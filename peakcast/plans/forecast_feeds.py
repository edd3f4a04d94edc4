"""Demand forecast reports and weather forecast responses.

Parsing happens inside the scan tasks (``from_xml``/``from_json``), one
document per row, so the work spreads with the number of documents.  Merges of
overlapping issues are plain keyed aggregates (``max_by`` on the issue), which
give the same answer in any order and can be applied incrementally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakcast.functions.rowstats import row_stats
from peakcast.functions.timecols import hour_ending_ts
from peakcast.operators.cells import demand_cells
from peakcast.operators.pivot import hour_columns
from peakcast.operators.interpolate import interpolate_linear, time_spine
from peakcast.session import cut_lineage
from peakcast.sources import forecast_xml as fx
from peakcast.sources import weather_json as wj

REPORT_COLUMNS = ["area_id", "issue_date", "date", "hour", "demand", "file_name"]


def parsed_reports(reports: DataFrame, max_days: int = 35) -> DataFrame:
    """One row per file name: its hours, issue date and ``ok`` flag, from the latest received copy.

    Each document is parsed once, in the task that reads it; only the few
    numbers it holds are shuffled.  Copies are combined map-side, so a file
    landed many times never gathers in one task.  The issue date comes from the
    file name, so a filter on it reaches the scan and spares the parsing.
    """
    docs = reports.select("report_id", "area_id", "file_name", "received_at", fx.parse_report("xml").alias("doc"))
    read = docs.select("file_name", F.struct(
        "report_id", "area_id", "received_at", F.coalesce(fx.well_formed("doc"), F.lit(False)).alias("ok"),
        fx.report_hours("doc", max_days).alias("hours")).alias("copy"))
    best = F.max_by("copy", F.struct("copy.received_at", "copy.report_id"))
    return read.groupBy("file_name").agg(best.alias("copy")).select(
        "file_name", fx.issue_date_from_name("file_name").alias("issue_date"), "copy.*")


def report_rows(parsed: DataFrame) -> DataFrame:
    rows = parsed.where("ok").select("area_id", "issue_date", "file_name", F.inline("hours"))
    return rows.select(*REPORT_COLUMNS)


def report_quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("ok")).select("report_id", "area_id", "file_name", "received_at",
                                             F.lit("not well-formed XML").alias("reason"))


def parse_forecast_reports(reports: DataFrame, max_days: int = 35) -> tuple[DataFrame, DataFrame]:
    """(hourly snapshot rows, quarantined reports) from the landed XML reports."""
    parsed = parsed_reports(reports, max_days)
    return report_rows(parsed), report_quarantine(parsed)


def newest_report_rows(reports: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Hourly rows of each area's newest readable report issued by ``as_of`` (newest overall if None)."""
    return report_rows(newest_readable(reports, as_of))


def newest_readable(reports: DataFrame, as_of: dt.date | None) -> DataFrame:
    """``parsed_reports`` rows of each area's newest issue by ``as_of`` that holds hours.

    Issues are ranked without their documents.  Only the newest is parsed; an area
    where that one is unreadable tries the next one, then the next two, and so on.
    """
    issues = reports.select("report_id", "area_id", "file_name", "received_at").withColumn(
        "issue_date", fx.issue_date_from_name("file_name")).where("issue_date is not null")
    if as_of is not None:
        issues = issues.where(F.col("issue_date") <= F.lit(as_of))
    copy = F.max(F.struct("received_at", "report_id", "area_id")).alias("copy")
    newest_first = Window.partitionBy("area_id").orderBy(F.desc("issue_date"))
    waiting = cut_lineage(issues.groupBy("file_name", "issue_date").agg(copy).select("copy.report_id", "copy.area_id", "file_name", "issue_date")
                          .withColumn("age", F.dense_rank().over(newest_first)))
    found, oldest = None, 1
    while found is None or not waiting.isEmpty():
        chosen = waiting.where(F.col("age") <= oldest).select("report_id", "file_name")
        parsed = parsed_reports(reports.join(chosen, ["report_id", "file_name"], "left_semi")).where(F.col("ok") & (F.size("hours") > 0))
        parsed = cut_lineage(parsed.withColumn("_age", F.rank().over(newest_first)).where("_age = 1").drop("_age"))
        found = parsed if found is None else found.unionAll(parsed)
        waiting = cut_lineage(waiting.where(F.col("age") > oldest).join(parsed, "area_id", "left_anti"))
        oldest *= 2
    return found


def forecast_day_profiles(reports: DataFrame) -> DataFrame:
    """One row per report and delivery day, with its 24 hours as columns.

    An hour that a report gives more than once keeps its first value.
    """
    hours = list(range(1, 25))
    rows = parsed_reports(reports).where("ok").select("area_id", "issue_date", "file_name", F.posexplode("hours").alias("place", "entry"))
    known = rows.select("area_id", "issue_date", F.struct("file_name", "place").alias("order"), "entry.*").where(
        F.col("hour").between(1, 24) & F.col("demand").isNotNull() & F.col("date").isNotNull())
    days = known.groupBy("area_id", "issue_date", "date").agg(*hour_columns("demand", hours, "demand", agg="first", order="order"))
    columns = [f"demand_{h}" for h in hours]
    return days.select("*", *row_stats(columns, "demand"))


def forecast_report_check(reports: DataFrame, max_days: int = 35) -> DataFrame:
    """Per report: well-formed, days, hours and empty values, and copies of its file."""
    parsed = reports.select("report_id", "file_name", fx.parse_report("xml").alias("doc"))
    good = F.coalesce(fx.well_formed("doc"), F.lit(False))
    first_days = fx.day_entries("doc", max_days)
    entries = "coalesce(d.ZonalDemand[0].Total.Demand, array())"
    hours = F.aggregate(first_days, F.lit(0), lambda acc, d: acc + F.size(
        F.coalesce(d["ZonalDemand"][0]["Total"]["Demand"], F.array())))
    empty = F.expr(
        f"aggregate(slice(doc.DocBody.ZonalDemands, 1, {max_days}), 0, (acc, d) -> acc + "
        f"size(filter({entries}, e -> e.EnergyMW IS NULL OR trim(e.EnergyMW) = '')))")
    copies = reports.groupBy("file_name").agg(F.count("*").alias("copies"))
    counted = parsed.select(
        "report_id", "file_name", good.alias("well_formed"),
        F.when(good, F.coalesce(F.size("doc.DocBody.ZonalDemands"), F.lit(0))).cast("int").alias("days"),
        F.when(good, hours).cast("int").alias("hours"),
        F.when(good, empty).cast("int").alias("empty_values"))
    return counted.join(copies, "file_name").select(*counted.columns, "copies")


def forecast_hour_24_rolled(rows: DataFrame) -> DataFrame:
    """Forecast rows restated on clock dates: hour-ending 24 becomes 00:00 of the next day."""
    ts = hour_ending_ts("date", "hour")
    return rows.select("area_id", "issue_date", ts.alias("ts"), F.to_date(ts).alias("clock_date"),
                       F.hour(ts).alias("clock_hour"), "demand")


def latest_forecast_merge(rows: DataFrame) -> DataFrame:
    """One current value per area hour: the newest issue's non-null forecast."""
    known = rows.where(F.col("demand").isNotNull())
    return known.groupBy("area_id", "date", "hour").agg(
        F.max("issue_date").alias("issue_date"),
        F.max_by("demand", "issue_date").alias("demand"),
        F.countDistinct("issue_date").alias("issues"))


def forecast_revision_spread(rows: DataFrame) -> DataFrame:
    """Disagreement between issues forecasting the same area hour."""
    known = rows.where(F.col("demand").isNotNull())
    agg = known.groupBy("area_id", "date", "hour").agg(
        F.countDistinct("issue_date").alias("issues"), F.min("demand").alias("min_demand"),
        F.max("demand").alias("max_demand"), F.max_by("demand", "issue_date").alias("latest_demand"))
    return agg.where(F.col("issues") >= 2).select(
        "area_id", "date", "hour", "issues", "min_demand", "max_demand",
        (F.col("max_demand") - F.col("min_demand")).alias("spread"), "latest_demand")


def read_forecast_snapshot(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """The snapshot issued on ``as_of`` for every area that has one."""
    return rows.where(F.col("issue_date") == F.lit(as_of))


def forecast_accuracy(rows: DataFrame, demand: DataFrame) -> DataFrame:
    """Forecast error against recorded demand by area and lead day."""
    cells = demand_cells(demand).select("area_id", "date", "hour", F.col("demand").alias("actual"))
    # A report's file is small beside its hundreds of hours, so neither side may be broadcast by its estimated size.
    pairs = rows.where(F.col("demand").isNotNull()).hint("merge").join(cells, ["area_id", "date", "hour"])
    err = F.col("demand") - F.col("actual")
    return (pairs.withColumn("lead_day", F.datediff("date", "issue_date"))
            .groupBy("area_id", "lead_day").agg(
                F.count("*").alias("pairs"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"),
                F.avg(F.when(F.col("actual") > 0, F.abs(err) / F.col("actual"))).alias("mape")))


# ---------------------------------------------------------------- weather feed

WEATHER_POINT_KEYS = ["forecast_id", "station_id", "requested_at"]


def weather_forecast_check(forecasts: DataFrame) -> DataFrame:
    """Per response: parseable, number of points, points lacking readings, regular spacing."""
    ok = wj.valid_body("body")
    parsed = forecasts.select("forecast_id", "station_id", ok.alias("valid"),
                              wj.parse_body("body").alias("j"))
    lst = "coalesce(j.list, array())"
    spacing = F.expr(
        f"CASE WHEN size({lst}) < 2 THEN true ELSE coalesce(forall(sequence(1, size({lst}) - 1), "
        f"i -> {lst}[i].dt - {lst}[i - 1].dt = 10800), false) END")
    return parsed.select(
        "forecast_id", "station_id", "valid",
        F.when(F.col("valid"), F.expr(f"size({lst})")).cast("int").alias("points"),
        F.when(F.col("valid"), F.expr(f"size(filter({lst}, p -> p.main IS NULL))")).cast("int").alias("no_main"),
        F.when(F.col("valid"), F.expr(f"size(filter({lst}, p -> p.main.temp IS NULL))")).cast("int").alias("null_temp"),
        F.when(F.col("valid"), spacing).alias("spacing_ok"))


def quarantined_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.where(~wj.valid_body("body")).withColumn("reason", F.lit("body is not valid JSON"))


def upsample_weather(forecasts: DataFrame, stations: DataFrame, periods: int = 120) -> DataFrame:
    """Three-hourly forecast points as ``periods`` hourly rows per forecast, local time.

    Each measure is interpolated linearly in time between its known points;
    after the last it repeats, before the first it is null; pressure goes from
    hPa to kPa.  Points off the hourly spine still anchor the interpolation.
    """
    points = wj.explode_points(forecasts, WEATHER_POINT_KEYS)
    offsets = stations.select("station_id", F.col("utc_offset_hours").alias("_offset"))
    local = (points.join(offsets, "station_id", "left")
             .withColumn("ts", F.timestamp_add("HOUR", F.coalesce("_offset", F.lit(0)), wj.utc_time("dt"))))
    known = local.groupBy(*WEATHER_POINT_KEYS, "ts").agg(
        F.avg("temp").alias("temp"), F.avg("humidity").alias("hum"), F.avg("pressure").alias("press"))
    starts = known.groupBy(*WEATHER_POINT_KEYS).agg(F.min("ts").alias("start"))
    spine = time_spine(starts, WEATHER_POINT_KEYS, "start", periods=periods).withColumn("_spine", F.lit(True))
    both = spine.join(known, WEATHER_POINT_KEYS + ["ts"], "full")
    filled = interpolate_linear(both, ["forecast_id"], ["temp", "hum", "press"])
    return filled.where(F.col("_spine")).select(
        *WEATHER_POINT_KEYS, "ts", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"),
        "temp", "hum", (F.col("press") / 10.0).alias("press"))


def weather_api_range(forecasts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Raw forecast points between two UTC times, the newest forecast per station and time."""
    points = wj.explode_points(forecasts, WEATHER_POINT_KEYS).withColumn("ts_utc", wj.utc_time("dt"))
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    inside = points.where(F.col("ts_utc").between(lo, hi))
    best = F.max_by(F.struct("forecast_id", "temp", "humidity", "pressure"),
                    F.struct("requested_at", "forecast_id"))
    return (inside.groupBy("station_id", "ts_utc").agg(best.alias("b"))
            .select("station_id", "ts_utc", "b.forecast_id", "b.temp", "b.humidity", "b.pressure"))


WEATHER_FORECAST_CHECK_SQL = """
WITH v AS (SELECT forecast_id, station_id, body, json_valid(body) AS valid FROM weather_forecasts),
l AS (SELECT forecast_id, station_id, valid,
             CASE WHEN valid THEN json_extract(body, '$.list[*]') END AS pts FROM v),
d AS (SELECT *, list_transform(pts, lambda x: json_extract_string(x, '$.dt')::BIGINT) AS dts FROM l)
SELECT forecast_id, station_id, valid,
       (CASE WHEN valid THEN len(pts) END)::INT AS points,
       (CASE WHEN valid THEN len(list_filter(pts, lambda x: json_extract(x, '$.main') IS NULL)) END)::INT AS no_main,
       (CASE WHEN valid THEN len(list_filter(pts, lambda x: json_extract_string(x, '$.main.temp') IS NULL)) END)::INT
         AS null_temp,
       CASE WHEN valid THEN (len(dts) < 2 OR coalesce(list_bool_and(list_transform(range(1, len(dts)),
         lambda i: dts[i + 1] - dts[i] = 10800)), false)) END AS spacing_ok
FROM d
"""

# Reference SQL for the default range of the weather_api_range job.
WEATHER_API_RANGE_SQL = """
WITH v AS (SELECT forecast_id, station_id, requested_at, body FROM weather_forecasts WHERE json_valid(body)),
p AS (SELECT forecast_id, station_id, requested_at, unnest(json_extract(body, '$.list[*]')) AS x FROM v),
q AS (SELECT forecast_id, station_id, requested_at,
             make_timestamp(json_extract_string(x, '$.dt')::BIGINT * 1000000) AS ts_utc,
             json_extract_string(x, '$.main.temp')::DOUBLE AS temp,
             json_extract_string(x, '$.main.humidity')::DOUBLE AS humidity,
             json_extract_string(x, '$.main.pressure')::DOUBLE AS pressure FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, ts_utc ORDER BY requested_at DESC, forecast_id DESC) AS rn
      FROM q WHERE ts_utc BETWEEN TIMESTAMP '2018-11-01 00:00:00' AND TIMESTAMP '2018-12-31 23:00:00')
SELECT station_id, ts_utc, forecast_id, temp, humidity, pressure FROM r WHERE rn = 1
"""
