"""Feature tables for the peak classifiers.

*Hourly table*: one row per area and demand hour with ten features (hour,
market demand, demand, month, day, temperature, dew point, humidity, pressure,
weekday) and a peak-band label.  *Daily table*: one row per area and delivery
date with 111 features — demand at hour-endings 1-24 and its max/mean/min;
month, weekday, day; temperature, humidity and pressure at clock hours 0-23
with their max/mean/min — and a top-five-day label.  The scoring table builds
the same 111 columns from the forecast feeds, so one model serves both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakcast.functions.timecols import calendar_columns, hour_ending_ts, weekday_monday0
from peakcast.operators.cells import demand_cells
from peakcast.operators.pivot import hour_columns
from peakcast.operators.topk import label_top_days
from peakcast.plans.demand_reports import with_peak_bands
from peakcast.plans import forecast_feeds as ff
from peakcast.plans.weather_reports import hourly_readings
from peakcast.session import cut_lineage

DEMAND_HOURS = list(range(1, 25))
CLOCK_HOURS = list(range(24))
WEATHER_MEASURES = ["temp", "hum", "press"]

DAILY_FEATURES = (
    [f"demand_{h}" for h in DEMAND_HOURS] + ["demand_max", "demand_mean", "demand_min"]
    + ["month", "weekday", "day"]
    + [c for m in WEATHER_MEASURES for c in [f"{m}_{h}" for h in CLOCK_HOURS] + [f"{m}_max", f"{m}_mean", f"{m}_min"]]
)
HOURLY_FEATURES = ["hour", "market_demand", "demand", "month", "day", "temp", "dew", "hum", "press", "weekday"]
HOURLY_SERIES = ["market_demand", "demand", "temp", "dew", "hum", "press"]


def hourly_training_table(demand: DataFrame, weather: DataFrame, areas: DataFrame,
                          k: int = 5, radius: int = 3, anchor: str = "peak") -> DataFrame:
    """One row per area and valid demand hour with ten features and a peak-band label.

    By default the label is 1 on the hours of each year's top-``k`` days (per
    area) within ``radius`` hours of that day's peak hour; ``anchor`` selects
    another band rule (see ``demand_reports.with_peak_bands``).
    """
    cells = demand_cells(demand, with_market=True).drop("year")
    readings = hourly_readings(weather, ["temp", "dew", "hum", "press"])
    labelled = with_peak_bands(cells, [anchor], k, radius)
    rows = (labelled.join(areas.select("area_id", "station_id"), "area_id", "left")
            .join(readings.hint("merge"), ["station_id", "ts"], "left"))  # long, though its files are small
    cal = calendar_columns("ts")
    return rows.select("area_id", "ts", "hour", "market_demand", "demand", cal["month"].alias("month"),
                       cal["day"].alias("day"), "temp", "dew", "hum", "press",
                       cal["weekday"].alias("weekday"), F.col(anchor).alias("label"))


def hourly_series_long(training: DataFrame) -> DataFrame:
    """The six hourly measures as one long table of (area, metric, ts, y)."""
    long = training.unpivot(["area_id", "ts"], HOURLY_SERIES, "metric", "y")
    return long.where(F.col("y").isNotNull()).select("area_id", "metric", "ts", F.col("y").cast("double"))


def _mean(value: str, literal_mean: bool) -> Column:
    """The mean of present values; ``literal_mean`` also counts the maximum once more,
    as the older daily table did when it averaged after appending the max column."""
    if literal_mean:
        return (F.sum(value) + F.max(value)) / (F.count(value) + 1)
    return F.avg(value)


def _days_together(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """``hourly`` with all hours of a day in one partition.

    Spread over partitions, each hour would start a wide, mostly empty row of its
    day in its own task, and those rows would be shuffled in place of the hours.
    """
    return hourly.repartition(*keys, "date")


def _daily_demand(hourly: DataFrame, keys: list[str], literal_mean: bool = False) -> DataFrame:
    """Demand at hour-endings 1-24 plus max/mean/min, one row per keys and date.

    ``hourly`` are demand cells, which hold the hours of a day together.
    """
    return hourly.groupBy(*keys, "date").agg(
        *hour_columns("demand", DEMAND_HOURS, "demand", agg="avg"),
        F.max("demand").alias("demand_max"), _mean("demand", literal_mean).alias("demand_mean"),
        F.min("demand").alias("demand_min"))


def _daily_weather(hourly: DataFrame, keys: list[str], literal_mean: bool = False) -> DataFrame:
    """Hourly readings (clock hours 0-23) as 24 columns per measure plus max/mean/min.

    ``hourly`` holds one reading per keys and ts; all 81 columns come from one
    aggregate.
    """
    dated = hourly.withColumns({"date": F.to_date("ts"), "hour": F.hour("ts")})
    aggs = []
    for m in WEATHER_MEASURES:
        aggs += hour_columns(m, CLOCK_HOURS, m, agg="avg")
        aggs += [F.max(m).alias(f"{m}_max"), _mean(m, literal_mean).alias(f"{m}_mean"), F.min(m).alias(f"{m}_min")]
    return _days_together(dated, keys).groupBy(*keys, "date").agg(*aggs)


def _calendar_from_date() -> list[Column]:
    return [F.month("date").alias("month"), weekday_monday0("date").alias("weekday"),
            F.dayofmonth("date").alias("day")]


def daily_training_table(demand: DataFrame, weather: DataFrame, areas: DataFrame, k: int = 5,
                         literal_mean: bool = False) -> DataFrame:
    """One row per area and delivery date: 111 features and the top-``k``-day label.

    ``literal_mean`` reproduces the older means that also counted the maximum.
    """
    cells = demand_cells(demand).select("area_id", "date", "hour", "demand")
    daily = label_top_days(_daily_demand(cells, ["area_id"], literal_mean), ["area_id"], k, value="demand_max")
    readings = hourly_readings(weather, WEATHER_MEASURES)
    wx = _daily_weather(readings, ["station_id"], literal_mean)
    rows = (daily.join(areas.select("area_id", "station_id"), "area_id", "left")
            .join(wx, ["station_id", "date"], "left"))
    return rows.select("area_id", "date", *[F.col(c) for c in DAILY_FEATURES[:27]], *_calendar_from_date(),
                       *[F.col(c) for c in DAILY_FEATURES[30:]], "label")


def chosen_weather_forecast(hourly: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Each station's newest weather forecast requested by the end of ``as_of``."""
    if as_of is not None:
        cutoff = F.lit((as_of + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
        hourly = hourly.where(F.col("requested_at") < cutoff)
    newest = hourly.groupBy("station_id").agg(
        F.max(F.struct("requested_at", "forecast_id")).alias("_n"))
    newest = newest.select("station_id", F.col("_n.forecast_id").alias("forecast_id"))
    return hourly.join(newest, ["station_id", "forecast_id"], "left_semi")


def _forecast_demand(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The 27 demand features of each forecast day from a report's hourly rows."""
    hourly = rows.withColumn("demand", F.col("demand").cast("double"))
    return hourly.groupBy(*keys, "date").agg(
        *hour_columns("demand", DEMAND_HOURS, "demand", agg="avg"),
        F.max("demand").alias("demand_max"), F.avg("demand").alias("demand_mean"), F.min("demand").alias("demand_min"))


def known_weather_forecast(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """``runs`` (``station_id, issue_date``) with the newest forecast requested by the end of that day.

    An as-of join without pairing: runs and forecasts of a station are put in one
    order of time, and each run takes the last forecast before it.  A station has a
    few requests a day.
    """
    asked = forecasts.select("station_id", F.col("requested_at").alias("at"), F.lit(1).alias("asked"), "forecast_id",
                             F.lit(None).cast("date").alias("issue_date"))
    ends = runs.select("station_id", F.date_add("issue_date", 1).cast("timestamp_ntz").alias("at"), F.lit(0).alias("asked"),
                       F.lit(None).cast("long").alias("forecast_id"), "issue_date")
    before = Window.partitionBy("station_id").orderBy("at", "asked", "forecast_id")
    placed = asked.unionByName(ends).withColumn("forecast_id", F.last("forecast_id", ignorenulls=True).over(before))
    return placed.where("asked = 0 and forecast_id is not null").select("station_id", "issue_date", "forecast_id")


def past_scoring_tables(reports: DataFrame, forecasts: DataFrame, stations: DataFrame, areas: DataFrame,
                        first: dt.date) -> DataFrame:
    """``daily_scoring_table`` as it was on every issue date from ``first`` on, in one plan.

    One row per area, ``issue_date`` and forecast day.  Each area's report of that
    date meets the weather forecast that its station had by then.
    """
    issued = ff.report_rows(ff.parsed_reports(reports).where(F.col("issue_date") >= F.lit(first)))
    demand_days = cut_lineage(_forecast_demand(issued, ["area_id", "issue_date"]))
    runs = demand_days.select("area_id", "issue_date").distinct().join(areas.select("area_id", "station_id"), "area_id")
    hourly = ff.upsample_weather(forecasts, stations)
    wx = cut_lineage(_daily_weather(hourly.select("station_id", "forecast_id", "requested_at", "ts", *WEATHER_MEASURES),
                                    ["station_id", "forecast_id", "requested_at"]))
    known = known_weather_forecast(runs.select("station_id", "issue_date").distinct(),
                                   wx.select("station_id", "forecast_id", "requested_at").distinct())
    days = runs.join(known, ["station_id", "issue_date"]).join(wx, ["station_id", "forecast_id"]).where("date >= issue_date")
    joined = days.join(demand_days, ["area_id", "issue_date", "date"], "left")
    return joined.select("area_id", "issue_date", "date", *DAILY_FEATURES[:27], *_calendar_from_date(), *DAILY_FEATURES[30:])


def daily_labels(demand: DataFrame, k: int = 5) -> DataFrame:
    """``area_id, date, label`` of every recorded day, as in the daily training table."""
    daily = demand_cells(demand).groupBy("area_id", "date").agg(F.max("demand").alias("demand_max"))
    return label_top_days(daily, ["area_id"], k, value="demand_max").select("area_id", "date", "label")


def daily_scoring_table(reports: DataFrame, forecasts: DataFrame, stations: DataFrame,
                        areas: DataFrame, as_of: dt.date | None, roll_hour_24: bool = False) -> DataFrame:
    """The 111 daily features for the days the chosen weather forecast covers.

    Days come from the weather side (its horizon is the shorter one), from
    ``as_of`` on; demand
    columns come from the chosen report and are null where it has no day;
    calendar columns are derived after the join from the date itself.
    ``roll_hour_24`` moves each hour-ending 24 onto the next date, as the
    older scoring side did (training never did).
    """
    report = ff.newest_report_rows(reports, as_of)
    if roll_hour_24:
        report = report.withColumn("date", F.to_date(hour_ending_ts("date", "hour")))
    demand_days = _forecast_demand(report, ["area_id"])
    hourly = chosen_weather_forecast(ff.upsample_weather(forecasts, stations), as_of)
    wx = _daily_weather(hourly.select("station_id", "ts", *WEATHER_MEASURES), ["station_id"])
    if as_of is not None:
        wx = wx.where(F.col("date") >= F.lit(as_of))
    area_days = areas.select("area_id", "station_id").join(wx, "station_id")
    joined = area_days.join(demand_days, ["area_id", "date"], "left")
    return joined.select("area_id", "date", *[F.col(c) for c in DAILY_FEATURES[:27]], *_calendar_from_date(),
                         *[F.col(c) for c in DAILY_FEATURES[30:]])


OUTLOOK_MEASURES = ["demand", "temp", "hum", "press"]


def forecast_outlook(reports: DataFrame, forecasts: DataFrame, stations: DataFrame, areas: DataFrame,
                     as_of: dt.date | None, steps: int = 120) -> DataFrame:
    """Upcoming demand and weather forecast values per area, numbered by step,
    with each measure's maximum over the first ``steps`` hours."""
    report = ff.newest_report_rows(reports, as_of)
    demand = report.select("area_id", hour_ending_ts("date", "hour").alias("ts"),
                           F.lit("demand").alias("measure"), F.col("demand").cast("double").alias("value"))
    hourly = chosen_weather_forecast(ff.upsample_weather(forecasts, stations), as_of)
    wx = (areas.select("area_id", "station_id").join(hourly, "station_id")
          .select("area_id", "ts", *WEATHER_MEASURES)
          .unpivot(["area_id", "ts"], WEATHER_MEASURES, "measure", "value"))
    both = demand.unionByName(wx.select("area_id", "ts", "measure", "value"))
    w = Window.partitionBy("area_id", "measure").orderBy("ts")
    kept = both.withColumn("step", F.row_number().over(w)).where(F.col("step") <= steps)
    top = Window.partitionBy("area_id", "measure")
    return kept.select("area_id", "measure", F.col("step").cast("int"), "ts", "value",
                       F.max("value").over(top).alias("horizon_max"))


HOURLY_TRAINING_TABLE_SQL = """
WITH cells AS (
  SELECT area_id, date, hour, avg(demand) AS demand, avg(market_demand) AS market_demand,
         date::TIMESTAMP + hour * INTERVAL 1 HOUR AS ts
  FROM demand_hourly WHERE hour BETWEEN 1 AND 24 AND demand IS NOT NULL AND demand >= 0
  GROUP BY area_id, date, hour),
daily AS (SELECT area_id, date, max(demand) AS m FROM cells GROUP BY 1, 2),
ph AS (SELECT c.area_id, c.date, min(c.hour) AS peak_hour FROM cells c JOIN daily d USING (area_id, date)
       WHERE c.demand = d.m GROUP BY 1, 2),
top AS (SELECT * FROM (SELECT d.area_id, d.date, ph.peak_hour,
                              row_number() OVER (PARTITION BY d.area_id, year(d.date) ORDER BY d.m DESC, d.date) AS rk
                       FROM daily d JOIN ph USING (area_id, date)) WHERE rk <= 5),
wx AS (SELECT station_id, ts, avg(temp) AS temp, avg(dew) AS dew, avg(hum) AS hum, avg(press) AS press
       FROM weather_hourly WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT c.area_id, c.ts, c.hour, c.market_demand, c.demand, month(c.ts)::INT AS month, day(c.ts)::INT AS day,
       w.temp, w.dew, w.hum, w.press, (isodow(c.ts) - 1)::INT AS weekday,
       CASE WHEN t.area_id IS NOT NULL AND abs(c.hour - t.peak_hour) <= 3 THEN 1 ELSE 0 END AS label
FROM cells c LEFT JOIN load_areas a ON a.area_id = c.area_id
LEFT JOIN wx w ON w.station_id = a.station_id AND w.ts = c.ts
LEFT JOIN top t ON t.area_id = c.area_id AND t.date = c.date
"""

# Reference SQL for the daily table, spelled out per hour column by a rule.
DAILY_TRAINING_TABLE_SQL = (
    "WITH cells AS (SELECT area_id, date, hour, avg(demand) AS demand FROM demand_hourly "
    "WHERE hour BETWEEN 1 AND 24 AND demand IS NOT NULL AND demand >= 0 GROUP BY 1, 2, 3),\n"
    "d AS (SELECT area_id, date, "
    + ", ".join(f"max(demand) FILTER (WHERE hour = {h}) AS demand_{h}" for h in DEMAND_HOURS)
    + ", max(demand) AS demand_max, avg(demand) AS demand_mean, min(demand) AS demand_min "
    "FROM cells GROUP BY 1, 2),\n"
    "l AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY area_id, year(date) "
    "ORDER BY demand_max DESC, date) <= 5 THEN 1 ELSE 0 END AS label FROM d),\n"
    "h AS (SELECT station_id, ts, avg(temp) AS temp, avg(hum) AS hum, avg(press) AS press "
    "FROM weather_hourly WHERE ts IS NOT NULL GROUP BY 1, 2),\n"
    "w AS (SELECT station_id, ts::DATE AS date, "
    + ", ".join(
        ", ".join(f"avg({m}) FILTER (WHERE hour(ts) = {h}) AS {m}_{h}" for h in CLOCK_HOURS)
        + f", max({m}) AS {m}_max, avg({m}) AS {m}_mean, min({m}) AS {m}_min"
        for m in WEATHER_MEASURES)
    + " FROM h GROUP BY 1, 2)\n"
    "SELECT l.area_id, l.date, "
    + ", ".join(f"l.demand_{h}" for h in DEMAND_HOURS)
    + ", l.demand_max, l.demand_mean, l.demand_min, month(l.date)::INT AS month, "
    "(isodow(l.date) - 1)::INT AS weekday, day(l.date)::INT AS day, "
    + ", ".join(f"w.{c}" for c in DAILY_FEATURES[30:])
    + ", l.label FROM l LEFT JOIN load_areas a ON a.area_id = l.area_id "
    "LEFT JOIN w ON w.station_id = a.station_id AND w.date = l.date"
)


HOURLY_SERIES_LONG_SQL = f"""
WITH t AS ({HOURLY_TRAINING_TABLE_SQL})
SELECT area_id, metric, ts, y::DOUBLE AS y
FROM (UNPIVOT t ON market_demand, demand, temp, dew, hum, press INTO NAME metric VALUE y)
WHERE y IS NOT NULL
"""
