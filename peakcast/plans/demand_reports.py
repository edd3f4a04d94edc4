"""Reports over the hourly demand history.

Every report starts from demand cells (see ``operators.cells``): the raw rows
are validated and collapsed per area and hour with a partial aggregate before
any window runs, so windows see at most one row per area-hour or area-day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakcast.functions.timecols import hour_ending_parts, hour_ending_ts, month_start, weekday_monday0
from peakcast.operators.cells import demand_cells, valid_demand
from peakcast.operators.topk import daily_peaks, top_k, top_k_days

# DuckDB reference SQL shares this preamble: valid rows averaged per cell.
CELLS_SQL = """
cells AS (
  SELECT area_id, min(zone_id) AS zone_id, date, hour, avg(demand) AS demand,
         date::TIMESTAMP + hour * INTERVAL 1 HOUR AS ts
  FROM demand_hourly
  WHERE hour BETWEEN 1 AND 24 AND demand IS NOT NULL AND demand >= 0
  GROUP BY area_id, date, hour)"""


def peak_days_by_year(demand: DataFrame, k: int = 5) -> DataFrame:
    """Each area's ``k`` highest-demand days per calendar year and their peak hour."""
    daily = daily_peaks(demand_cells(demand), ["area_id"])
    top = top_k_days(daily, ["area_id"], k)
    return top.select("area_id", F.col("year").cast("int"), F.col("rank").cast("int"),
                      "date", "daily_max", F.col("peak_hour").cast("int"))


PEAK_DAYS_BY_YEAR_SQL = f"""
WITH {CELLS_SQL},
daily AS (SELECT area_id, date, max(demand) AS daily_max FROM cells GROUP BY 1, 2),
ph AS (SELECT c.area_id, c.date, min(c.hour) AS peak_hour
       FROM cells c JOIN daily d ON c.area_id = d.area_id AND c.date = d.date
       WHERE c.demand = d.daily_max GROUP BY 1, 2),
ranked AS (
  SELECT d.area_id, year(d.date)::INT AS year,
         (row_number() OVER (PARTITION BY d.area_id, year(d.date)
                             ORDER BY d.daily_max DESC, d.date))::INT AS rank,
         d.date, d.daily_max, ph.peak_hour::INT AS peak_hour
  FROM daily d JOIN ph ON d.area_id = ph.area_id AND d.date = ph.date)
SELECT * FROM ranked WHERE rank <= 5
"""


def top_hours_by_year(demand: DataFrame, k: int = 100) -> DataFrame:
    """Each area's ``k`` highest-demand hours per calendar year."""
    cells = demand_cells(demand)
    top = top_k(cells, ["area_id", "year"], [F.desc("demand"), "date", "hour"], k)
    return top.select("area_id", F.col("year").cast("int"), F.col("rank").cast("int"),
                      "date", "hour", "demand")


TOP_HOURS_BY_YEAR_SQL = f"""
WITH {CELLS_SQL},
r AS (SELECT area_id, year(date)::INT AS year,
             (row_number() OVER (PARTITION BY area_id, year(date)
                                 ORDER BY demand DESC, date, hour))::INT AS rank,
             date, hour, demand FROM cells)
SELECT * FROM r WHERE rank <= 100
"""


def zone_hourly_totals(demand: DataFrame) -> DataFrame:
    """Hourly zone totals and the number of areas reporting."""
    cells = demand_cells(demand)
    return (cells.groupBy("zone_id", "date", "hour")
            .agg(F.sum("demand").alias("demand"), F.count("*").alias("areas")))


ZONE_HOURLY_TOTALS_SQL = f"""
WITH {CELLS_SQL}
SELECT zone_id, date, hour, sum(demand) AS demand, count(*) AS areas
FROM cells GROUP BY 1, 2, 3
"""


def zone_peak_days(demand: DataFrame, k: int = 5) -> DataFrame:
    """Each zone's ``k`` highest days per year from hourly zone totals."""
    totals = zone_hourly_totals(demand)
    best = F.max(F.struct(F.col("demand").alias("v"), (-F.col("hour")).alias("neg_hour"),
                          F.col("areas").alias("areas")))
    daily = (totals.groupBy("zone_id", "date").agg(best.alias("b"))
             .select("zone_id", "date", F.col("b.v").alias("daily_max"),
                     (-F.col("b.neg_hour")).alias("peak_hour"), F.col("b.areas").alias("areas")))
    top = top_k_days(daily, ["zone_id"], k)
    return top.select("zone_id", F.col("year").cast("int"), F.col("rank").cast("int"), "date",
                      "daily_max", F.col("peak_hour").cast("int"), "areas")


ZONE_PEAK_DAYS_SQL = f"""
WITH {CELLS_SQL},
t AS (SELECT zone_id, date, hour, sum(demand) AS demand, count(*) AS areas FROM cells GROUP BY 1, 2, 3),
d AS (SELECT zone_id, date, max(demand) AS daily_max FROM t GROUP BY 1, 2),
p AS (SELECT t.zone_id, t.date, min(t.hour) AS peak_hour FROM t JOIN d USING (zone_id, date)
      WHERE t.demand = d.daily_max GROUP BY 1, 2),
r AS (SELECT d.zone_id, year(d.date)::INT AS year,
             (row_number() OVER (PARTITION BY d.zone_id, year(d.date)
                                 ORDER BY d.daily_max DESC, d.date))::INT AS rank,
             d.date, d.daily_max, p.peak_hour::INT AS peak_hour, t.areas
      FROM d JOIN p USING (zone_id, date)
      JOIN t ON t.zone_id = d.zone_id AND t.date = d.date AND t.hour = p.peak_hour)
SELECT * FROM r WHERE rank <= 5
"""


def coincident_peak_share(demand: DataFrame, k: int = 5) -> DataFrame:
    """Each area's demand and share of the zone total at the zone's yearly peaks."""
    cells = demand_cells(demand).drop("year")
    peaks = zone_peak_days(demand, k).select(
        "zone_id", "year", "rank", "date", F.col("peak_hour").alias("hour"),
        F.col("daily_max").alias("zone_total"))
    at_peak = cells.join(peaks, ["zone_id", "date", "hour"])
    return (at_peak
            .select("zone_id", "year", "rank", "area_id", "demand", "zone_total",
                    F.try_divide(F.col("demand"), F.col("zone_total")).alias("share")))


COINCIDENT_PEAK_SHARE_SQL = f"""
WITH {CELLS_SQL},
t AS (SELECT zone_id, date, hour, sum(demand) AS demand FROM cells GROUP BY 1, 2, 3),
d AS (SELECT zone_id, date, max(demand) AS daily_max FROM t GROUP BY 1, 2),
p AS (SELECT t.zone_id, t.date, min(t.hour) AS peak_hour FROM t JOIN d USING (zone_id, date)
      WHERE t.demand = d.daily_max GROUP BY 1, 2),
r AS (SELECT d.zone_id, year(d.date)::INT AS year,
             (row_number() OVER (PARTITION BY d.zone_id, year(d.date)
                                 ORDER BY d.daily_max DESC, d.date))::INT AS rank,
             d.date, p.peak_hour
      FROM d JOIN p USING (zone_id, date))
SELECT r.zone_id, r.year, r.rank, c.area_id, c.demand, t.demand AS zone_total,
       c.demand / t.demand AS share
FROM r JOIN cells c ON c.zone_id = r.zone_id AND c.date = r.date AND c.hour = r.peak_hour
JOIN t ON t.zone_id = r.zone_id AND t.date = r.date AND t.hour = r.peak_hour
WHERE r.rank <= 5
"""


def peak_hour_histogram(demand: DataFrame, k: int = 5) -> DataFrame:
    """How often each hour-ending was the peak hour of an area's top day, per zone."""
    zones = demand_cells(demand).groupBy("area_id").agg(F.min("zone_id").alias("zone_id"))
    top = peak_days_by_year(demand, k).join(zones, "area_id")
    counts = top.groupBy("zone_id", "peak_hour").agg(F.count("*").alias("top_days"))
    w = Window.partitionBy("zone_id")
    return counts.withColumn("share", F.col("top_days") / F.sum("top_days").over(w))


PEAK_HOUR_HISTOGRAM_SQL = f"""
WITH p AS ({PEAK_DAYS_BY_YEAR_SQL}),
z AS (SELECT area_id, min(zone_id) AS zone_id FROM demand_hourly
      WHERE hour BETWEEN 1 AND 24 AND demand IS NOT NULL AND demand >= 0 GROUP BY 1),
c AS (SELECT z.zone_id, p.peak_hour, count(*) AS top_days FROM p JOIN z USING (area_id) GROUP BY 1, 2)
SELECT zone_id, peak_hour, top_days, top_days / sum(top_days) OVER (PARTITION BY zone_id) AS share FROM c
"""


def area_peak_rank(demand: DataFrame) -> DataFrame:
    """Areas of each zone ranked by their yearly peak hourly demand."""
    cells = demand_cells(demand)
    yearly = cells.groupBy("area_id", "year").agg(F.max("demand").alias("annual_peak"), F.min("zone_id").alias("zone_id"))
    # An area whose rows name several zones belongs to the least of them, in every year.
    zone = F.min("zone_id").over(Window.partitionBy("area_id"))
    peaks = yearly.withColumn("zone_id", zone)
    w = Window.partitionBy("zone_id", "year").orderBy(F.desc("annual_peak"), "area_id")
    return peaks.select("zone_id", F.col("year").cast("int"), "area_id", "annual_peak",
                        F.row_number().over(w).cast("int").alias("rank"))


AREA_PEAK_RANK_SQL = f"""
WITH {CELLS_SQL},
z AS (SELECT area_id, min(zone_id) AS zone_id FROM cells GROUP BY 1),
p AS (SELECT z.zone_id, year(c.date)::INT AS year, area_id, max(c.demand) AS annual_peak
      FROM cells c JOIN z USING (area_id) GROUP BY 1, 2, 3)
SELECT zone_id, year, area_id, annual_peak,
       (row_number() OVER (PARTITION BY zone_id, year ORDER BY annual_peak DESC, area_id))::INT AS rank
FROM p
"""


def monthly_peak_summary(demand: DataFrame) -> DataFrame:
    """Peak hour, its time, mean demand and load factor per area and month."""
    cells = demand_cells(demand).withColumn("month_start", month_start("date"))
    peak_at = F.min_by(F.struct("date", "hour"), F.struct(-F.col("demand"), "date", "hour"))
    agg = cells.groupBy("area_id", "month_start").agg(
        F.count("*").alias("cells"), F.max("demand").alias("peak_demand"),
        peak_at.alias("at"), F.avg("demand").alias("mean_demand"))
    return agg.select(
        "area_id", "month_start", "cells", "peak_demand",
        F.col("at.date").alias("peak_date"), F.col("at.hour").alias("peak_hour"), "mean_demand",
        F.when(F.col("peak_demand") != 0, F.col("mean_demand") / F.col("peak_demand")).alias("load_factor"))


MONTHLY_PEAK_SUMMARY_SQL = f"""
WITH {CELLS_SQL},
m AS (SELECT area_id, date_trunc('month', date)::DATE AS month_start, count(*) AS cells,
             max(demand) AS peak_demand, avg(demand) AS mean_demand FROM cells GROUP BY 1, 2),
p AS (SELECT c.area_id, date_trunc('month', c.date)::DATE AS month_start,
             arg_min(c.date, c.date::TIMESTAMP + c.hour * INTERVAL 1 HOUR) AS peak_date,
             arg_min(c.hour, c.date::TIMESTAMP + c.hour * INTERVAL 1 HOUR) AS peak_hour
      FROM cells c JOIN m ON c.area_id = m.area_id AND date_trunc('month', c.date)::DATE = m.month_start
      WHERE c.demand = m.peak_demand GROUP BY 1, 2)
SELECT m.area_id, m.month_start, m.cells, m.peak_demand, p.peak_date, p.peak_hour, m.mean_demand,
       CASE WHEN m.peak_demand <> 0 THEN m.mean_demand / m.peak_demand END AS load_factor
FROM m JOIN p USING (area_id, month_start)
"""


def weekday_hour_profile(demand: DataFrame) -> DataFrame:
    """Mean demand per area, weekday (Monday = 0) and hour-ending."""
    cells = demand_cells(demand).withColumn("weekday", weekday_monday0("date"))
    return (cells.groupBy("area_id", "weekday", "hour")
            .agg(F.count("*").alias("cells"), F.avg("demand").alias("mean_demand")))


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {CELLS_SQL}
SELECT area_id, (isodow(date) - 1)::INT AS weekday, hour, count(*) AS cells, avg(demand) AS mean_demand
FROM cells GROUP BY 1, 2, 3
"""


def year_bounds(demand: DataFrame) -> DataFrame:
    """First and last calendar year with valid demand per area."""
    return (valid_demand(demand).groupBy("area_id")
            .agg(F.min(F.year("date")).alias("first_year"), F.max(F.year("date")).alias("last_year")))


YEAR_BOUNDS_SQL = """
SELECT area_id, min(year(date))::INT AS first_year, max(year(date))::INT AS last_year
FROM demand_hourly WHERE hour BETWEEN 1 AND 24 AND demand IS NOT NULL AND demand >= 0
GROUP BY 1
"""


def demand_gap_report(demand: DataFrame) -> DataFrame:
    """Missing hours and the longest run of them between each area's first and last cell."""
    cells = demand_cells(demand).select("area_id", "ts")
    w = Window.partitionBy("area_id").orderBy("ts")
    gaps = cells.withColumn(
        "gap", F.timestamp_diff("HOUR", F.lag("ts").over(w), F.col("ts")) - 1)
    agg = gaps.groupBy("area_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count("*").alias("present"), F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"))
    expected = F.timestamp_diff("HOUR", F.col("first_ts"), F.col("last_ts")) + 1
    return agg.select(
        "area_id", "first_ts", "last_ts", expected.cast("long").alias("expected"), "present",
        (expected - F.col("present")).cast("long").alias("missing"),
        F.col("longest_gap").cast("long").alias("longest_gap"))


DEMAND_GAP_REPORT_SQL = f"""
WITH {CELLS_SQL},
g AS (SELECT area_id, ts, date_diff('hour', lag(ts) OVER (PARTITION BY area_id ORDER BY ts), ts) - 1 AS gap FROM cells)
SELECT area_id, min(ts) AS first_ts, max(ts) AS last_ts,
       date_diff('hour', min(ts), max(ts)) + 1 AS expected, count(*) AS present,
       date_diff('hour', min(ts), max(ts)) + 1 - count(*) AS missing,
       coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY 1
"""


def demand_quantiles_approx(demand: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile cell per area and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so the groups are
    combined map-side; every returned value is an actual cell value with rank
    error at most n / ``accuracy``.
    """
    cells = demand_cells(demand)
    q = F.percentile_approx("demand", [0.5, 0.9, 0.99], accuracy)
    agg = cells.groupBy("area_id", "year").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select("area_id", F.col("year").cast("int"), "n",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def demand_revision_report(demand: DataFrame) -> DataFrame:
    """Area hours reported with more than one demand value: first and latest loaded."""
    v = valid_demand(demand)
    first = F.min_by("demand", F.struct("loaded_at", -F.col("demand")))
    latest = F.max_by("demand", F.struct("loaded_at", "demand"))
    agg = v.groupBy("area_id", "date", "hour").agg(
        F.countDistinct("demand").alias("versions"), first.alias("first_demand"),
        latest.alias("latest_demand"))
    return (agg.where(F.col("versions") >= 2)
            .withColumn("change", F.col("latest_demand") - F.col("first_demand")))


DEMAND_REVISION_REPORT_SQL = """
WITH v AS (SELECT * FROM demand_hourly WHERE hour BETWEEN 1 AND 24 AND demand IS NOT NULL AND demand >= 0),
g AS (SELECT area_id, date, hour, count(DISTINCT demand) AS versions,
             min(loaded_at) AS first_at, max(loaded_at) AS last_at FROM v GROUP BY 1, 2, 3),
f AS (SELECT v.area_id, v.date, v.hour, max(v.demand) AS first_demand FROM v JOIN g USING (area_id, date, hour)
      WHERE v.loaded_at = g.first_at GROUP BY 1, 2, 3),
l AS (SELECT v.area_id, v.date, v.hour, max(v.demand) AS latest_demand FROM v JOIN g USING (area_id, date, hour)
      WHERE v.loaded_at = g.last_at GROUP BY 1, 2, 3)
SELECT g.area_id, g.date, g.hour, g.versions, f.first_demand, l.latest_demand,
       l.latest_demand - f.first_demand AS change
FROM g JOIN f USING (area_id, date, hour) JOIN l USING (area_id, date, hour)
WHERE g.versions >= 2
"""


def late_rows_report(demand: DataFrame, late_hours: int = 720) -> DataFrame:
    """Rows landing more than 30 days after their delivery month ended."""
    start = month_start("date")
    rows = demand.select("area_id", start.alias("month_start"), "loaded_at")
    month_end = F.add_months(F.col("month_start"), 1).cast("timestamp_ntz")
    late = F.col("loaded_at") > F.timestamp_add("HOUR", F.lit(late_hours), month_end)
    return rows.groupBy("area_id", "month_start").agg(
        F.count("*").alias("rows"), F.count_if(late).alias("late_rows"),
        F.max(F.floor(F.timestamp_diff("MICROSECOND", month_end, F.col("loaded_at")) / 86_400_000_000))
        .cast("long").alias("max_delay_days"))


LATE_ROWS_REPORT_SQL = """
WITH r AS (SELECT area_id, date_trunc('month', date)::DATE AS month_start, loaded_at FROM demand_hourly)
SELECT area_id, month_start, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > (month_start + INTERVAL 1 MONTH)::TIMESTAMP + INTERVAL 720 HOUR) AS late_rows,
       max(floor(date_sub('microsecond', (month_start + INTERVAL 1 MONTH)::TIMESTAMP, loaded_at::TIMESTAMP) / 86400000000)::BIGINT) AS max_delay_days
FROM r GROUP BY 1, 2
"""


def validate_demand_rows(demand: DataFrame) -> DataFrame:
    """Per source file: valid, invalid, repeated and revised row counts."""
    bad_hour = ~F.coalesce(F.col("hour").between(1, 24), F.lit(False))
    null_demand = F.col("demand").isNull()
    negative = F.coalesce(F.col("demand") < 0, F.lit(False))
    flags = demand.select(
        "*", bad_hour.alias("_bad_hour"), null_demand.alias("_null"), negative.alias("_neg"))
    counts = flags.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.count_if(~(F.col("_bad_hour") | F.col("_null") | F.col("_neg"))).alias("valid"),
        F.count_if("_bad_hour").alias("bad_hour"), F.count_if("_null").alias("null_demand"),
        F.count_if("_neg").alias("negative_demand"))
    dup = (demand.groupBy(*demand.columns).count()
           .groupBy("source_file").agg(F.sum(F.col("count") - 1).alias("repeated")))
    # A (key, file, value) version is revised when some other file holds a
    # different value for the key:  all versions - this file's - this value's + itself.
    versions = valid_demand(demand).select("area_id", "date", "hour", "source_file", "demand").distinct()
    key = ["area_id", "date", "hour"]
    n_all = F.count("*").over(Window.partitionBy(*key))
    n_file = F.count("*").over(Window.partitionBy(*key, "source_file"))
    n_value = F.count("*").over(Window.partitionBy(*key, "demand"))
    revised = (versions.withColumn("_others", n_all - n_file - n_value + 1)
               .where(F.col("_others") > 0)
               .select(*key, "source_file").distinct()
               .groupBy("source_file").agg(F.count("*").alias("revised_keys")))
    out = counts.join(dup, "source_file", "left").join(revised, "source_file", "left")
    return out.select("source_file", "rows", "valid", "bad_hour", "null_demand", "negative_demand",
                      F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"),
                      F.coalesce("revised_keys", F.lit(0)).cast("long").alias("revised_keys"))


VALIDATE_DEMAND_ROWS_SQL = """
WITH f AS (
  SELECT source_file, count(*) AS rows,
         count(*) FILTER (WHERE hour BETWEEN 1 AND 24 AND demand IS NOT NULL AND demand >= 0) AS valid,
         count(*) FILTER (WHERE NOT coalesce(hour BETWEEN 1 AND 24, false)) AS bad_hour,
         count(*) FILTER (WHERE demand IS NULL) AS null_demand,
         count(*) FILTER (WHERE demand < 0) AS negative_demand
  FROM demand_hourly GROUP BY 1),
d AS (SELECT source_file, sum(n - 1) AS repeated FROM
        (SELECT source_file, count(*) AS n FROM demand_hourly
         GROUP BY area_id, zone_id, date, hour, market_demand, demand, source_file, loaded_at) GROUP BY 1),
v AS (SELECT DISTINCT area_id, date, hour, source_file, demand FROM demand_hourly
      WHERE hour BETWEEN 1 AND 24 AND demand IS NOT NULL AND demand >= 0),
r AS (SELECT a.source_file, count(DISTINCT (a.area_id, a.date, a.hour)) AS revised_keys
      FROM v a JOIN v b ON a.area_id = b.area_id AND a.date = b.date AND a.hour = b.hour
      WHERE a.source_file <> b.source_file AND a.demand <> b.demand GROUP BY 1)
SELECT f.source_file, f.rows, f.valid, f.bad_hour, f.null_demand, f.negative_demand,
       coalesce(d.repeated, 0)::BIGINT AS repeated, coalesce(r.revised_keys, 0)::BIGINT AS revised_keys
FROM f LEFT JOIN d USING (source_file) LEFT JOIN r USING (source_file)
"""


def trailing_years(demand: DataFrame, as_of: dt.date = dt.date(2018, 12, 31), years: int = 3) -> DataFrame:
    """Rows whose date lies in the run year or the ``years - 1`` years before it.

    Written as a date range so it reaches the scan as a pushed filter.
    """
    lo = dt.date(as_of.year - years + 1, 1, 1)
    hi = dt.date(as_of.year, 12, 31)
    return demand.where(F.col("date").between(F.lit(lo), F.lit(hi)))


TRAILING_YEARS_SQL = """
SELECT * FROM demand_hourly WHERE year(date) BETWEEN 2016 AND 2018
"""


def seasonal_naive_error(demand: DataFrame, lag_hours: int = 168) -> DataFrame:
    """Error of the same-hour-last-week forecast per area."""
    cells = demand_cells(demand).select("area_id", "ts", "demand")
    prior = cells.select("area_id", F.timestamp_add("HOUR", F.lit(lag_hours), F.col("ts")).alias("ts"),
                         F.col("demand").alias("prior"))
    pairs = cells.join(prior, ["area_id", "ts"])
    err = F.abs(F.col("demand") - F.col("prior"))
    return pairs.groupBy("area_id").agg(
        F.count("*").alias("pairs"), F.avg(err).alias("mae"),
        F.avg(F.when(F.col("demand") > 0, err / F.col("demand"))).alias("mape"))


SEASONAL_NAIVE_ERROR_SQL = f"""
WITH {CELLS_SQL}
SELECT c.area_id, count(*) AS pairs, avg(abs(c.demand - p.demand)) AS mae,
       avg(CASE WHEN c.demand > 0 THEN abs(c.demand - p.demand) / c.demand END) AS mape
FROM cells c JOIN cells p ON c.area_id = p.area_id AND p.ts = c.ts - INTERVAL 168 HOUR
GROUP BY 1
"""


def forecast_horizon_frame(demand: DataFrame, periods: int = 24) -> DataFrame:
    """The ``periods`` hourly timestamps after each area's last valid cell."""
    # The last cell is where the last valid row is, so no cell needs to be made.
    last = valid_demand(demand).groupBy("area_id").agg(F.max(hour_ending_ts("date", "hour")).alias("last_ts"))
    steps = last.select("area_id", "last_ts", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"))
    ts = F.timestamp_add("HOUR", F.col("step"), F.col("last_ts"))
    framed = steps.select("area_id", F.col("step").cast("int"), ts.alias("ts"))
    date, hour = hour_ending_parts("ts")
    return framed.select("area_id", "step", "ts", date.alias("date"), hour.cast("int").alias("hour"))


FORECAST_HORIZON_FRAME_SQL = f"""
WITH {CELLS_SQL},
l AS (SELECT area_id, max(ts) AS last_ts FROM cells GROUP BY 1),
s AS (SELECT area_id, step::INT AS step, last_ts + step * INTERVAL 1 HOUR AS ts
      FROM l, range(1, 25) t(step))
SELECT area_id, step, ts,
       CASE WHEN hour(ts) = 0 THEN (ts::DATE - 1) ELSE ts::DATE END AS date,
       (CASE WHEN hour(ts) = 0 THEN 24 ELSE hour(ts) END)::INT AS hour
FROM s
"""


ANCHORS = ("peak", "whole_day", "midnight")


def with_peak_bands(cells: DataFrame, anchors: list[str], k: int = 5, radius: int = 3) -> DataFrame:
    """``cells`` with a 0/1 column per peak-band rule in ``anchors``, named after it.

    ``peak``: hours within ``radius`` of a top day's peak hour; ``whole_day``:
    every hour of a top day (both rank delivery dates); ``midnight``: 00:00,
    21:00, 22:00 and 23:00 of the top calendar days of the hour-ending
    timestamp, the band the original hourly model actually trained on.
    Only the few top days are joined to the cells.
    """
    if not set(anchors) <= set(ANCHORS):
        raise ValueError(f"anchors must be among {ANCHORS}")
    names, hits = cells.columns, {}
    if set(anchors) - {"midnight"}:
        top = (top_k_days(daily_peaks(cells, ["area_id"]), ["area_id"], k)
               .select("area_id", "date", F.col("peak_hour").alias("_peak_hour")))
        cells = cells.join(top, ["area_id", "date"], "left")
        hits["whole_day"] = F.col("_peak_hour").isNotNull()
        hits["peak"] = F.abs(F.col("hour") - F.col("_peak_hour")) <= radius
    if "midnight" in anchors:
        days = cells.groupBy("area_id", F.to_date("ts").alias("_cday")).agg(F.max("demand").alias("daily_max"))
        top = top_k_days(days, ["area_id"], k, day="_cday")
        # 00:00 of a calendar day is hour-ending 24 of the delivery date before it.
        hours = top.select("area_id", F.inline(F.array(
            F.struct(F.col("_cday").alias("date"), F.array(F.lit(21), F.lit(22), F.lit(23)).alias("_hours")),
            F.struct(F.date_sub("_cday", 1).alias("date"), F.array(F.lit(24)).alias("_hours")))))
        bands = hours.groupBy("area_id", "date").agg(F.flatten(F.collect_list("_hours")).alias("_band"))
        cells = cells.join(bands, ["area_id", "date"], "left")
        hits["midnight"] = F.array_contains("_band", F.col("hour"))
    return cells.select(*names, *[F.when(hits[a], 1).otherwise(0).alias(a) for a in anchors])


def label_peak_hours(demand: DataFrame, k: int = 5, radius: int = 3) -> DataFrame:
    """Peak-band labels of every cell under each of the three anchoring rules."""
    bands = with_peak_bands(demand_cells(demand), list(ANCHORS), k, radius)
    return bands.unpivot(["area_id", "ts"], list(ANCHORS), "anchor", "label")


LABEL_PEAK_HOURS_SQL = f"""
WITH {CELLS_SQL},
daily AS (SELECT area_id, date, max(demand) AS daily_max FROM cells GROUP BY 1, 2),
ph AS (SELECT c.area_id, c.date, min(c.hour) AS peak_hour FROM cells c JOIN daily d USING (area_id, date)
       WHERE c.demand = d.daily_max GROUP BY 1, 2),
top AS (SELECT * FROM (SELECT d.area_id, d.date, ph.peak_hour,
                              row_number() OVER (PARTITION BY d.area_id, year(d.date) ORDER BY d.daily_max DESC, d.date) AS rk
                       FROM daily d JOIN ph USING (area_id, date)) WHERE rk <= 5),
cd AS (SELECT area_id, ts::DATE AS cday, max(demand) AS m FROM cells GROUP BY 1, 2),
ctop AS (SELECT * FROM (SELECT area_id, cday, row_number() OVER (PARTITION BY area_id, year(cday) ORDER BY m DESC, cday) AS rk
                        FROM cd) WHERE rk <= 5)
SELECT c.area_id, c.ts, 'peak' AS anchor,
       CASE WHEN t.area_id IS NOT NULL AND abs(c.hour - t.peak_hour) <= 3 THEN 1 ELSE 0 END AS label
FROM cells c LEFT JOIN top t ON c.area_id = t.area_id AND c.date = t.date
UNION ALL
SELECT c.area_id, c.ts, 'whole_day', CASE WHEN t.area_id IS NOT NULL THEN 1 ELSE 0 END
FROM cells c LEFT JOIN top t ON c.area_id = t.area_id AND c.date = t.date
UNION ALL
SELECT c.area_id, c.ts, 'midnight',
       CASE WHEN t.area_id IS NOT NULL AND hour(c.ts) IN (0, 21, 22, 23) THEN 1 ELSE 0 END
FROM cells c LEFT JOIN ctop t ON c.area_id = t.area_id AND c.ts::DATE = t.cday
"""


def demand_version_history(demand: DataFrame) -> DataFrame:
    """Every value that an area hour's demand has had, and when it was current.

    The latest load counts; of rows loaded at once, the greatest demand.  Loading
    the same value again begins no version.  The last version has no end.
    """
    loads = valid_demand(demand).groupBy("area_id", "date", "hour", "loaded_at").agg(F.max("demand").alias("demand"))
    by_time = Window.partitionBy("area_id", "date", "hour").orderBy("loaded_at")
    changes = loads.withColumn("before", F.lag("demand").over(by_time)).where("before is null or before <> demand")
    return changes.select("area_id", "date", "hour", F.row_number().over(by_time).alias("version"), "demand",
                          F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_time).alias("valid_to"))


DEMAND_VERSION_HISTORY_SQL = """
WITH loads AS (SELECT area_id, date, hour, loaded_at, max(demand) AS demand FROM demand_hourly
               WHERE hour BETWEEN 1 AND 24 AND demand >= 0 GROUP BY ALL),
changes AS (SELECT * FROM loads WINDOW w AS (PARTITION BY area_id, date, hour ORDER BY loaded_at)
            QUALIFY lag(demand) OVER w IS DISTINCT FROM demand)
SELECT area_id, date, hour, (row_number() OVER w)::INT AS version, demand, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY area_id, date, hour ORDER BY loaded_at)
"""
