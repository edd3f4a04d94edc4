"""Reports over the hourly weather history.

Weather rows are keyed by station and local-standard-time clock hour.  Landed
files overlap and repeat, so most reports first collapse rows to one reading per
station and hour with a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakcast.functions.timecols import month_start
from peakcast.operators.cells import demand_cells
from peakcast.operators.interpolate import interpolate_linear, time_spine
from peakcast.operators.profile import profile_columns

MEASURES = ["temp", "dew", "hum", "wind_dir", "wind_spd", "visibility", "press", "humidex", "wind_chill"]
FLAGS = [f"{m}_flag" for m in MEASURES]


def hourly_readings(weather: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """One reading per (station_id, ts): the mean of each measure's non-null values."""
    return (weather.where(F.col("ts").isNotNull()).groupBy("station_id", "ts")
            .agg(*[F.avg(m).alias(m) for m in measures]))


def weather_hourly_dedup(weather: DataFrame) -> DataFrame:
    return (weather.where(F.col("ts").isNotNull()).groupBy("station_id", "ts")
            .agg(F.count("*").alias("rows"), F.countDistinct("source_file").alias("files"),
                 *[F.avg(m).alias(m) for m in MEASURES]))


WEATHER_HOURLY_DEDUP_SQL = """
SELECT station_id, ts, count(*) AS rows, count(DISTINCT source_file) AS files,
       avg(temp) AS temp, avg(dew) AS dew, avg(hum) AS hum, avg(wind_dir) AS wind_dir,
       avg(wind_spd) AS wind_spd, avg(visibility) AS visibility, avg(press) AS press,
       avg(humidex) AS humidex, avg(wind_chill) AS wind_chill
FROM weather_hourly WHERE ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_MAX_MEASURES = ["temp", "dew", "hum", "wind_spd", "visibility", "press", "humidex", "wind_chill"]


def weather_daily_max(weather: DataFrame) -> DataFrame:
    """Per station and local day, the maximum of every measure."""
    return (weather.where(F.col("ts").isNotNull())
            .groupBy("station_id", F.to_date("ts").alias("date"))
            .agg(*[F.max(m).alias(m) for m in DAILY_MAX_MEASURES]))


WEATHER_DAILY_MAX_SQL = """
SELECT station_id, ts::DATE AS date, max(temp) AS temp, max(dew) AS dew, max(hum) AS hum,
       max(wind_spd) AS wind_spd, max(visibility) AS visibility, max(press) AS press,
       max(humidex) AS humidex, max(wind_chill) AS wind_chill
FROM weather_hourly WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def degree_days(weather: DataFrame, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per station and day from mean hourly temperature."""
    hourly = (weather.where(F.col("ts").isNotNull() & F.col("temp").isNotNull())
              .groupBy("station_id", "ts").agg(F.avg("temp").alias("temp")))
    daily = hourly.groupBy("station_id", F.to_date("ts").alias("date")).agg(
        F.count("*").alias("hours"), F.avg("temp").alias("mean_temp"))
    return daily.withColumns({
        "hdd": F.greatest(F.lit(0.0), F.lit(base) - F.col("mean_temp")),
        "cdd": F.greatest(F.lit(0.0), F.col("mean_temp") - F.lit(base)),
    })


DEGREE_DAYS_SQL = """
WITH h AS (SELECT station_id, ts, avg(temp) AS temp FROM weather_hourly
           WHERE ts IS NOT NULL AND temp IS NOT NULL GROUP BY 1, 2),
d AS (SELECT station_id, ts::DATE AS date, count(*) AS hours, avg(temp) AS mean_temp FROM h GROUP BY 1, 2)
SELECT station_id, date, hours, mean_temp, greatest(0, 18 - mean_temp) AS hdd,
       greatest(0, mean_temp - 18) AS cdd FROM d
"""


def weather_flag_summary(weather: DataFrame) -> DataFrame:
    """Data quality per station and month: flags, nulls, partial rows, repeats."""
    dated = weather.where(F.col("ts").isNotNull()).withColumn("month_start", month_start(F.to_date("ts")))
    date_only = F.col("temp").isNull() & F.col("dew").isNull() & F.col("hum").isNull() & F.col("press").isNull()
    for f in FLAGS:
        date_only = date_only & F.col(f).isNull()
    monthly = dated.groupBy("station_id", "month_start").agg(
        F.count("*").alias("rows"), F.countDistinct("ts").alias("hours"),
        F.count_if(F.col("temp").isNull()).alias("temp_missing"),
        F.count_if(F.col("temp_flag") == "M").alias("temp_m_flag"),
        F.count_if(F.col("temp_flag") == "E").alias("temp_e_flag"),
        F.count_if(date_only).alias("date_only"))
    cut = weather.groupBy("station_id").agg(F.count_if(F.col("ts").isNull()).alias("cut_rows"))
    return (monthly.join(cut, "station_id", "left")
            .select("station_id", "month_start", "rows", "hours",
                    (F.col("rows") - F.col("hours")).alias("repeated"), "temp_missing", "temp_m_flag",
                    "temp_e_flag", "date_only", F.coalesce("cut_rows", F.lit(0)).alias("cut_rows")))


WEATHER_FLAG_SUMMARY_SQL = """
WITH m AS (
  SELECT station_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS rows,
         count(DISTINCT ts) AS hours,
         count(*) FILTER (WHERE temp IS NULL) AS temp_missing,
         count(*) FILTER (WHERE temp_flag = 'M') AS temp_m_flag,
         count(*) FILTER (WHERE temp_flag = 'E') AS temp_e_flag,
         count(*) FILTER (WHERE temp IS NULL AND dew IS NULL AND hum IS NULL AND press IS NULL
                           AND temp_flag IS NULL AND dew_flag IS NULL AND hum_flag IS NULL
                           AND wind_dir_flag IS NULL AND wind_spd_flag IS NULL AND visibility_flag IS NULL
                           AND press_flag IS NULL AND humidex_flag IS NULL AND wind_chill_flag IS NULL) AS date_only
  FROM weather_hourly WHERE ts IS NOT NULL GROUP BY 1, 2),
c AS (SELECT station_id, count(*) FILTER (WHERE ts IS NULL) AS cut_rows FROM weather_hourly GROUP BY 1)
SELECT m.station_id, m.month_start, m.rows, m.hours, m.rows - m.hours AS repeated, m.temp_missing,
       m.temp_m_flag, m.temp_e_flag, m.date_only, coalesce(c.cut_rows, 0) AS cut_rows
FROM m LEFT JOIN c USING (station_id)
"""


def weather_column_profile(weather: DataFrame, sparse_threshold: float = 0.8) -> DataFrame:
    return profile_columns(weather, sparse_threshold)


FILL_MEASURES = ["temp", "hum", "press"]


def fill_weather_gaps(weather: DataFrame, measures: list[str] = FILL_MEASURES) -> DataFrame:
    """A gap-free hourly history per station, interpolated linearly in time."""
    known = hourly_readings(weather, measures)
    bounds = known.groupBy("station_id").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    spine = time_spine(bounds, ["station_id"], "start", "end")
    joined = spine.join(known, ["station_id", "ts"], "left")
    missing = F.lit(False)
    for m in measures:
        missing = missing | F.col(m).isNull()
    joined = joined.withColumn("filled", missing)
    return interpolate_linear(joined, ["station_id"], measures).select(
        "station_id", "ts", *measures, "filled")


def area_weather_coverage(demand: DataFrame, weather: DataFrame, areas: DataFrame) -> DataFrame:
    """Share of each area's demand hours with a temperature reading from its station."""
    cells = demand_cells(demand).select("area_id", "ts")
    with_station = cells.join(areas.select("area_id", "station_id"), "area_id", "left")
    temps = (weather.where(F.col("ts").isNotNull() & F.col("temp").isNotNull())
             .select("station_id", "ts").distinct().withColumn("_hit", F.lit(1)))
    # Two columns of a well-compressed table look small enough to broadcast; they have a row per station and hour.
    joined = with_station.join(temps.hint("merge"), ["station_id", "ts"], "left")
    agg = joined.groupBy("area_id").agg(F.count("*").alias("cells"),
                                        F.count("_hit").alias("with_temp"))
    return agg.withColumn("share", F.col("with_temp") / F.col("cells"))


AREA_WEATHER_COVERAGE_SQL = """
WITH cells AS (
  SELECT DISTINCT area_id, date::TIMESTAMP + hour * INTERVAL 1 HOUR AS ts
  FROM demand_hourly WHERE hour BETWEEN 1 AND 24 AND demand IS NOT NULL AND demand >= 0),
t AS (SELECT DISTINCT station_id, ts FROM weather_hourly WHERE ts IS NOT NULL AND temp IS NOT NULL)
SELECT c.area_id, count(*) AS cells, count(t.ts) AS with_temp, count(t.ts) / count(*) AS share
FROM cells c LEFT JOIN load_areas a ON a.area_id = c.area_id
LEFT JOIN t ON t.station_id = a.station_id AND t.ts = c.ts
GROUP BY 1
"""


def _fill_sql() -> str:
    """Reference SQL for fill_weather_gaps, spelled out per measure by one rule."""
    up = "OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    down = "OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    scans = ", ".join(
        f"last_value({m} IGNORE NULLS) {up} AS {m}_pv, "
        f"last_value(CASE WHEN {m} IS NOT NULL THEN t END IGNORE NULLS) {up} AS {m}_pt, "
        f"first_value({m} IGNORE NULLS) {down} AS {m}_nv, "
        f"first_value(CASE WHEN {m} IS NOT NULL THEN t END IGNORE NULLS) {down} AS {m}_nt"
        for m in FILL_MEASURES)
    filled = ", ".join(
        f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN {m}_pv IS NULL THEN NULL "
        f"WHEN {m}_nv IS NULL OR {m}_nt = {m}_pt THEN {m}_pv "
        f"ELSE {m}_pv + ({m}_nv - {m}_pv) * (t - {m}_pt) / ({m}_nt - {m}_pt) END AS {m}"
        for m in FILL_MEASURES)
    missing = " OR ".join(f"{m} IS NULL" for m in FILL_MEASURES)
    return (
        "WITH k AS (SELECT station_id, ts, " + ", ".join(f"avg({m}) AS {m}" for m in FILL_MEASURES)
        + " FROM weather_hourly WHERE ts IS NOT NULL GROUP BY 1, 2),\n"
        "b AS (SELECT station_id, min(ts) AS s, max(ts) AS e FROM k GROUP BY 1),\n"
        "sp AS (SELECT station_id, unnest(generate_series(s, e, INTERVAL 1 HOUR)) AS ts FROM b),\n"
        "j AS (SELECT sp.station_id, sp.ts, " + ", ".join(f"k.{m}" for m in FILL_MEASURES)
        + ", epoch(sp.ts)::DOUBLE AS t FROM sp LEFT JOIN k ON k.station_id = sp.station_id AND k.ts = sp.ts),\n"
        f"w AS (SELECT *, {scans}, ({missing}) AS filled FROM j)\n"
        f"SELECT station_id, ts, {filled}, filled FROM w"
    )


FILL_WEATHER_GAPS_SQL = _fill_sql()
