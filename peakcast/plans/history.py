"""Refreshing the demand and weather history from raw landed files.

Each refresh parses the latest fetch of every landed file, quarantines the
lines that do not parse (with path and line number) and rewrites the whole
history table partitioned by year, so readers filtering on year prune files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakcast.functions.timecols import hour_ending_ts
from peakcast.sources import landed_text as lt

MEASURES = ["temp", "dew", "hum", "wind_dir", "wind_spd", "visibility", "press", "humidex", "wind_chill"]


def demand_lines(files: DataFrame) -> DataFrame:
    return lt.file_lines(files.where(F.col("kind") == "demand"), lambda line: line == lt.DEMAND_HEADER)


def parsed_demand_lines(files: DataFrame) -> DataFrame:
    f = lt.demand_fields("line")
    return demand_lines(files).where("is_data").select("file_path", "line_no", "line", *[c.alias(n) for n, c in f.items()])


def parsed_weather_lines(files: DataFrame) -> DataFrame:
    data = weather_lines(files).where("is_data")
    parsed = data.select("file_path", "line_no", "line", "climate_id", lt.weather_row("line").alias("r"))
    return parsed.withColumn("ts", lt.weather_ts(F.col("r.date_time")))


def weather_value(name: str) -> Column:
    return lt.blank_to_null(F.col(f"r.{name}")).try_cast("double").alias(name)


def read_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows of every demand and weather file at any depth below ``folder``.

    A file's own header tells its kind.  Every year and every copy stays; lines that
    do not parse are left out, as is a demand file's last line unless a newline ends it.
    """
    read = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    path = F.try_url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    weather = F.col("value").contains("\n" + lt.WEATHER_HEADER_PREFIX)
    tail = F.length(F.substring_index("value", "\n", -1))
    files = read.select(
        path.alias("file_path"), F.when(weather, "weather").otherwise("demand").alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.when(weather, F.col("value")).otherwise(F.left("value", F.length("value") - tail)).alias("body"))
    demand = parsed_demand_lines(files).where("ok").select(
        F.lit("demand").alias("kind"), lt.area_code_from_path("file_path").alias("series"),
        hour_ending_ts("date", "hour").alias("ts"), "market_demand", "demand")
    readings = parsed_weather_lines(files).where(F.col("ts").isNotNull()).select(
        F.lit("weather").alias("kind"), F.col("climate_id").alias("series"), "ts", *map(weather_value, ("temp", "dew", "hum", "press")))
    return demand.unionByName(readings, allowMissingColumns=True)


def parse_demand_history(files: DataFrame, as_of: dt.date, years: int = 3) -> tuple[DataFrame, DataFrame]:
    """(history rows, quarantined lines) from the latest fetch of each demand file."""
    parsed = parsed_demand_lines(lt.latest_fetch(files.where(F.col("kind") == "demand")))
    rows = parsed.where("ok").where(F.year("date").between(as_of.year - years + 1, as_of.year)).select(
        lt.area_code_from_path("file_path").alias("area_code"), "date", "hour", "market_demand", "demand",
        F.year("date").alias("year"), "file_path")
    bad = parsed.where(~F.col("ok")).select("file_path", "line_no", "line",
                                            F.lit("unparseable demand line").alias("reason"))
    return rows, bad


def weather_lines(files: DataFrame) -> DataFrame:
    return lt.file_lines(files.where(F.col("kind") == "weather"), lambda line: line.startswith(lt.WEATHER_HEADER_PREFIX))


def parse_weather_history(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hourly rows, quarantined lines) from the latest fetch of each weather file."""
    parsed = parsed_weather_lines(lt.latest_fetch(files.where(F.col("kind") == "weather")))
    rows = parsed.where(F.col("ts").isNotNull()).select(
        "climate_id", "ts",
        weather_value("temp"),
        lt.blank_to_null(F.col("r.temp_flag")).alias("temp_flag"),
        *map(weather_value, MEASURES[1:]),
        lt.blank_to_null(F.col("r.weather")).alias("weather"), "file_path")
    rows = rows.select("climate_id", "ts", "temp", "temp_flag", *MEASURES[1:], "weather", "file_path")
    bad = parsed.where(F.col("ts").isNull()).select(
        "file_path", "line_no", "line", F.lit("timestamp does not parse").alias("reason"))
    return rows, bad


def landed_file_check(files: DataFrame) -> DataFrame:
    """One row per landed file row: header position, data, parsed and short lines, cut end.

    Lines of every year count, and so do files that a later fetch replaced.
    """
    ended = files.withColumn("cut", ~F.col("body").endswith("\n"))
    lines = lt.file_lines(ended, lambda line: F.when(F.col("kind") == "demand", line.startswith("Date,")).otherwise(
        line.startswith(lt.WEATHER_HEADER_PREFIX)), ["cut"])
    demand_ok = lt.demand_fields("line")["ok"]
    wts = lt.weather_ts(lt.weather_row("line")["date_time"])
    weather_ok = wts.isNotNull()
    parsed = F.when(F.col("kind") == "demand", demand_ok).otherwise(weather_ok)
    short = (F.col("kind") == "weather") & weather_ok & (lt.field_count("line") < 24)
    per_line = lines.select(
        "_file_row", "file_path", "kind", "fetched_at", "cut", "header_line", "is_data",
        (F.col("is_data") & F.coalesce(parsed, F.lit(False))).alias("_parsed"),
        (F.col("is_data") & F.coalesce(short, F.lit(False))).alias("_short"))
    counts = per_line.groupBy("_file_row").agg(
        F.first("file_path").alias("file_path"), F.first("kind").alias("kind"),
        F.first("fetched_at").alias("fetched_at"), F.first("cut").alias("cut"),
        F.min("header_line").cast("int").alias("header_line"),
        F.count_if("is_data").alias("data_lines"), F.count_if("_parsed").alias("parsed_lines"),
        F.count_if("_short").alias("short_lines"))
    return counts.select(
        "file_path", "kind", "fetched_at", "header_line", "data_lines", "parsed_lines", "short_lines", "cut")
