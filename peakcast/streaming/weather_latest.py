"""Streaming merge of weather forecast responses into a current hourly forecast.

Each valid response becomes 120 hourly local-time rows (as in the batch
ingestion); per station and hour the row of the newest covering forecast wins
(latest ``requested_at``, then the greater forecast id).  Unparseable bodies
are quarantined per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakcast.plans.forecast_feeds import quarantined_forecasts, upsample_weather
from peakcast.sources.weather_json import valid_body
from peakcast.streaming.upsert import run_upsert

KEY = ["station_id", "ts"]
ORDER = ["requested_at", "forecast_id"]
PAYLOAD = ["requested_at", "forecast_id", "temp", "hum", "press"]
COLUMNS = ["station_id", "ts", "forecast_id", "temp", "hum", "press"]


def weather_forecast_stream_latest(spark: SparkSession, source: str, stations: DataFrame, state: str,
                                   max_files_per_trigger: int | None = None,
                                   file_filter: str | None = None) -> DataFrame:
    def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        good = batch.where(valid_body("body"))
        return upsample_weather(good, stations), quarantined_forecasts(batch)

    current = run_upsert(spark, source, state, split_batch, KEY, ORDER, PAYLOAD, max_files_per_trigger, file_filter)
    return current.select(*COLUMNS)
