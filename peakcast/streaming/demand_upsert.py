"""Streaming upsert of landed demand rows into a current demand table.

Valid rows (hour-ending 1-24, non-null demand >= 0) compete per area, date and
hour: the latest ``loaded_at`` wins, then the greater demand, the greater
market demand (nulls lowest) and the greater source file, so a late row
carrying an older load time never replaces a newer reading.  Invalid rows are
quarantined per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakcast.operators.cells import invalid_demand, valid_demand
from peakcast.streaming.upsert import run_upsert

KEY = ["area_id", "date", "hour"]
ORDER = ["loaded_at", "demand", "market_demand", "source_file"]
COLUMNS = ["area_id", "date", "hour", "market_demand", "demand", "source_file", "loaded_at"]


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    return valid_demand(batch), invalid_demand(batch)


def demand_stream_upsert(spark: SparkSession, source: str, state: str,
                         max_files_per_trigger: int | None = None,
                         file_filter: str | None = None) -> DataFrame:
    current = run_upsert(spark, source, state, split_batch, KEY, ORDER, ORDER, max_files_per_trigger, file_filter)
    return current.select(*COLUMNS)
