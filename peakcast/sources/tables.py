"""Reading the landed Parquet tables by name from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "grid_zones", "weather_stations", "load_areas", "demand_hourly",
    "weather_hourly", "forecast_reports", "weather_forecasts", "landed_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
