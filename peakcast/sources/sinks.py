"""Writers for the tables the jobs persist.

What a run replaces as a whole is written as a new version beside the earlier
ones and announced when it is complete.  Runs at the same time therefore never
meet in one folder, and a reader never sees half a table.  Earlier versions stay
until whoever runs the jobs removes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakcast.session import run_tag


def write_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder below ``root``, announce it and return its path."""
    name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{run_tag()}"
    write(f"{root}/versions/{name}")
    spark.range(1).select(F.lit(name)).coalesce(1).write.text(f"{root}/announced/{name}")
    return f"{root}/versions/{name}"


def newest_version(spark: SparkSession, root: str) -> str:
    """The folder of the version that was started last among the complete ones."""
    return f"{root}/versions/" + spark.read.text(f"{root}/announced/*").agg(F.max("value")).first()[0]


def write_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new version of the Parquet table at ``root``; returns the version's folder."""
    return write_version(df.sparkSession, root, lambda path: df.write.partitionBy(*partition_by or []).parquet(path))


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """One line per row, no header; part files follow ``df``'s sort order."""
    df.select(column).write.text(path)


def prediction_lines(preds: DataFrame) -> DataFrame:
    """Keyed text lines: the class, and 'p0,p1', each with 18 digits in exponent form."""
    fmt = "%.18e"
    return preds.select(
        "area_id", "date",
        F.format_string(fmt, F.col("prediction").cast("double")).alias("class_line"),
        F.concat(F.format_string(fmt, F.col("p0")), F.lit(","), F.format_string(fmt, F.col("p1"))).alias("prob_line"))


def read_snapshot(spark, path: str, issue_date) -> DataFrame:
    """The written forecast snapshot of one issue date; the filter prunes to its partition."""
    return spark.read.parquet(path).where(F.col("issue_date") == F.lit(issue_date))
