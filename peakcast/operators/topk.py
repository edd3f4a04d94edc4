"""Per-group top-k and ranking.

``row_number() <= k`` over a window is planned by Catalyst as a
WindowGroupLimit, so each task keeps only k rows per group before the final
window; every window here runs on daily or hourly aggregates whose groups are
bounded by the calendar, not by raw row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``keys`` group under ``order``.

    ``order`` must break every tie so the result is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def daily_peaks(cells: DataFrame, keys: list[str], value: str = "demand",
                day: str = "date", hour: str = "hour") -> DataFrame:
    """Each day's largest value and the earliest hour holding it.

    One aggregate: the maximum of (value, -hour) gives both at once.
    """
    best = F.max(F.struct(F.col(value).alias("v"), (-F.col(hour)).alias("neg_hour")))
    return (cells.groupBy(*keys, day).agg(best.alias("_best"))
            .select(*keys, day, F.col("_best.v").alias("daily_max"),
                    (-F.col("_best.neg_hour")).alias("peak_hour")))


def top_k_days(daily: DataFrame, keys: list[str], k: int = 5, value: str = "daily_max",
               day: str = "date") -> DataFrame:
    """The ``k`` highest days per key and calendar year; the earlier day wins ties."""
    daily = daily.where(F.col(value).isNotNull()).withColumn("year", F.year(day))
    return top_k(daily, keys + ["year"], [F.desc(value), F.asc(day)], k)


def label_top_days(daily: DataFrame, keys: list[str], k: int = 5, value: str = "daily_max",
                   day: str = "date", label: str = "label") -> DataFrame:
    """Label 1 on each year's ``k`` highest days, else 0 (null maxima never rank)."""
    w = Window.partitionBy(*keys, F.year(day)).orderBy(F.desc_nulls_last(value), F.asc(day))
    rank = F.row_number().over(w)
    return daily.withColumn(
        label, F.when(F.col(value).isNotNull() & (rank <= k), 1).otherwise(0))
