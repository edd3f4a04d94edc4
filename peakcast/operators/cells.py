"""Valid demand rows and demand cells.

A demand row is valid when its hour-ending lies in 1-24 and its demand is a
non-negative number.  A *cell* is one (area, delivery date, hour-ending): the
mean of its valid rows, so exact repeats and later revisions are averaged.
Cells are unique per area and hour, so any per-area work on cells is bounded by
the length of the history, however many raw rows a busy area lands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakcast.functions.timecols import hour_ending_ts

CELL_KEY = ["area_id", "date", "hour"]

# Raw rows per task when cells are made.  The memory of a task depends on this
# number alone, however long the history and whatever the session's partitions.
ROWS_PER_TASK = 1_000_000


def valid_demand_condition() -> Column:
    return (F.col("hour").between(1, 24) & F.col("demand").isNotNull()
            & (F.col("demand") >= 0))


def valid_demand(demand: DataFrame) -> DataFrame:
    return demand.where(valid_demand_condition())


def invalid_demand(demand: DataFrame) -> DataFrame:
    """Rows failing the validity rule (null conditions count as failing)."""
    return demand.where(~F.coalesce(valid_demand_condition(), F.lit(False)))


def days_together(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with each day's rows in one partition; long tables get more partitions, not larger ones."""
    parts = rows.count() // ROWS_PER_TASK + 1
    return rows.repartition(parts, *keys) if parts > 1 else rows.repartition(*keys)


def demand_cells(demand: DataFrame, with_market: bool = False) -> DataFrame:
    """One row per (area_id, date, hour) with the mean valid demand.

    Columns: area_id, zone_id, date, hour, demand[, market_demand], ts, year.
    All cells of an area's day lie in one partition, so what is then computed
    per day needs no further shuffle; a busy area spreads over its days.
    """
    aggs = [F.min("zone_id").alias("zone_id"), F.avg("demand").alias("demand")]
    if with_market:
        aggs.append(F.avg("market_demand").alias("market_demand"))
    cells = days_together(valid_demand(demand), ["area_id", "date"]).groupBy(*CELL_KEY).agg(*aggs)
    return cells.withColumns({"ts": hour_ending_ts("date", "hour"), "year": F.year("date")})
