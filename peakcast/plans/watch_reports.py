"""Reports read before and after a peak: restated peak days, upcoming ones, and features out of line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakcast.operators.cells import demand_cells, valid_demand
from peakcast.operators.topk import daily_peaks
from peakcast.plans.features import DAILY_FEATURES
from peakcast.plans.forecast_feeds import newest_report_rows
from peakcast.session import cut_lineage


def peak_day_restatement(demand: DataFrame, known_by: dt.datetime, k: int = 5) -> DataFrame:
    """Days that are or were among an area's ``k`` highest of a year, with both ranks.

    The earlier ranks use only rows loaded before ``known_by``, the current ones
    all rows.  Both states come from one aggregate of the history.
    """
    known = F.col("loaded_at") < F.lit(known_by.isoformat(sep=" ")).cast("timestamp_ntz")
    hours = valid_demand(demand).groupBy("area_id", "date", "hour").agg(
        F.avg("demand").alias("new"), F.avg(F.when(known, F.col("demand"))).alias("old"))
    days = hours.groupBy("area_id", "date").agg(F.max("new").alias("new"), F.max("old").alias("old")) \
        .withColumn("year", F.year("date"))

    def rank(value: str) -> Column:
        order = Window.partitionBy("area_id", "year").orderBy(F.desc_nulls_last(value), "date")
        return F.when(F.col(value).isNotNull(), F.row_number().over(order))

    ranked = days.withColumns({"old_rank": rank("old"), "new_rank": rank("new")})
    return ranked.where((F.col("old_rank") <= k) | (F.col("new_rank") <= k)).select("area_id", "year", "date", *[
        F.when(F.col(f"{state}_rank") <= k, F.col(value)).alias(name)
        for state in ("old", "new") for value, name in ((f"{state}_rank", f"{state}_rank"), (state, f"{state}_max"))])


PEAK_DAY_RESTATEMENT_SQL = "WITH " + ", ".join(f"""
{state}_cells AS (SELECT area_id, date, hour, avg(demand) AS demand FROM demand_hourly
  WHERE hour BETWEEN 1 AND 24 AND demand >= 0 AND {rows} GROUP BY ALL),
{state}_days AS (SELECT area_id, date, max(demand) AS m FROM {state}_cells GROUP BY ALL),
{state}_top AS (SELECT area_id, date, m, (row_number() OVER (PARTITION BY area_id, year(date) ORDER BY m DESC, date))::INT AS r
  FROM {state}_days QUALIFY r <= 5)""" for state, rows in (("old", "loaded_at < TIMESTAMP '2019-01-15'"), ("new", "true"))) + """
SELECT area_id, year(date)::INT AS year, date, o.r AS old_rank, o.m AS old_max, n.r AS new_rank, n.m AS new_max
FROM old_top o FULL JOIN new_top n USING (area_id, date)
"""


def peak_day_watch(demand: DataFrame, reports: DataFrame, as_of: dt.date, k: int = 5) -> DataFrame:
    """Forecast days from ``as_of`` on, ranked among the area's recorded days of the same year.

    ``to_beat`` is the ``k``-th highest recorded day so far.  Windows hold the
    days of one area and year.
    """
    recorded = daily_peaks(demand_cells(demand.where((F.col("date") < F.lit(as_of)) & (F.year("date") == as_of.year))), ["area_id"])
    hours = newest_report_rows(reports, as_of).where(
        (F.col("date") >= F.lit(as_of)) & F.col("demand").isNotNull() & F.col("hour").between(1, 24))
    upcoming = daily_peaks(hours.withColumn("demand", F.col("demand").cast("double")), ["area_id"])
    days = recorded.withColumn("past", F.lit(1)).unionByName(upcoming.withColumn("past", F.lit(0))).withColumn("year", F.year("date"))
    year = Window.partitionBy("area_id", "year")
    order = year.orderBy(F.desc("daily_max"), "date")
    ranked = days.withColumns({"year_rank": F.row_number().over(order),
                               "past_rank": F.sum("past").over(order.rowsBetween(Window.unboundedPreceding, 0))})
    held = F.when((F.col("past") == 1) & (F.col("past_rank") == k), F.col("daily_max"))
    return ranked.withColumn("to_beat", F.max(held).over(year)).where("past = 0").select(
        "area_id", "date", F.col("daily_max").alias("forecast_max"), F.col("peak_hour").cast("int").alias("peak_hour"),
        "year_rank", F.when(F.col("year_rank") <= k, 1).otherwise(0).alias("expected_peak"), "to_beat")


def scoring_feature_check(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Each daily feature's nulls and mean where learned and where scored, and values never seen.

    ``outside`` counts scoring values beyond the area's own training range.
    """
    def long(df: DataFrame) -> DataFrame:
        return df.select("area_id", *[F.col(c).cast("double") for c in DAILY_FEATURES]).unpivot(
            "area_id", DAILY_FEATURES, "feature", "value")

    learned = cut_lineage(long(training).groupBy("area_id", "feature").agg(
        F.count("*").alias("rows"), F.count("value").alias("present"), F.sum("value").alias("total"),
        F.min("value").alias("low"), F.max("value").alias("high")))
    beyond = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    scored = long(scoring).join(learned.select("area_id", "feature", "low", "high"), ["area_id", "feature"], "left") \
        .groupBy("feature").agg((1 - F.count("value") / F.count("*")).alias("score_null_share"),
                                F.avg("value").alias("score_mean"), F.count_if(beyond).alias("outside"))
    known = learned.groupBy("feature").agg((1 - F.sum("present") / F.sum("rows")).alias("train_null_share"),
                                           F.try_divide(F.sum("total"), F.sum("present")).alias("train_mean"))
    names = training.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, DAILY_FEATURES))).alias("feature"))
    return names.join(known, "feature", "left").join(scored, "feature", "left").select(
        "feature", "train_null_share", "score_null_share", "train_mean", "score_mean",
        F.coalesce("outside", F.lit(0)).alias("outside"))
