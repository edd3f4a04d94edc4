"""How well past forecasts and past models would have picked out the peak days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakcast.operators.cells import demand_cells
from peakcast.operators.topk import daily_peaks, top_k_days
from peakcast.plans import classifier as cl
from peakcast.plans.features import DAILY_FEATURES
from peakcast.session import cut_lineage

#: Parts of a whole by which ratios are grouped before they are ranked, and the largest ratio with groups of its own.
RATIO_PARTS, MOST_RATIO = 2000, 10


def forecast_days(reports: DataFrame) -> DataFrame:
    """``area_id, issue_date, date, value``: the highest demand that each issue forecast for its own and later days."""
    known = reports.where((F.col("date") >= F.col("issue_date")) & F.col("hour").between(1, 24) & F.col("demand").isNotNull())
    return known.groupBy("area_id", "issue_date", "date").agg(F.max("demand").cast("double").alias("value"))


def peak_call_review(demand: DataFrame, reports: DataFrame, k: int = 5) -> DataFrame:
    """Hits and misses, by lead day, of the peak days that each demand forecast pointed to.

    ``reports`` has the hourly rows of all issues.  An issue calls the forecast days
    that rank among the year's ``k`` highest together with the days recorded by
    then.  An area's recorded days of a year travel as one array of at most 366
    entries, so an issue meets them in a single row.
    """
    recorded = cut_lineage(daily_peaks(demand_cells(demand), ["area_id"]).select("area_id", "date", "daily_max"))
    ahead = forecast_days(reports)
    # Ascending order of these structs is the ranking: highest first, then earliest.
    entry = lambda value: F.struct((-F.col(value)).alias("below"), "date")
    by_year = recorded.groupBy("area_id", F.year("date").alias("year")).agg(F.collect_list(entry("daily_max")).alias("past"))
    issues = ahead.groupBy("area_id", "issue_date", F.year("date").alias("year")).agg(F.collect_list(entry("value")).alias("days"))
    before = F.filter(F.coalesce("past", F.array().cast(by_year.schema["past"].dataType)), lambda d: d["date"] < F.col("issue_date"))
    top = F.slice(F.sort_array(F.concat("days", before)), 1, k)
    called = issues.join(by_year, ["area_id", "year"], "left").select("area_id", "issue_date", "days", F.transform(top, lambda d: d["date"]).alias("top"))
    days = called.select("area_id", "issue_date", "top", F.explode("days.date").alias("date"))
    peaks = top_k_days(recorded, ["area_id"], k).select("area_id", "date", F.lit(1).alias("peak"))
    outcome = recorded.select("area_id", "date").join(peaks, ["area_id", "date"], "left")
    met = days.join(outcome, ["area_id", "date"]).select(
        F.datediff("date", "issue_date").alias("lead_day"), F.array_contains("top", F.col("date")).alias("call"), F.col("peak").isNotNull().alias("peak"))
    counted = met.groupBy("lead_day").agg(F.count("*").alias("days"), F.count_if("call").alias("calls"), F.count_if("peak").alias("peaks"),
                                          F.count_if(F.col("call") & F.col("peak")).alias("hits"))
    return counted.select("*", F.try_divide("hits", "calls").alias("precision"), F.try_divide("hits", "peaks").alias("recall"))


def count_above(queries: DataFrame, values: DataFrame, group: str) -> DataFrame:
    """``queries`` with ``above``, the rows of ``values`` in the same group whose ``ratio`` is larger than theirs.

    A group may hold most rows, so it is ranked in narrow ranges of the ratio: a
    row's count is its place in its range plus the sizes of all higher ranges,
    whose number is fixed.
    """
    part = F.floor(F.least(F.greatest("ratio", F.lit(0.0)), F.lit(float(MOST_RATIO))) * RATIO_PARTS)
    values, queries = values.select(group, "ratio", part.alias("part")), queries.withColumn("part", part)
    sizes = values.groupBy(group, "part").agg(F.count("*").alias("n")).unionByName(queries.select(group, "part", F.lit(0).cast("long").alias("n")))
    higher = Window.partitionBy(group).orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    higher = sizes.groupBy(group, "part").agg(F.sum("n").alias("n")).select(group, "part", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"))
    rows = queries.withColumn("counts", F.lit(0)).unionByName(values.withColumn("counts", F.lit(1)), allowMissingColumns=True)
    # Queries come before values of the same ratio, which are not above them.
    before = Window.partitionBy(group, "part").orderBy(F.desc("ratio"), "counts").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("place", F.sum("counts").over(before)).where("counts = 0")
    return placed.join(higher, [group, "part"]).withColumn("above", F.col("place") + F.col("higher")).drop("part", "counts", "place", "higher")


def peak_day_chance(demand: DataFrame, reports: DataFrame, as_of: dt.date, k: int = 5) -> DataFrame:
    """Each upcoming day's chance of entering its area's ``k`` highest days of the year so far.

    Earlier forecasts of the same lead show by what ratio demand turned out higher
    or lower.  The chance is the share of them whose ratio would lift the day's
    forecast above the ``k``-th highest day recorded before ``as_of``; it is 1 where
    the year has fewer than ``k`` days and null without earlier forecasts.
    """
    recorded = cut_lineage(daily_peaks(demand_cells(demand), ["area_id"]).select("area_id", "date", "daily_max").where(F.col("date") < F.lit(as_of)))
    ahead = cut_lineage(forecast_days(reports).withColumn("lead_day", F.datediff("date", "issue_date")))
    past = ahead.where("value > 0").join(recorded, ["area_id", "date"]).select("lead_day", (F.col("daily_max") / F.col("value")).alias("ratio"))
    newest = reports.where(F.col("issue_date") <= F.lit(as_of)).groupBy("area_id").agg(F.max("issue_date").alias("issue_date"))
    to_beat = top_k_days(recorded, ["area_id"], k).where(F.col("rank") == k).select("area_id", F.year("date").alias("year"), F.col("daily_max").alias("to_beat"))
    days = ahead.where(F.col("date") >= F.lit(as_of)).join(newest, ["area_id", "issue_date"]).withColumn("year", F.year("date"))
    days = days.join(to_beat, ["area_id", "year"], "left").select("area_id", "date", "lead_day", F.col("value").alias("forecast_max"), "to_beat")
    needed = F.when(F.col("forecast_max") > 0, F.col("to_beat") / F.col("forecast_max")).otherwise(F.lit(float("inf")))
    counted = count_above(days.withColumn("ratio", needed), past, "lead_day").join(
        past.groupBy("lead_day").agg(F.count("*").alias("pairs")), "lead_day", "left")
    share = F.when(F.col("to_beat").isNull(), 1.0).otherwise(F.col("above") / F.col("pairs"))
    return counted.select("area_id", "date", "lead_day", "forecast_max", "to_beat", F.coalesce("pairs", F.lit(0)).alias("pairs"), share.alias("chance"))


def next_year_peak_test(training: DataFrame, params: cl.TreeParams) -> DataFrame:
    """Per area and year, how a classifier of all earlier years ranks the year's peak days.

    ``caught`` counts the peaks among its five likeliest days and ``days_needed`` how
    many days one must act on to meet every peak; both are null where the earlier
    years do not hold both labels.
    """
    dated = cut_lineage(training.withColumn("year", F.year("date")))
    keys, found = ["area_id", "year", "date", "label"], []
    for (year,) in dated.select("year").distinct().orderBy("year").collect():
        earlier, rows = dated.where(F.col("year") < year), dated.where(F.col("year") == year)
        if all(cl.class_counts(earlier)):
            found.append(cut_lineage(cl.score(cl.fit(earlier, DAILY_FEATURES, params), rows, keys).select(*keys, "p1")))
        else:
            found.append(rows.select(*keys, F.lit(None).cast("double").alias("p1")))
    scored = dated.select(*keys, F.lit(None).cast("double").alias("p1")).where("false")
    for part in found:
        scored = scored.unionByName(part)
    place = F.row_number().over(Window.partitionBy("area_id", "year").orderBy(F.desc("p1"), "date"))
    ranked = scored.withColumn("place", F.when(F.col("p1").isNotNull(), place))
    peak, learned = F.col("label") == 1, F.count("place") > 0
    return ranked.groupBy("area_id", "year").agg(
        F.count("*").alias("days"), F.count_if(peak).alias("peaks"), F.when(learned, F.count_if(peak & (F.col("place") <= 5))).alias("caught"),
        F.max(F.when(peak, F.col("place"))).cast("long").alias("days_needed"))
