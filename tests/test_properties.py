"""Results do not depend on row order, partitioning or the other series present."""

from __future__ import annotations

from pyspark.sql import functions as F

from peakcast.plans import demand_reports as dr
from peakcast.plans import features as fe
from peakcast.sources.tables import read_table


def shuffled(df, parts, seed):
    return df.withColumn("_r", F.rand(seed)).repartition(parts).orderBy("_r").drop("_r")


def collect(df):
    """Rows with doubles rounded: sums in another order may differ in the last bits."""
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_order_and_partitioning_free(spark, odd_dir):
    demand = read_table(spark, odd_dir, "demand_hourly")
    weather = read_table(spark, odd_dir, "weather_hourly")
    areas = read_table(spark, odd_dir, "load_areas")
    base = [dr.peak_days_by_year(demand), dr.label_peak_hours(demand), dr.validate_demand_rows(demand),
            fe.daily_training_table(demand, weather, areas)]
    d2, w2 = shuffled(demand, 7, 1), shuffled(weather, 3, 2)
    again = [dr.peak_days_by_year(d2), dr.label_peak_hours(d2), dr.validate_demand_rows(d2),
             fe.daily_training_table(d2, w2, areas)]
    for a, b in zip(base, again):
        assert collect(a) == collect(b)


def test_other_areas_do_not_change_an_area(spark, sf_small):
    demand = read_table(spark, sf_small, "demand_hourly")
    weather = read_table(spark, sf_small, "weather_hourly")
    areas = read_table(spark, sf_small, "load_areas")
    one = demand.select(F.min("area_id")).first()[0]
    alone = fe.daily_training_table(demand.where(F.col("area_id") == one), weather, areas)
    together = fe.daily_training_table(demand, weather, areas).where(F.col("area_id") == one)
    assert collect(alone) == collect(together)
    h_alone = fe.hourly_training_table(demand.where(F.col("area_id") == one), weather, areas)
    h_together = fe.hourly_training_table(demand, weather, areas).where(F.col("area_id") == one)
    assert collect(h_alone) == collect(h_together)
