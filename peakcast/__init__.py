"""peakcast: peak electricity-demand analytics on Spark.

The library reads hourly demand history, weather history and forecast feeds,
cleans and aligns them, builds hourly and daily feature tables, labels each
year's highest-demand days, forecasts every series and scores upcoming days and
hours with a boosted-tree classifier.  Every step is a Spark DataFrame plan, so
many load areas and stations run side by side.
"""

__all__ = ["jobs"]
