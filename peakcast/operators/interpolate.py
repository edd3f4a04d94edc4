"""Gap filling on a time spine.

Linear interpolation in time between known values, the last known value
repeated after the end, and nulls before the start.  The previous known value
comes from a running ``last(ignorenulls)`` in ascending time and the next one
from the same running frame in descending time, so no frame reaches
``unboundedFollowing`` (which Spark would recompute per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakcast.functions.timecols import seconds_since_epoch


def time_spine(bounds: DataFrame, keys: list[str], start: str, end: str | None = None,
               periods: int | None = None, step_hours: int = 1, ts: str = "ts") -> DataFrame:
    """Every ``step_hours`` from ``start`` to ``end`` (or ``periods`` steps) per key."""
    step = F.expr(f"INTERVAL {step_hours} HOURS")
    if periods is not None:
        stop = F.timestamp_add("HOUR", F.lit((periods - 1) * step_hours), F.col(start))
    else:
        stop = F.col(end)
    return bounds.select(*keys, F.explode(F.sequence(F.col(start), stop, step)).alias(ts))


def interpolate_linear(df: DataFrame, keys: list[str], cols: list[str], ts: str = "ts") -> DataFrame:
    """Replace nulls in ``cols`` by linear interpolation in time within each key."""
    t = seconds_since_epoch(ts)
    up = Window.partitionBy(*keys).orderBy(F.asc(ts)).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys).orderBy(F.desc(ts)).rowsBetween(Window.unboundedPreceding, 0)
    out: dict[str, Column] = {}
    for c in cols:
        v = F.col(c)
        known_t = F.when(v.isNotNull(), t)
        out[f"_{c}_pv"] = F.last(v, ignorenulls=True).over(up)
        out[f"_{c}_pt"] = F.last(known_t, ignorenulls=True).over(up)
        out[f"_{c}_nv"] = F.last(v, ignorenulls=True).over(down)
        out[f"_{c}_nt"] = F.last(known_t, ignorenulls=True).over(down)
    staged = df.withColumns(out)
    filled: dict[str, Column] = {}
    for c in cols:
        pv, pt, nv, nt = (F.col(f"_{c}_{s}") for s in ("pv", "pt", "nv", "nt"))
        span = (nt - pt).cast("double")
        between = pv + (nv - pv) * (t - pt).cast("double") / span
        filled[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                     .when(pv.isNull(), F.lit(None))
                     .when(nv.isNull() | (span == 0), pv)
                     .otherwise(between))
    return staged.withColumns(filled).drop(*out.keys())
