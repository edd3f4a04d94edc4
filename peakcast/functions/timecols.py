"""Clock arithmetic on naive (TIMESTAMP_NTZ) times.

Demand is published by delivery date and hour-ending 1-24: hour 1 covers
00:00-01:00 and hour 24 ends at the next midnight.  Weather is stamped by the
clock hour 0-23 of local standard time.  All arithmetic stays on NTZ values so
the session time zone never shifts a reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00 as a naive timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_ending_ts(date="date", hour="hour") -> Column:
    """End of the delivery hour: ``date`` midnight plus ``hour`` hours."""
    return F.timestamp_add("HOUR", _col(hour), _col(date).cast("timestamp_ntz"))


def hour_ending_parts(ts="ts") -> tuple[Column, Column]:
    """(delivery date, hour-ending 1-24) of a timestamp; 00:00 is hour 24."""
    t = _col(ts)
    midnight = F.hour(t) == 0
    date = F.when(midnight, F.date_sub(F.to_date(t), 1)).otherwise(F.to_date(t))
    hour = F.when(midnight, F.lit(24)).otherwise(F.hour(t))
    return date, hour


def weekday_monday0(c) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(c))


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def calendar_columns(ts="ts") -> dict[str, Column]:
    """month, day of month and weekday (Monday = 0) of a timestamp or date."""
    t = _col(ts)
    return {"month": F.month(t), "day": F.dayofmonth(t), "weekday": weekday_monday0(t)}


def seconds_since_epoch(ts="ts") -> Column:
    """Whole seconds from 1970-01-01 00:00 on the naive clock."""
    return F.timestamp_diff("SECOND", epoch_ntz(), _col(ts))


def epoch_seconds_to_ntz(seconds, offset_hours=0) -> Column:
    """UTC epoch seconds as a naive timestamp, shifted by ``offset_hours``."""
    offset = offset_hours if isinstance(offset_hours, Column) else F.lit(offset_hours)
    base = F.timestamp_add("SECOND", _col(seconds).cast("long"), epoch_ntz())
    return F.timestamp_add("HOUR", offset, base)
