"""Column expressions: clock and calendar arithmetic, row statistics."""

from peakcast.functions.rowstats import row_stats
from peakcast.functions.timecols import (
    calendar_columns, epoch_seconds_to_ntz, hour_ending_parts, hour_ending_ts,
    month_start, seconds_since_epoch, weekday_monday0,
)

__all__ = [
    "calendar_columns", "epoch_seconds_to_ntz", "hour_ending_parts", "hour_ending_ts",
    "month_start", "row_stats", "seconds_since_epoch", "weekday_monday0",
]
