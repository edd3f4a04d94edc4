"""Hour columns from long hourly rows.

Conditional aggregates (``avg(CASE WHEN hour = h ...)``) build all hour columns
in one aggregate and one shuffle, where ``pivot`` plans two.  The column set is
fixed, so training and scoring tables always share a schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_columns(value: str, hours, prefix: str, hour: str = "hour",
                 agg: str = "avg", order: str | None = None) -> list[Column]:
    """One aggregate column ``prefix_h`` per hour ``h``.

    ``agg='avg'`` averages repeats in a cell; ``agg='first'`` takes the
    non-null value that comes first under ``order``.
    """
    out = []
    for h in hours:
        v = F.when(F.col(hour) == h, F.col(value))
        if agg == "avg":
            expr = F.avg(v)
        elif agg == "max":
            expr = F.max(v)
        elif agg == "first":
            expr = F.min_by(v, F.when(v.isNotNull(), F.col(order)))
        else:
            raise ValueError(f"unknown aggregate {agg}")
        out.append(expr.alias(f"{prefix}_{h}"))
    return out
