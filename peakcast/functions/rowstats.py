"""Maximum, mean and minimum across a row's hour columns, skipping nulls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_stats(cols: list[str], prefix: str, mean_includes_max: bool = False) -> list[Column]:
    """``prefix_max``, ``prefix_mean``, ``prefix_min`` over ``cols``.

    Nulls are skipped; all-null rows give nulls.  ``mean_includes_max``
    reproduces the older daily table, whose mean also counted the freshly
    added maximum column: (sum + max) / (n + 1).
    """
    values = [F.col(c) for c in cols]
    mx = F.greatest(*values)
    mn = F.least(*values)
    total = reduce(lambda a, b: a + b, [F.coalesce(v, F.lit(0.0)) for v in values])
    count = reduce(lambda a, b: a + b, [v.isNotNull().cast("int") for v in values])
    if mean_includes_max:
        mean = F.try_divide(total + mx, (count + 1).cast("double"))
        mean = F.when(count > 0, mean)
    else:
        mean = F.when(count > 0, F.try_divide(total, count.cast("double")))
    return [mx.alias(f"{prefix}_max"), mean.alias(f"{prefix}_mean"), mn.alias(f"{prefix}_min")]
