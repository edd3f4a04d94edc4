"""Column profiles: type, non-null count and null share in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, sparse_threshold: float = 0.8) -> DataFrame:
    """One row per column of ``df``: spark_type, non_null, null_share, kept.

    All counts come from a single aggregate; ``kept`` is true when the null
    share is strictly below ``sparse_threshold``.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(t).alias("spark_type"),
                 F.col(f"__nn_{i}").alias("non_null"))
        for i, (c, t) in enumerate(df.dtypes)])
    rows = counts.select("__rows", F.inline(entries))
    share = F.when(F.col("__rows") > 0, 1.0 - F.col("non_null") / F.col("__rows"))
    return rows.select("column", "spark_type", "non_null", share.alias("null_share"),
                       (share < sparse_threshold).alias("kept"))


def sparse_columns(profile: DataFrame) -> list[str]:
    """Names of the columns the profile marks as too sparse (its one-row-per-column result)."""
    return [r["column"] for r in profile.where(~F.col("kept")).select("column").collect()]


def drop_sparse_columns(df: DataFrame, sparse_threshold: float = 0.8, keep: list[str] | None = None) -> DataFrame:
    """``df`` without the columns whose null share is at least ``sparse_threshold``.

    The profile is one aggregate; only its one row per column reaches the
    driver.  Columns in ``keep`` are never dropped.
    """
    keep = set(keep or [])
    return df.drop(*[c for c in sparse_columns(profile_columns(df, sparse_threshold)) if c not in keep])
