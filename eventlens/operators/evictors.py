"""Window evictors: trim each window's rows before it is evaluated.

Windows here are tumbling and keyed. Count eviction keeps the last ``n`` rows
(a per-group limit, pruned map-side); time and delta eviction compare each
row with one value per window (the latest time or the last row's value),
which is a small per-window aggregate joined back, so even a very busy window
is never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def evict_by_count(df: DataFrame, window_keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Keep the last ``n`` rows of each window in ``order``."""
    w = Window.partitionBy(*window_keys).orderBy(*[o.desc() if hasattr(o, "desc") else o for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def evict_by_time(df: DataFrame, window_keys: Sequence[str], ts: str, keep: int) -> DataFrame:
    """Keep rows with ``ts > max(ts) - keep`` within each window (the latest row always stays)."""
    latest = df.groupBy(*window_keys).agg(F.max(ts).alias("_max_ts"))
    return df.join(latest, list(window_keys), "inner").where(F.col(ts) > F.col("_max_ts") - F.lit(keep)).drop("_max_ts")


def evict_by_delta(
    df: DataFrame, window_keys: Sequence[str], order: Column, value: str, limit
) -> DataFrame:
    """Keep rows whose ``value`` differs from the window's last row's value by less than ``limit``."""
    last = df.groupBy(*window_keys).agg(F.max_by(value, order).alias("_last_v"))
    return (
        df.join(last, list(window_keys), "inner")
        .where(F.abs(F.col(value) - F.col("_last_v")) < F.lit(limit))
        .drop("_last_v")
    )
