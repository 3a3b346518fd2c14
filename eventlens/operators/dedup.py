"""De-duplication: first row per key, against a store of seen keys, and with a Bloom summary.

``dedup_first`` is one aggregate with a partial (map-side) step, so a key
re-delivered millions of times is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (copies tied on it must be identical)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def dedup_against_store(batch: DataFrame, seen: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``seen``, first row per key by ``order``."""
    fresh = batch.join(seen.select(*keys).distinct(), list(keys), "left_anti")
    return dedup_first(fresh, keys, order)
