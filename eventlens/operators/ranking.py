"""Top-n per group and a total order with positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.sequence import keyed_scan


def top_n(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties must be broken by ``order``).

    Spark plans this with a partial ``WindowGroupLimit`` before the shuffle, so each
    task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def total_order(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Number all rows 1..N in ``order`` without gathering them in one task.

    A range-partitioned scan with block offsets (see ``keyed_scan`` with no key).
    """
    return keyed_scan(df, [], order, pos=pos)
