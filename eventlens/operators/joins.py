"""Dimension joins: size-checked broadcast, batched lookups into a large store, and side values.

Broadcasting is only done behind a measured bound; otherwise the join is a
normal shuffle join, and adaptive execution may still switch it to a
broadcast at runtime when the measured side is small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def broadcast_if_small(dim: DataFrame, max_rows: int) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def broadcast_dim_join(facts: DataFrame, dim: DataFrame, on: Sequence[str] | Column, how: str = "left",
                       max_rows: int = 1_000_000) -> DataFrame:
    """Join a dimension, broadcast when its row count is within ``max_rows``."""
    return facts.join(broadcast_if_small(dim, max_rows), on, how)


def keyed_lookup_join(
    facts: DataFrame,
    key: str,
    fetch: Callable[[list], pd.DataFrame],
    result_schema: T.StructType,
    *,
    batch_size: int = 10_000,
) -> DataFrame:
    """Left-join ``facts`` to values fetched from an external store by key.

    The distinct non-null keys are computed first, then range-partitioned and sorted,
    so each task holds a contiguous key range and calls ``fetch`` with sorted batches
    of at most ``batch_size`` keys: every key is fetched exactly once per run, and a
    store laid out by key (a database index, sorted files) is read by ranges, never
    whole (see ``eventlens.sources.key_store``). ``fetch`` returns a pandas frame with ``key`` and the columns of
    ``result_schema``; missing keys are simply absent.
    """
    distinct = facts.where(F.col(key).isNotNull()).select(key).distinct()
    keys = distinct.repartitionByRange(key).sortWithinPartitions(key)

    def lookup(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        pending: list = []
        for pdf in batches:
            pending.extend(pdf[key].tolist())
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield fetch(chunk)[result_schema.fieldNames()]
        if pending:
            yield fetch(pending)[result_schema.fieldNames()]

    found = keys.mapInPandas(lookup, schema=result_schema)
    return facts.join(found, key, "left")


def spread_join(left: DataFrame, right: DataFrame, key: str, spread_by: Sequence[str], key_rows: int) -> DataFrame:
    """Inner equi-join on ``key`` that cuts the busy keys of ``left`` into parts of about ``key_rows`` rows.

    Rows of a busy key are dealt to its parts by a hash of ``spread_by``, and the rows of
    ``right`` with that key go to each part. All other keys are joined as usual.
    """
    counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > key_rows)
    busy = broadcast_if_small(counts.select(key, F.ceil(F.col("_rows") / key_rows).cast("int").alias("_parts")), max_rows=100_000)
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(busy, key, "left").withColumn("_part", F.pmod(F.xxhash64(*spread_by), parts).cast("int")).drop("_parts")
    copied = right.join(busy, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copied, [key, "_part"]).drop("_part")


def append_side_value(df: DataFrame, value_col: Column, side: DataFrame, side_value: str, out: str) -> DataFrame:
    """Append the single value of a one-row ``side`` frame to every row (a scalar subquery).

    ``side`` must be an aggregate without grouping (exactly one row); Spark evaluates
    it once and inlines the result, so no pairs of rows are formed.
    """
    return df.withColumn(out, F.concat(value_col, side.select(side_value).scalar()))
