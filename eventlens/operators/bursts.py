"""Bursts: stretches of time in which a key has at least so many events within a given span.

Every group of ``least`` or more events that fit into ``span_ms`` is dense, and dense
groups that share an event belong to one burst. Whether an event is part of a dense
group depends only on events at most ``span_ms`` away. So a key's time line is cut into
slots, each slot is handed the margins of its neighbours, and a key that holds a large
part of all events is spread over as many tasks as it has slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS_PER_SLOT = 12


def bursts(events: DataFrame, key: str, ts_ms: str, least: int, span_ms: int) -> DataFrame:
    """One row per burst: ``key``, ``first_ts_ms``, ``last_ts_ms``, ``actions`` and ``peak_actions``.

    ``peak_actions`` is the size of the burst's largest dense group. Rows without a key or
    a time take no part; repeated rows count each time. ``least`` must be two or more.
    """
    if least < 2:
        raise ValueError("a burst needs at least two events")
    slot_ms = SPANS_PER_SLOT * span_ms
    ts, slot = F.col("ts"), F.col("slot")
    known = events.where(F.col(key).isNotNull() & F.col(ts_ms).isNotNull()).select(F.col(key).alias("key"), F.col(ts_ms).alias("ts"))
    slots = F.sequence(F.floor((ts - span_ms) / slot_ms), F.floor((ts + span_ms) / slot_ms))
    near = known.withColumn("slot", F.explode(slots))

    line = Window.partitionBy("key", "slot").orderBy("ts")
    # Spans of the runs of ``least`` events that hold this one, by how many of them come before it.
    spans = [F.lead("ts", least - 1 - k).over(line) - F.lag("ts", k).over(line) for k in range(least)]
    dense = F.least(*spans) <= span_ms
    goes_on = (F.least(*spans[1:]) if least > 2 else spans[1]) <= span_ms
    ahead = F.count(F.lit(1)).over(line.rangeBetween(0, span_ms))
    marked = near.select("key", "slot", "ts", dense.alias("dense"), F.coalesce(goes_on, F.lit(False)).alias("goes_on"), ahead.alias("ahead"))
    own = marked.where(F.col("dense") & (F.floor(ts / slot_ms) == slot))

    # Events of one burst and slot become one piece; pieces that go on from an earlier slot are joined to it.
    begun = F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(line.orderBy("ts", "goes_on").rowsBetween(Window.unboundedPreceding, 0))
    pieces = own.withColumn("piece", begun).groupBy("key", "slot", "piece").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"), F.max("ahead").alias("peak")
    )
    in_order = Window.partitionBy("key").orderBy("slot", "piece").rowsBetween(Window.unboundedPreceding, 0)
    burst = F.sum(F.when(F.col("piece") > 0, 1).otherwise(0)).over(in_order)
    return pieces.withColumn("burst", burst).groupBy("key", "burst").agg(
        F.min("first").alias("first_ts_ms"), F.max("last").alias("last_ts_ms"), F.sum("events").alias("actions"), F.max("peak").alias("peak_actions")
    ).select(F.col("key").alias(key), "first_ts_ms", "last_ts_ms", "actions", "peak_actions")
