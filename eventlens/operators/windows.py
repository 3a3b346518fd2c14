"""Time-window aggregates: tumbling, sliding, cumulative and session windows.

Sliding windows are computed by first aggregating each key per *slide slot*
(map-side combinable), then fanning each slot out to the ``size / slide``
windows that contain it. Raw rows are never copied once per window, so the
fan-out works on the (much smaller) slot table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import col, floor_ms
from eventlens.operators.sequence import keyed_scan


def tumbling(df: DataFrame, ts_ms: str | Column, size_ms: int) -> DataFrame:
    """Add ``window_start_ms``: start of the epoch-aligned tumbling window holding ``ts_ms``."""
    return df.withColumn("window_start_ms", floor_ms(ts_ms, size_ms))


def sliding_slots(
    slots: DataFrame, slot: str, size_ms: int, slide_ms: int
) -> DataFrame:
    """Fan each slot (start of a ``slide_ms`` bucket) out to the windows ``[e - size, e)`` holding it.

    Adds ``window_start_ms`` / ``window_end_ms``; windows end on multiples of ``slide_ms``.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    per = size_ms // slide_ms
    return slots.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(per - 1)))).select(
        "*",
        (F.col(slot) - F.col("_k") * F.lit(slide_ms)).alias("window_start_ms"),
        (F.col(slot) - F.col("_k") * F.lit(slide_ms) + F.lit(size_ms)).alias("window_end_ms"),
    ).drop("_k")


def sliding_sum(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str | Column,
    size_ms: int,
    slide_ms: int,
    value: str | Column,
    *,
    total: str = "total",
    count: str = "cnt",
) -> DataFrame:
    """Sum and row count of ``value`` per key over sliding windows ``[e - size, e)``."""
    slots = df.groupBy(*keys, floor_ms(ts_ms, slide_ms).alias("_slot")).agg(
        F.sum(col(value)).alias("_s"), F.count(F.lit(1)).alias("_c")
    )
    fanned = sliding_slots(slots, "_slot", size_ms, slide_ms)
    return fanned.groupBy("window_start_ms", "window_end_ms", *keys).agg(
        F.sum("_s").alias(total), F.sum("_c").alias(count)
    )


def sliding_max_by(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str | Column,
    size_ms: int,
    slide_ms: int,
    by: str | Column,
) -> DataFrame:
    """Per key and sliding window, the whole row with the highest ``by`` (as struct column ``row``)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    slots = df.groupBy(*keys, floor_ms(ts_ms, slide_ms).alias("_slot")).agg(F.max_by(row, col(by)).alias("row"))
    fanned = sliding_slots(slots, "_slot", size_ms, slide_ms)
    by_name = by if isinstance(by, str) else None
    pick = F.col(f"row.{by_name}") if by_name else F.col("row")
    return fanned.groupBy("window_start_ms", "window_end_ms", *keys).agg(F.max_by("row", pick).alias("row"))


def cumulative_day_windows(
    df: DataFrame,
    ts_ms: str | Column,
    step_ms: int,
    value: str | Column,
    distinct_id: str | Column,
    *,
    period_ms: int = 86_400_000,
) -> DataFrame:
    """Cumulative windows ``[D, D + k * step)`` within each period ``D`` (a UTC day by default).

    One row per window from the step holding the period's first row to the period's
    end: ``window_start_ms``, ``window_end_ms``, running ``sum_value`` and
    ``count_distinct`` (each id counted from the step where it first appears).
    Work is per step, never per raw row and window: raw rows are reduced to step
    totals and first sightings, then a per-period grid of steps is filled in.
    """
    steps = period_ms // step_ms
    base = df.select(
        floor_ms(ts_ms, period_ms).alias("period_ms"),
        F.floor(F.pmod(col(ts_ms), F.lit(period_ms)) / F.lit(step_ms)).cast("int").alias("step"),
        col(value).alias("_v"),
        col(distinct_id).alias("_id"),
    )
    step_sums = base.groupBy("period_ms", "step").agg(
        F.sum("_v").alias("_sum"), F.lit(0).cast("long").alias("_new_ids")
    )
    first_seen = (
        base.groupBy("period_ms", "_id")
        .agg(F.min("step").alias("step"))
        .groupBy("period_ms", "step")
        .agg(F.lit(None).cast(step_sums.schema["_sum"].dataType).alias("_sum"), F.count("_id").alias("_new_ids"))
    )
    grid = step_sums.groupBy("period_ms").agg(F.min("step").alias("_first")).select(
        "period_ms",
        F.explode(F.sequence(F.col("_first"), F.lit(steps - 1))).alias("step"),
        F.lit(None).cast(step_sums.schema["_sum"].dataType).alias("_sum"),
        F.lit(0).cast("long").alias("_new_ids"),
    )
    # One aggregate over the union instead of two joins: the grid only adds empty steps.
    filled = grid.unionByName(step_sums).unionByName(first_seen).groupBy("period_ms", "step").agg(
        F.sum("_sum").alias("_sum"), F.sum("_new_ids").alias("_new_ids")
    )
    run = Window.partitionBy("period_ms").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "period_ms",
        (F.col("period_ms") + (F.col("step") + 1) * F.lit(step_ms)).alias("window_end_ms"),
        F.sum(F.coalesce("_sum", F.lit(0))).over(run).alias("sum_value"),
        F.sum(F.coalesce("_new_ids", F.lit(0))).over(run).cast("long").alias("count_distinct"),
    ).withColumnRenamed("period_ms", "window_start_ms")


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    order: Sequence[str | Column],
    gap_ms: int,
) -> DataFrame:
    """Add ``session_no`` per key: a new session starts when the gap to the previous row exceeds ``gap_ms``.

    Rows exactly ``gap_ms`` apart stay in one session. Two balanced scans (the first
    reads each row's previous time, the second numbers sessions), so one very
    active key does not land in a single task.
    """
    with_prev = keyed_scan(df, keys, order, pos="_pos", prevs=[ts_ms], keep_block=True)
    flagged = with_prev.withColumn(
        "_new",
        F.when(~F.col("has_prev") | (F.col(ts_ms) - F.col(f"prev_{ts_ms}") > gap_ms), 1).otherwise(0),
    ).drop(f"prev_{ts_ms}", "has_prev")
    return keyed_scan(flagged, keys, ["_pos"], sums={"session_no": F.col("_new")}, pos="_pos2", ties=False, reuse_block=True).drop(
        "_new", "_pos2", "_pos"
    )
