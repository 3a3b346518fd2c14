"""Streaming daily PV/UV with running totals, whatever order the rows arrive in.

Each micro-batch counts its own views per ``(day, user)`` and appends these
partial counts to a log with one folder per day; totals are sums over it. No state
is kept open in the stream, so no late row is ever dropped and the result does not
depend on how the input falls into micro-batches. Every trigger also writes new
totals for the days it has touched, and reads the log of those days alone: its cost
does not grow with the days gone by. ``compact_daily_pv_uv`` folds the log into a
table from time to time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import utc8_day
from eventlens.operators.traffic import daily_totals, day_user_views
from eventlens.sinks.versioned import batch_writer, compact_updates, latest_per_key_table, read_batches
from eventlens.streaming.runner import batch_partition_writer

KEYS, VALUES = ["day", "user"], ["views"]


def start_daily_pv_uv(
    actions: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    trigger: str = "15 seconds",
    ts_ms: str = "ts_ms",
    user: str = "user_id",
    totals_dir: str | None = None,
    compacted: str | None = None,
):
    """A writer that appends ``(day, user, views)`` counts to ``out_dir`` every ``trigger``.

    With ``totals_dir`` each trigger also writes the current ``(day, pv, uv, uv2)`` of the
    days it has touched there, reading from the newest compaction in ``compacted`` on.
    Returns the configured ``DataStreamWriter``; call ``.start()`` (or drain it).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = batch.where(F.col(ts_ms).isNotNull())
        batch_writer(out_dir, partition_by="day")(day_user_views(timed, utc8_day(ts_ms), user), batch_id)
        if totals_dir:
            touched = [r.day for r in timed.select(utc8_day(ts_ms).alias("day")).distinct().collect()]
            if touched:
                batch_partition_writer(totals_dir)(daily_totals(_counts(spark, out_dir, compacted).where(F.col("day").isin(touched))), batch_id)

    return (
        actions.select(ts_ms, user)
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .foreachBatch(write)
    )


def _counts(spark: SparkSession, out_dir: str, compacted: str | None) -> DataFrame:
    if compacted is None:
        summed = read_batches(spark, out_dir).groupBy(*KEYS).agg(F.sum("views").alias("views"))
    else:
        summed = latest_per_key_table(spark, out_dir, compacted, KEYS, VALUES, additive=True)
    return summed.select(*KEYS, *VALUES)


def read_latest_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The ``(day, pv, uv, uv2)`` that the triggers so far have left: for each day those of the last one that touched it."""
    written = read_batches(spark, totals_dir)
    if written is None:
        return spark.createDataFrame([], "day date, pv long, uv long, uv2 long")
    latest = written.groupBy("day").agg(F.max_by(F.struct("pv", "uv", "uv2"), "batch_id").alias("_last"))
    return latest.select("day", "_last.*")


def read_daily_pv_uv(spark: SparkSession, out_dir: str, compacted: str | None = None) -> DataFrame:
    """Current per-day ``(day, pv, uv, uv2)`` from the partial counts written so far.

    With ``compacted`` (see ``compact_daily_pv_uv``), the read starts from the newest
    compaction and only adds the micro-batches written after it.
    """
    return daily_totals(_counts(spark, out_dir, compacted))


def compact_daily_pv_uv(spark: SparkSession, out_dir: str, compacted: str) -> str | None:
    """Fold the partial counts into a new version of the (day, user, views) table (run periodically)."""
    return compact_updates(spark, out_dir, compacted, KEYS, VALUES, additive=True, partition_by="day")
