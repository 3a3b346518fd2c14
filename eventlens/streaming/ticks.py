"""Timed lines on a stream: windows per key, and a report of every line that they leave out.

A line is late if a watermark has passed its window. The watermark follows the lines in their
order of arrival, across keys and micro-batches, so results do not depend on where the stream
is cut. Between micro-batches the job keeps the highest time seen and the lines of windows that
are still open; both are small, however long the stream has run. A window is written once, when
the watermark closes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.operators.ticks import joined_times, judged_ticks
from eventlens.sinks.alerts import log_rows
from eventlens.sinks.versioned import committed_batches, read_batches
from eventlens.streaming.runner import batch_partition_writer


def _last(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """What the newest micro-batch (``before`` a given one) has written to ``path``."""
    done = {b: f for b, f in committed_batches(spark, path).items() if before is None or b < before}
    return spark.read.parquet(done[max(done)]) if done else None


def tick_writer(lines: DataFrame, folder: str, checkpoint: str, delay_ms: int = 3000, size_ms: int = 5000) -> DataStreamWriter:
    """Write closed windows and rejected lines of ``lines`` (arrival_seq, line) under ``folder``.

    The source must deliver lines in the order of ``arrival_seq``, as a socket or a topic partition
    does; a micro-batch that holds an earlier line than the ones before it stops the job.
    """
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        known = _last(spark, f"{folder}/progress", batch_id)
        before = known.first() if known is not None else None
        highest, last_seq = (before.highest, before.last_seq) if before else (None, None)
        first, newest = batch.agg(F.min("arrival_seq"), F.max("arrival_seq")).first()
        if first is not None and last_seq is not None and first <= last_seq:
            raise ValueError(f"line {first} came after line {last_seq}: lines must be read in their order of arrival")
        batch_partition_writer(f"{folder}/judged")(judged_ticks(batch, delay_ms, size_ms, highest), batch_id)
        judged = _last(spark, f"{folder}/judged", batch_id + 1)
        rejected = judged.where(F.col("reason").isNotNull()).select("arrival_seq", "line", "reason")
        log_rows(rejected, "rejected line")
        batch_partition_writer(f"{folder}/rejected")(rejected, batch_id)

        top = judged.agg(F.max("t")).first()[0]
        highest = max((t for t in (highest, top) if t is not None), default=None)
        kept = judged.where(F.col("reason").isNull()).select("arrival_seq", "key", "t_text", "window_ms")
        waiting = _last(spark, f"{folder}/open", batch_id)
        kept = kept if waiting is None else waiting.unionByName(kept)
        closed = F.lit(highest).cast("decimal(20,0)") - delay_ms >= F.col("window_ms") + size_ms - 1
        closed = F.coalesce(closed, F.lit(False))
        batch_partition_writer(f"{folder}/windows")(joined_times(kept.where(closed)), batch_id)
        batch_partition_writer(f"{folder}/open")(kept.where(~closed), batch_id)
        progress = spark.range(1).select(F.lit(highest).cast("long").alias("highest"), F.lit(newest if newest is not None else last_seq).cast("long").alias("last_seq"))
        batch_partition_writer(f"{folder}/progress")(progress, batch_id)

    return lines.select("arrival_seq", "line").writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def read_windows(spark: SparkSession, folder: str) -> DataFrame | None:
    """``key``, ``window_start`` and ``vals`` of all windows, those still open as they stand now."""
    done = read_batches(spark, f"{folder}/windows")
    return None if done is None else done.drop("batch_id").unionByName(joined_times(_last(spark, f"{folder}/open")))


def read_rejected(spark: SparkSession, folder: str) -> DataFrame | None:
    """``arrival_seq``, ``line`` and ``reason`` of every line that no window has taken."""
    found = read_batches(spark, f"{folder}/rejected")
    return None if found is None else found.drop("batch_id")
