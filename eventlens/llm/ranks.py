"""Ranks within groups of any size: sorted once in even ranges, numbered by a small table of range starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``rank`` (from 0) within ``group`` by ``order``, and ``group_size``.

    Rows go to even ranges of (group, order), so a group that holds a third of them spreads
    over a third of the tasks. They are written to ``folder`` with their place in the range;
    ranks then follow from one small row for each range and group. Nulls come first, and a
    null group is a group.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(folder)
    placed = rows.sparkSession.read.schema(placed.schema).parquet(folder).withColumn("_range", F.shiftright("_place", 33))
    held = placed.groupBy("_range", F.col(group).alias("_group")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ranges = Window.partitionBy("_group")
    before = F.sum("_n").over(ranges.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select(
        F.col("_range").alias("_in"), "_group", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(ranges).alias("group_size")
    )
    found = placed.join(starts, (F.col("_range") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "group_size")
