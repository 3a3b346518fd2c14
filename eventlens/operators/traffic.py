"""Daily traffic metrics: page views (PV) and unique visitors (UV).

Exact UV is computed from the ``(day, user)`` pair table, which is
pre-aggregated map-side: a bot account with millions of rows a day becomes
one pair row per day before any shuffle, so hot users cost nothing extra.

The second distinct count (``uv2``) is the bitmap form of the same number.
Spark bitmaps need dense integer ids, so string ids are first mapped through
a dictionary built from the distinct users (``monotonically_increasing_id`` is
unique and dense inside each partition, which keeps bitmap buckets full).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import col


def day_user_views(df: DataFrame, day: Column, user: str | Column) -> DataFrame:
    """``(day, user, views)``: rows per day and user; anonymous rows keep a null user."""
    return df.groupBy(day.alias("day"), col(user).alias("user")).agg(F.count(F.lit(1)).alias("views"))


def user_dictionary(users: DataFrame, user: str = "user") -> DataFrame:
    """Map each distinct non-null user to a unique non-negative integer ``uid``.

    Users are hash-partitioned by the distinct step and sorted inside each partition
    before numbering, so a partition recomputed after a lost executor gets the same
    ids again (ids are unique across partitions by construction).
    """
    return (
        users.where(F.col(user).isNotNull())
        .select(user)
        .distinct()
        .sortWithinPartitions(user)
        .withColumn("uid", F.monotonically_increasing_id())
    )


def bitmap_distinct(df: DataFrame, keys: list[str], uid: str = "uid") -> DataFrame:
    """Exact distinct count of integer ``uid`` per ``keys`` with Spark bitmaps.

    One bitmap per ``(keys, bucket)`` of 32,768 ids, merged with ``bitmap_or_agg``
    and counted; bucket counts then sum to the distinct count.
    """
    per_bucket = df.groupBy(*keys, F.bitmap_bucket_number(uid).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(uid)).alias("_bm")
    )
    return per_bucket.groupBy(*keys).agg(F.sum(F.bitmap_count("_bm")).alias("distinct_count"))


def daily_totals(pairs: DataFrame) -> DataFrame:
    """``(day, pv, uv, uv2)`` from a ``(day, user, views)`` pair table."""
    base = pairs.groupBy("day").agg(
        F.sum("views").cast("long").alias("pv"),
        F.count("user").alias("uv"),
    )
    ids = pairs.join(user_dictionary(pairs), on="user", how="inner")
    uv2 = bitmap_distinct(ids, ["day"]).select("day", F.col("distinct_count").cast("long").alias("uv2"))
    return base.join(uv2, on="day", how="left").select(
        "day", "pv", "uv", F.coalesce("uv2", F.lit(0).cast("long")).alias("uv2")
    )


def daily_pv_uv(df: DataFrame, day: Column, user: str | Column) -> DataFrame:
    """Page views and exact unique visitors per day (rows with a null day are ignored)."""
    pairs = day_user_views(df.where(day.isNotNull()), day, user)
    return daily_totals(pairs)


def hll_daily_uv(df: DataFrame, day: Column, user: str | Column, lg_k: int = 12) -> DataFrame:
    """Exact and sketch-estimated unique visitors per day, plus each day's sketch.

    ``sketch`` is a serialized HLL sketch; ``hll_union_agg`` over any set of days
    merges them into the sketch of the whole period.
    """
    pairs = df.where(day.isNotNull()).select(day.alias("day"), col(user).alias("user")).distinct()
    return pairs.groupBy("day").agg(
        F.count("user").alias("uv_exact"),
        F.hll_sketch_agg(F.col("user"), lg_k).alias("sketch"),
    ).select("day", "uv_exact", F.hll_sketch_estimate("sketch").alias("uv_approx"), "sketch")


def merged_estimate(sketches: DataFrame, sketch: str = "sketch") -> DataFrame:
    """Merge per-day sketches into one estimate for the whole period."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias("uv_approx"))
