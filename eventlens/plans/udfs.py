"""Jobs that run user-supplied Python functions over the project tables.

Each shows one extension point with a small, concrete user function:
normalizing action names (row function with setup), tokenizing lines (rows
to rows), per-category purchase statistics (mergeable accumulator), the
median purchase per category and hour (whole-window function), and ride
alerts (keyed state with timers on a stream).
"""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens import tables
from eventlens.functions.columns import ms_to_ts, norm_action
from eventlens.operators import udfs
from eventlens.session import run_folder
from eventlens.streaming.runner import drain
from eventlens.streaming.state import ride_alerts


def _make_action_normalizer():
    """Setup once per task: compile the pattern, then normalize each value with it."""
    space = re.compile(r"^\s+|\s+$")

    def normalize(value: str) -> str:
        return space.sub("", value).lower()

    return normalize


UDF_SCALAR_SQL = "SELECT action_id, action, lower(trim(action)) AS action_norm FROM user_actions"


def udf_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user row function (with per-task setup) normalizing every action name."""
    a = tables.load(spark, base_dir, "user_actions").select("action_id", "action")
    return udfs.udf_scalar(a, "action", "action_norm", _make_action_normalizer, T.StringType())


_WORD = re.compile(r"[A-Za-z0-9_]+")

TOKEN_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("token", T.StringType())]
)


def _line_tokens(row: dict):
    for i, tok in enumerate(_WORD.findall(row["line"].lower()), start=1):
        yield (row["line_id"], i, tok)


def udf_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user function emitting zero or more token rows per text line."""
    lines = tables.load(spark, base_dir, "text_lines").select("line_id", "line")
    return udfs.udf_table(lines, _line_tokens, TOKEN_SCHEMA)


UDF_AGGREGATE_SQL = """
SELECT category, count(*) AS purchases, CAST(sum(amount) AS DECIMAL(20,2)) AS total,
       min(amount) AS smallest, max(amount) AS largest
FROM user_actions
WHERE lower(trim(action)) = 'purchase' AND category IS NOT NULL AND amount IS NOT NULL
GROUP BY category
"""

AGG_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("total", T.DecimalType(20, 2)),
        T.StructField("smallest", T.DecimalType(10, 2)),
        T.StructField("largest", T.DecimalType(10, 2)),
    ]
)


def _create():
    return [0, Decimal(0), None, None]


def _add(acc, row):
    v = row["amount"]
    acc[0] += 1
    acc[1] += v
    acc[2] = v if acc[2] is None else min(acc[2], v)
    acc[3] = v if acc[3] is None else max(acc[3], v)
    return acc


def _merge(a, b):
    return [a[0] + b[0], a[1] + b[1], min(a[2], b[2]), max(a[3], b[3])]


def _result(acc):
    return (acc[0], acc[1], acc[2], acc[3])


def udf_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-category purchase count, total, smallest and largest, by a user accumulator."""
    a = tables.load(spark, base_dir, "user_actions")
    p = a.where((norm_action() == "purchase") & F.col("category").isNotNull() & F.col("amount").isNotNull())
    return udfs.udf_aggregate(p, ["category"], ["amount"], _create, _add, _merge, _result, AGG_SCHEMA)


UDF_WINDOW_SQL = """
SELECT category, epoch_ms(CAST(floor(ts_ms / 3600000) AS BIGINT) * 3600000) AS window_start,
       count(*) AS purchases, median(CAST(amount AS DOUBLE)) AS median_amount
FROM user_actions
WHERE lower(trim(action)) = 'purchase' AND ts_ms IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
"""

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("median_amount", T.DoubleType()),
    ]
)


def _window_median(pdf: pd.DataFrame) -> pd.DataFrame:
    amounts = pdf["amount"].astype(float)
    return pd.DataFrame(
        {
            "category": [pdf["category"].iloc[0]],
            "window_start_ms": [int(pdf["window_start_ms"].iloc[0])],
            "purchases": [len(pdf)],
            "median_amount": [float(amounts.median())],
        }
    )


def udf_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """A whole-window user function: count and median purchase amount per category and hour."""
    a = tables.load(spark, base_dir, "user_actions")
    p = a.where(
        (norm_action() == "purchase") & F.col("ts_ms").isNotNull() & F.col("category").isNotNull() & F.col("amount").isNotNull()
    ).select("category", "ts_ms", "amount")
    out = udfs.udf_window(p, ["category"], "ts_ms", 3_600_000, _window_median, WINDOW_SCHEMA)
    return out.select("category", ms_to_ts("window_start_ms").alias("window_start"), "purchases", "median_amount")


def udf_stateful(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Keyed state with event-time timers over the ride stream: alerts for long or unfinished rides.

    Alerts are emitted as the watermark (60 s behind the highest event time seen)
    passes each ride's deadline, so rides whose deadline the stream has not reached
    yet are still pending when the available input ends.
    """
    folder = folder or run_folder(spark, "udf_stateful")
    rides = tables.load_stream(spark, base_dir, "ride_events").select("ride_id", "is_start", "event_time", "driver_id")
    writer = (
        ride_alerts(rides)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{folder}/alerts")
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    drain(writer)
    return spark.read.schema(
        T.StructType(
            [
                T.StructField("ride_id", T.LongType()),
                T.StructField("driver_id", T.LongType()),
                T.StructField("start_time", T.TimestampType()),
                T.StructField("reason", T.StringType()),
            ]
        )
    ).parquet(f"{folder}/alerts")
