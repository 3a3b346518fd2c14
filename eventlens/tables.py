"""Declared schemas of the shop and ride platform's raw tables, and their loaders.

Every reader takes an explicit schema: nothing is inferred from the data, so a
drifting producer fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_IMAGE = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_no", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_time", T.TimestampNTZType()),
        T.StructField("order_status", T.ByteType()),
        T.StructField("order_amount", T.DecimalType(10, 2)),
        T.StructField("goods_id", T.LongType()),
        T.StructField("created_time", T.TimestampNTZType()),
        T.StructField("updated_time", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "user_actions": T.StructType(
        [
            T.StructField("action_id", T.LongType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("action", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("amount", T.DecimalType(10, 2)),
            T.StructField("referrer", T.StringType()),
            T.StructField("arrival_ms", T.LongType()),
        ]
    ),
    "ride_events": T.StructType(
        [
            T.StructField("ride_id", T.LongType()),
            T.StructField("is_start", T.BooleanType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("start_lon", T.FloatType()),
            T.StructField("start_lat", T.FloatType()),
            T.StructField("end_lon", T.FloatType()),
            T.StructField("end_lat", T.FloatType()),
            T.StructField("passenger_cnt", T.ShortType()),
            T.StructField("taxi_id", T.LongType()),
            T.StructField("driver_id", T.LongType()),
        ]
    ),
    "order_messages": T.StructType(
        [
            T.StructField("kafka_offset", T.LongType()),
            T.StructField("kafka_partition", T.IntegerType()),
            T.StructField("topic", T.StringType()),
            T.StructField("record_ts", T.TimestampType()),
            T.StructField("msg_key", T.BinaryType()),
            T.StructField("msg_value", T.BinaryType()),
        ]
    ),
    "order_changes": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("source_ts", T.TimestampType()),
            T.StructField("before", ORDER_IMAGE),
            T.StructField("after", ORDER_IMAGE),
        ]
    ),
    "customer_dim": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
    ),
    "order_status_dim": T.StructType(
        [T.StructField("status_code", T.ByteType()), T.StructField("status_value", T.StringType())]
    ),
    "payments": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("money", T.LongType()),
            T.StructField("row_time", T.TimestampType()),
        ]
    ),
    "text_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("arrival_ts", T.TimestampType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "tick_lines": T.StructType(
        [T.StructField("arrival_seq", T.LongType()), T.StructField("line", T.StringType())]
    ),
    "gate_csv": T.StructType([T.StructField("line", T.StringType())]),
    "item_feed": T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("item_type", T.StringType()),
            T.StructField("item_name", T.StringType()),
            T.StructField("emit_ts", T.TimestampType()),
        ]
    ),
}


# Upper bound on files read per micro-batch by the streaming jobs: large inputs are consumed
# in bounded batches instead of one huge one (or thousands of one-file batches).
FILES_PER_TRIGGER = 1000


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def load_stream(
    spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Read table ``name`` as a stream of arriving Parquet files, with its declared schema.

    At most ``files_per_trigger`` files go into one micro-batch (None: no limit).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, table_path(base_dir, name)))
