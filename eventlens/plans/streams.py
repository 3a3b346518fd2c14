"""Streaming jobs over the project tables, each run until the available input is consumed.

Each job reads its table as a stream of arriving files with the declared
schema, keeps progress in a checkpoint folder under ``spark.checkpoint.dir``,
writes exactly-once outputs, and returns the output as read back after the run.
Pass ``folder`` to keep progress and output there: a later call with the same folder
goes on where the last one stopped.
Call the writer functions in ``eventlens.streaming.jobs`` directly to run them
continuously with your own trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.tables import FILES_PER_TRIGGER
from eventlens.session import run_folder
from eventlens.sinks import jdbc
from eventlens.sinks.versioned import latest_per_key_table, read_batches
from eventlens.streaming import jobs
from eventlens.streaming.runner import drain

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def embedded_database(job: str) -> tuple[str, dict]:
    """URL and properties of a fresh in-process database (no server, no port) for one run."""
    return f"jdbc:derby:memory:{job}_{uuid.uuid4().hex};create=true", {"driver": DERBY_DRIVER}


def arrival_time_stamp(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each action stamped with the processing time at which the stream read it."""
    folder = folder or run_folder(spark, "arrival_time_stamp")
    stream = tables.load_stream(spark, base_dir, "user_actions").select("action_id", "arrival_ms")
    drain(jobs.to_batch_folders(jobs.stamp_arrival(stream), f"{folder}/out", f"{folder}/checkpoint"))
    return read_batches(spark, f"{folder}/out").select("action_id", "arrival_ms", "proc_time")


RESTART_SAFE_ACTION_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day, lower(trim(action)) AS action, count(*) AS rows
FROM user_actions WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""


def restart_safe_action_counts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming counts per UTC day and action into a batch-partitioned table, exactly once."""
    folder = folder or run_folder(spark, "restart_safe_action_counts")
    stream = tables.load_stream(spark, base_dir, "user_actions", files_per_trigger=FILES_PER_TRIGGER)
    drain(jobs.daily_action_counts_writer(stream, f"{folder}/counts", f"{folder}/checkpoint"))
    return jobs.read_daily_action_counts(spark, f"{folder}/counts")


BLOOM_DEDUP_ACTIONS_SQL = """
SELECT action_id, user_id, ts_ms, action, arrival_ms
FROM (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY arrival_ms) AS rn FROM user_actions)
WHERE rn = 1
"""


def bloom_dedup_actions(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming de-duplication by action id with a Bloom summary confirmed by an exact id store."""
    folder = folder or run_folder(spark, "bloom_dedup_actions")
    stream = tables.load_stream(spark, base_dir, "user_actions", files_per_trigger=FILES_PER_TRIGGER).select(
        "action_id", "user_id", "ts_ms", "action", "arrival_ms"
    )
    drain(jobs.bloom_dedup_writer(stream, f"{folder}/state", f"{folder}/checkpoint"))
    return jobs.read_first_deliveries(spark, f"{folder}/state")


def user_session_stream(spark: SparkSession, base_dir: str, folder: str | None = None, delay: str = "1 hour") -> DataFrame:
    """Activity sessions per user, each written when it is over; sessions still open at the end are kept for the next call."""
    folder = folder or run_folder(spark, "user_session_stream")
    stream = tables.load_stream(spark, base_dir, "user_actions", files_per_trigger=FILES_PER_TRIGGER).select("user_id", "ts_ms", "action")
    drain(jobs.session_writer(stream, f"{folder}/out", f"{folder}/checkpoint", delay=delay))
    return read_batches(spark, f"{folder}/out").drop("batch_id")


TOPIC_LINE_RELAY_SQL = "SELECT line_id, line FROM text_lines"


def topic_line_relay(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Relay every line of the line feed to the log, once, resuming from the checkpoint after a stop."""
    folder = folder or run_folder(spark, "topic_line_relay")
    lines = tables.load_stream(spark, base_dir, "text_lines").select("line_id", "line")
    drain(jobs.relay_writer(lines, f"{folder}/out", f"{folder}/checkpoint"))
    return read_batches(spark, f"{folder}/out").select("line_id", "line")


ORDER_TABLE_DDL = """
CREATE TABLE {table} (
  order_id BIGINT NOT NULL PRIMARY KEY, order_no BIGINT, customer_id BIGINT, order_time TIMESTAMP,
  order_status SMALLINT, order_amount DECIMAL(10,2), goods_id BIGINT, created_time TIMESTAMP,
  updated_time TIMESTAMP, last_seq BIGINT, deleted SMALLINT)
"""


# The mirrored table equals the current table of the whole feed (without the sequence column).
ORDER_CDC_REPLICATE_JDBC_SQL = """
WITH t AS (
  SELECT after.order_id AS k, seq, false AS is_delete, after AS img FROM order_changes WHERE op IN ('r', 'c', 'u') AND after.order_id IS NOT NULL
  UNION ALL
  SELECT before.order_id AS k, seq, true, NULL FROM order_changes
  WHERE (op = 'd' OR (op = 'u' AND before.order_id <> after.order_id)) AND before.order_id IS NOT NULL),
l AS (SELECT k, arg_max_null(is_delete, seq) AS is_delete, arg_max_null(img, seq) AS img FROM t GROUP BY k)
SELECT img.* FROM l WHERE NOT is_delete
"""


def order_cdc_replicate_jdbc(spark: SparkSession, base_dir: str, url: str | None = None,
                             properties: dict | None = None, table: str = "ORDERS_MIRROR", folder: str | None = None) -> DataFrame:
    """Replicate the order change feed into a keyed database table; returns the table's live rows.

    Without ``url`` the target is a fresh in-process database for this run.
    """
    if url is None:
        url, properties = embedded_database("orders")
    driver = (properties or {}).get("driver")
    jdbc.try_execute(spark, url, ORDER_TABLE_DDL.format(table=table), properties, driver)
    folder = folder or run_folder(spark, "order_cdc_replicate_jdbc")
    changes = tables.load_stream(spark, base_dir, "order_changes", files_per_trigger=FILES_PER_TRIGGER)
    drain(jobs.replicate_writer(changes, url, table, f"{folder}/checkpoint", properties=properties, driver=driver))
    target = jdbc.read_table(spark, url, table, properties, key="order_id")
    return target.where(F.col("deleted") == 0).select(
        "order_id", "order_no", "customer_id", "order_time", F.col("order_status").cast("tinyint").alias("order_status"),
        "order_amount", "goods_id", "created_time", "updated_time",
    )


def _json_field(name: str, kind: str) -> str:
    """DuckDB text of one JSON member of the after image (null written as null)."""
    if kind == "time":
        value = f"'\"' || strftime(img.{name}, '%Y-%m-%d %H:%M:%S') || '\"'"
    else:
        value = f"CAST(img.{name} AS VARCHAR)"
    return f"'\"{name}\":' || coalesce({value}, 'null')"


_IMAGE_KINDS = [
    ("order_id", "num"), ("order_no", "num"), ("customer_id", "num"), ("order_time", "time"),
    ("order_status", "num"), ("order_amount", "num"), ("goods_id", "num"), ("created_time", "time"),
    ("updated_time", "time"),
]

# Latest upsert record per key: key JSON, value JSON of the after image (null for a delete).
ORDER_CDC_UPSERT_TOPIC_SQL = """
WITH t AS (
  SELECT after.order_id AS k, seq, false AS is_delete, after AS img FROM order_changes WHERE op IN ('r', 'c', 'u') AND after.order_id IS NOT NULL
  UNION ALL
  SELECT before.order_id AS k, seq, true, NULL FROM order_changes
  WHERE (op = 'd' OR (op = 'u' AND before.order_id <> after.order_id)) AND before.order_id IS NOT NULL),
l AS (SELECT k, max(seq) AS last_seq, arg_max_null(is_delete, seq) AS is_delete, arg_max_null(img, seq) AS img FROM t GROUP BY k)
SELECT k AS order_id, '{"order_id":' || CAST(k AS VARCHAR) || '}' AS key_json,
       CASE WHEN is_delete THEN NULL ELSE '{' || """ + " || ',' || ".join(_json_field(n, k) for n, k in _IMAGE_KINDS) + """ || '}' END AS value_json,
       last_seq
FROM l
"""


def order_cdc_upsert_topic(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the order change feed as upsert records keyed by order id; returns the latest record per key."""
    folder = folder or run_folder(spark, "order_cdc_upsert_topic")
    changes = tables.load_stream(spark, base_dir, "order_changes", files_per_trigger=FILES_PER_TRIGGER)
    drain(jobs.upsert_topic_writer(changes, f"{folder}/topic", f"{folder}/checkpoint"))
    return jobs.read_upsert_topic(spark, f"{folder}/topic")


def expiring_count_window_average_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming count-of-two means per driver whose pending event expires by an event-time timer."""
    from eventlens.streaming.state import expiring_pairs

    folder = folder or run_folder(spark, "expiring_count_window_average_stream")
    rides = tables.load_stream(spark, base_dir, "ride_events").select(
        "driver_id", "ride_id", "is_start", "event_time", "passenger_cnt"
    )
    writer = (
        expiring_pairs(rides)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{folder}/pairs")
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    drain(writer)
    return spark.read.parquet(f"{folder}/pairs").select("driver_id", "pair_no", "first_ride_id", "mean_passengers")


def order_lookup_enrichment_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Order messages enriched per micro-batch with status and customer tables read fresh for that batch."""
    from eventlens.plans.orders import enrich_orders
    from eventlens.sources import topics

    folder = folder or run_folder(spark, "order_lookup_enrichment_stream")
    v = F.col("v")
    messages = tables.load_stream(spark, base_dir, "order_messages")
    orders = messages.withColumn("v", topics.payload("msg_value")).where(topics.is_object(v)).select(
        "kafka_partition",
        "kafka_offset",
        F.col("record_ts").alias("event_time"),
        topics.json_integer(v, "order_id").alias("order_id"),
        topics.json_integer(v, "order_status", "tinyint").alias("order_status"),
        topics.json_integer(v, "customer_id").alias("customer_id"),
    )

    def dims():
        return tables.load(spark, base_dir, "order_status_dim"), tables.load(spark, base_dir, "customer_dim")

    drain(jobs.enrich_writer(orders, dims, f"{folder}/out", f"{folder}/checkpoint", enrich_orders))
    return read_batches(spark, f"{folder}/out").select(
        "kafka_partition", "kafka_offset", "event_time", "order_id", "order_status", "status_value", "customer_id", "name"
    )


def sliding_word_count_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Running word counts over 5 s windows sliding every second, from lines streamed as arriving files."""
    folder = folder or run_folder(spark, "sliding_word_count_stream")
    lines = tables.load_stream(spark, base_dir, "text_lines", files_per_trigger=FILES_PER_TRIGGER)
    drain(jobs.sliding_word_count_writer(lines, f"{folder}/out", f"{folder}/checkpoint"))
    return jobs.read_latest_counts(spark, f"{folder}/out").select(
        "window_start", "window_end", "word", F.col("cnt").cast("long").alias("cnt")
    )


DRIVER_RIDE_COUNT_STREAM_SQL = "SELECT driver_id, count(*) AS running_count FROM ride_events GROUP BY driver_id"


def driver_ride_count_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Ride events per driver so far (START and END both count), updated as they arrive; returns the latest counts."""
    folder = folder or run_folder(spark, "driver_ride_count_stream")
    rides = tables.load_stream(spark, base_dir, "ride_events", files_per_trigger=FILES_PER_TRIGGER)
    drain(jobs.running_counts_writer(rides, "driver_id", f"{folder}/out", f"{folder}/checkpoint"))
    latest = latest_per_key_table(spark, f"{folder}/out", f"{folder}/compacted", ["driver_id"], ["running_count"])
    return latest.select("driver_id", "running_count")


def order_changelog_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Changelog rows of the order change feed, each logged as it arrives; returns all of them."""
    folder = folder or run_folder(spark, "order_changelog_stream")
    changes = tables.load_stream(spark, base_dir, "order_changes", files_per_trigger=FILES_PER_TRIGGER)
    drain(jobs.changelog_writer(changes, f"{folder}/out", f"{folder}/checkpoint"))
    return read_batches(spark, f"{folder}/out").drop("batch_id")


def category_revenue_top3_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The top three categories of each closed 60 s window (every 10 s), ranked once the window is complete."""
    from eventlens.functions.columns import norm_action

    folder = folder or run_folder(spark, "category_revenue_top3_stream")
    actions = tables.load_stream(spark, base_dir, "user_actions", files_per_trigger=FILES_PER_TRIGGER)
    purchases = actions.where(
        (norm_action() == "purchase") & F.col("ts_ms").isNotNull() & F.col("category").isNotNull()
        & F.col("amount").isNotNull()
    ).withColumn("event_time", F.timestamp_millis("ts_ms"))
    totals = (
        purchases.withWatermark("event_time", "1 minute")
        .groupBy(F.window("event_time", "60 seconds", "10 seconds"), "category")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    )
    order = [F.col("revenue").desc(), F.col("category")]
    drain(jobs.closed_window_top_n_writer(totals, f"{folder}/out", f"{folder}/checkpoint", order, 3))
    return read_batches(spark, f"{folder}/out").select(
        F.col("window.end").alias("window_end"), F.col("rank").cast("int").alias("rank"), "category", "revenue"
    )


DRIVER_LIVE_BOARD_SQL = """
WITH r AS (SELECT driver_id, ride_id, bool_or(is_start) AS has_start, bool_or(NOT is_start) AS has_end, count(*) AS n, max(event_time) AS last
           FROM ride_events GROUP BY driver_id, ride_id)
SELECT driver_id, CAST(sum(n) AS BIGINT) AS events, count_if(has_start AND has_end) AS finished_rides,
       count_if(has_start AND NOT has_end) AS open_rides, max(last) AS last_event_time
FROM r GROUP BY driver_id
"""


def driver_live_board(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Per driver, events so far, finished and open rides: each micro-batch writes the rows that it has changed.

    A later call with the same ``folder`` goes on where the last one stopped.
    """
    from eventlens.streaming.state import driver_board

    folder = folder or run_folder(spark, "driver_live_board")
    rides = tables.load_stream(spark, base_dir, "ride_events", files_per_trigger=FILES_PER_TRIGGER)
    drain(jobs.updates_writer(driver_board(rides), f"{folder}/out", f"{folder}/checkpoint"))
    values = ["events", "finished_rides", "open_rides", "last_event_time"]
    return latest_per_key_table(spark, f"{folder}/out", f"{folder}/compacted", ["driver_id"], values).drop("batch_id")
