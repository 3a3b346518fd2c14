"""Topic sinks: records in the shape Spark's Kafka writer takes.

Spark's Kafka writer accepts ``key``, ``value``, ``headers``, ``topic`` and
``partition`` columns; it sets record timestamps itself, so an event time is
carried in a header. Without a broker (tests, local runs) the same records go to
a Parquet folder that stands for the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sinks.versioned import write_version


def with_time_header(records: DataFrame, timestamp: str = "timestamp") -> DataFrame:
    """Records with their ``timestamp`` also sent as an ``event_time`` header (epoch ms, UTF-8)."""
    header = F.struct(
        F.lit("event_time").alias("key"),
        F.encode(F.unix_millis(F.col(timestamp)).cast("string"), "UTF-8").alias("value"),
    )
    return records.withColumn("headers", F.array(header))


def write_records(records: DataFrame, *, servers: str | None = None, topic: str | None = None,
                  path: str | None = None) -> None:
    """Write records to a Kafka topic, or, without ``servers``, to a new version under ``path``."""
    if servers:
        (
            with_time_header(records).drop("timestamp")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("includeHeaders", "true")
            .save()
        )
    elif path:
        write_version(records, path)
    else:
        raise ValueError("give broker servers and a topic, or a folder path")
