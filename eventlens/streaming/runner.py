"""Running streaming queries to completion and idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.sinks.versioned import batch_writer


def drain(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with an ``availableNow`` trigger and wait until it has read everything.

    Raises the query's own error if it failed; an interrupted wait stops the query.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    return query


def batch_partition_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch attempt to its own new folder.

    A batch replayed after a restart writes a second attempt instead of overwriting
    the first; readers (``eventlens.sinks.versioned.read_batches``) take one committed
    attempt per batch, so the output is exactly once when the query keeps its checkpoint.
    """
    return batch_writer(path, fmt)
