"""File sinks: columnar folders with one sub-folder per value of a column.

Every write goes to a new version folder (see ``eventlens.sinks.versioned``):
a rerun replaces what readers see without deleting the earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.sinks.versioned import read_latest, write_version


def write_partitioned(df: DataFrame, path: str, by: str, fmt: str = "parquet") -> str:
    """Write ``df`` under ``path`` with one folder per value of ``by``; returns the version written."""
    return write_version(df, path, partition_by=by, fmt=fmt)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """The newest version written by ``write_partitioned`` (the partition column comes back as a column)."""
    return read_latest(spark, path, schema, fmt)


def write_routes(df: DataFrame, path: str, route: str = "route") -> str:
    """Deliver each route as its own output folder (``route=<name>``)."""
    return write_partitioned(df, path, route)


def read_routes(spark: SparkSession, path: str, route: str = "route") -> DataFrame:
    """All routed rows back from their route folders."""
    return read_partitioned(spark, path)
