"""Write-once output layouts: replacing output without deleting anything.

A rerun of a batch job, or a micro-batch replayed after a restart, writes a new
folder next to the old one instead of overwriting it. Spark's file commit
protocol makes a folder visible (with its ``_SUCCESS`` marker) only once it is
complete, and readers pick exactly one complete folder per unit:

- ``<path>/v=<version>/...``: one folder per run of a batch job; readers take the
  newest committed version;
- ``<path>/batch_id=<n>/attempt=<id>/...``: one folder per micro-batch attempt;
  readers take one committed attempt per batch (attempts of a batch hold the same
  rows, since a replay reads the same offsets).

Old folders stay until an operator's retention job removes them.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(jpath)
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def write_version(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``path`` (optionally one folder per ``partition_by`` value).

    Rows of a folder are brought together first, in parts of even size, so that each gets few files.
    """
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = df.hint("rebalance", F.col(partition_by)).write.mode("errorifexists").format(fmt).partitionBy(partition_by)
    writer.save(f"{path.rstrip('/')}/v={version}")
    return version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version under ``path``, or None."""
    versions = [re.search(r"/v=([^/]+)/_SUCCESS$", p) for p in _glob(spark, f"{path.rstrip('/')}/v=*/_SUCCESS")]
    names = sorted(m.group(1) for m in versions if m)
    return names[-1] if names else None


def read_latest(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """The rows of the newest committed version under ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path.rstrip('/')}/v={version}")


def batch_writer(path: str, fmt: str = "parquet", partition_by: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch attempt to its own new folder.

    With ``partition_by`` the folder has one for each value of that column, so readers can pass over the others.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        writer = batch.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.save(f"{path.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")

    return write


def committed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """One committed attempt folder per batch id (the first by name when a batch was replayed)."""
    chosen: dict[int, str] = {}
    for p in _glob(spark, f"{path.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS"):
        m = re.search(r"/batch_id=(\d+)/attempt=([^/]+)/_SUCCESS$", p)
        if not m:
            continue
        batch, folder = int(m.group(1)), p[: -len("/_SUCCESS")]
        if batch not in chosen or folder < chosen[batch]:
            chosen[batch] = folder
    return chosen


def latest_per_key_table(
    spark: SparkSession, updates: str, compacted: str, keys: list[str], values: list[str], *, additive: bool = False
) -> DataFrame | None:
    """Latest values per key from an update log (``additive``: their sums), starting from its newest compaction.

    ``compacted`` holds versions written by ``compact_updates`` (with the batch id of each
    key's latest update); only micro-batches after the newest version are read from
    ``updates``. Returns ``keys``, ``values`` and ``batch_id``, or None when there is nothing.
    """
    base = None
    start = None
    if latest_version(spark, compacted) is not None:
        base = read_latest(spark, compacted)
        start = base.agg(F.max("batch_id")).first()[0]
    chosen = committed_batches(spark, updates)
    newer = [f for b, f in sorted(chosen.items()) if start is None or b > start]
    frames = [] if base is None else [base.select(*keys, *values, "batch_id")]
    if newer:
        fresh = spark.read.option("basePath", updates.rstrip("/")).parquet(*newer).drop("attempt")
        frames.append(fresh.select(*keys, *values, F.col("batch_id").cast("long").alias("batch_id")))
    if not frames:
        return None
    rows = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    if additive:
        return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values], F.max("batch_id").alias("batch_id"))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values], F.col("_r.batch_id").alias("batch_id"))


def compact_updates(
    spark: SparkSession, updates: str, compacted: str, keys: list[str], values: list[str], *, additive: bool = False,
    partition_by: str | None = None,
) -> str | None:
    """Write the current latest-per-key (or, if ``additive``, summed) table as a new version under ``compacted``.

    Run periodically next to a long-running update-mode stream: later reads start from
    this version and only read the micro-batches written after it. Nothing is deleted.
    """
    table = latest_per_key_table(spark, updates, compacted, keys, values, additive=additive)
    return None if table is None else write_version(table, compacted, partition_by)


def read_batches(
    spark: SparkSession, path: str, *, before: int | None = None, fmt: str = "parquet"
) -> DataFrame | None:
    """Rows of one committed attempt per micro-batch, with a ``batch_id`` column; None if there are none.

    ``before`` keeps only batches with a smaller id (what a replayed batch may read).
    All chosen folders are read as one relation; ``batch_id`` comes from the folder names.
    """
    chosen = committed_batches(spark, path)
    if before is not None:
        chosen = {b: f for b, f in chosen.items() if b < before}
    if not chosen:
        return None
    folders = [chosen[b] for b in sorted(chosen)]
    df = spark.read.format(fmt).option("basePath", path.rstrip("/")).load(folders)
    return df.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("long"))
