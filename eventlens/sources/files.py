"""File sources: text lines, header-less CSV, JSON lines, each with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field names of the water-gate CSV file, in file order.
GATE_FIELDS = [
    "gate_name", "lon", "lat", "xzq", "location", "river_name", "szks", "zkjk", "zjbgc",
    "zmdgc", "zdgc", "pjgc", "zmxs", "qbj", "qbjxs", "djgl", "sjbz",
]

GATE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in GATE_FIELDS])

# A comma and its field: wrapped in double quotes up to the next comma or the end, or free of commas.
# Quotes elsewhere in a field are ordinary characters.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``)."""
    return spark.read.text(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, *, quarantine_col: str = "_bad_line") -> DataFrame:
    """Header-less CSV bound by position to ``schema``; malformed lines keep their text in ``quarantine_col``."""
    full = T.StructType([*schema.fields, T.StructField(quarantine_col, T.StringType())])
    return (
        spark.read.schema(full)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", quarantine_col)
        .csv(path)
    )


def parse_csv_lines(lines: DataFrame, line: str, names: Sequence[str]) -> DataFrame:
    """Split CSV lines already in a column into named string fields, by position.

    A field wrapped in double quotes may hold commas and loses its quotes; empty
    fields are empty strings; white space is kept. ``_well_formed`` is true when
    the line has exactly ``len(names)`` fields (other lines get null fields).
    """
    parts = F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(_FIELD), F.lit(1))
    ok = F.size(parts) == len(names)

    def unquote(c: Column) -> Column:
        return F.when(c.rlike(r'^".*"$'), F.regexp_extract(c, r'^"(.*)"$', 1)).otherwise(c)

    fields = [F.when(ok, unquote(F.get(parts, i))).alias(n) for i, n in enumerate(names)]
    return lines.select("*", *fields, F.coalesce(ok, F.lit(False)).alias("_well_formed"))


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a declared schema in fail-fast mode: the first bad line fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def stream_text_files(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they arrive in ``folder``: ``arrival_ts`` (the file's modification
    time) and ``line``. Feeds line-based streaming jobs such as the sliding word counts."""
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.load(folder)
    return lines.select(F.col("_metadata.file_modification_time").alias("arrival_ts"), F.col("value").alias("line"))
