"""WARC archives of web pages that store equal payloads once.

Headers are shuffled by payload digest; the smallest page id of each payload
keeps it as a ``response`` record, the others become ``revisit`` records that
refer to it. Archives are written by Spark's text writer, whose line separator is
the blank line that ends a WARC record, so any file system that Spark writes to
holds them and lost tasks are repeated. Readers unpack the archives record by
record and join revisits to their original responses.

Rules for odd input: a null or empty page is a record with an empty payload;
payloads under ``min_bytes`` are never shared; a null page id revisits any other
page with its payload; rows that repeat the id of a response as well as its
payload stay responses; a null url has no target header; an empty table gives no
records. Other columns are not stored.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARED_BYTES = 100
RECORDS_PER_FILE = 10_000
RECORDS_AT_ONCE = 200
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, page_id long, url string, refers_to_record string, payload_bytes long, payload_digest string, payload string"


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``digest`` and ``original``: the page whose record holds the payload, for revisits."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2(F.col("html").cast("binary"), 256)
    )
    shared = (
        pages.where(F.octet_length("html") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1 and first_page is not null")
        .select("digest", "first_page")
    )
    revisits = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return pages.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(revisits, F.col("first_page")).alias("original")
    )


def _record_id(page_id: Column, digest: Column) -> Column:
    code = F.md5(F.concat_ws(":", page_id.cast("string"), digest).cast("binary"))
    parts = [F.substring(code, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to new gzip archives in ``path``."""
    revisit = F.col("original").isNotNull()

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    payload = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header("WARC-Refers-To", F.when(revisit, _record_id(F.col("original"), F.col("digest")))),
        header("Page-ID", F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(payload)).cast("string"),
        F.lit("\r\n\r\n"),
        http,
        payload,
    )
    (
        resolve_revisits(pages, min_bytes)
        .select(record.alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the archives in ``path``; sizes and digests of responses come from the payloads themselves."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for content in batch.column("content"):
                with gzip.open(pa.BufferReader(content.as_buffer())) as stream:
                    rows = (_fields(*record, payloads) for record in _records(stream))
                    while some := list(islice(rows, RECORDS_AT_ONCE)):
                        yield pa.RecordBatch.from_pylist(some, schema=_record_schema(names))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, RECORD)


def _record_schema(names: list[str]) -> pa.Schema:
    return pa.schema([(n, pa.int64() if n in ("page_id", "payload_bytes") else pa.string()) for n in names])


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, read one at a time."""
    while stream.readline():
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, value = line.decode().removesuffix("\r\n").split(": ", 1)
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def _fields(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    payload = block[block.index(b"\r\n\r\n") + 4 :]
    response = fields["WARC-Type"] == "response"
    page = fields.get("Page-ID")
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": None if page is None else int(page),
        "url": fields.get("WARC-Target-URI"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": len(payload) if response else None,
        "payload_digest": hashlib.sha256(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload.decode() if response and payloads else None,
    }


def resolved(records: DataFrame) -> DataFrame:
    """``records`` with the page, size and payload of the original response in place of a revisit's missing ones."""
    revisits = records.where("record_type = 'revisit'")
    originals = (
        records.where("record_type = 'response'")
        .join(revisits.select(F.col("refers_to_record").alias("record_id")).distinct(), "record_id", "left_semi")
        .dropDuplicates(["record_id"])
        .select(
            F.col("record_id").alias("original_id"),
            F.col("page_id").alias("refers_to"),
            F.col("payload_bytes").alias("original_bytes"),
            F.col("payload").alias("original_payload"),
        )
    )
    # Responses refer to nothing. Their own ids, which match no original here, spread them over the tasks.
    key = F.coalesce("refers_to_record", F.concat(F.lit("-"), "record_id"))
    joined = records.join(originals, key == F.col("original_id"), "left")
    return joined.select(
        "page_id",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        F.coalesce("payload", "original_payload").alias("payload"),
    )
