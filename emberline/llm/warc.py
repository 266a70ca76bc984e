"""Read web archives (WARC, ISO 28500) into one row per record."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.steps import use_small_batches

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a raw `record` column.

    A task holds one file of up to 2 GB in memory. A truncated or non-WARC file fails the job with
    an error that names the file.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in batched(
                    _iter_records(content.as_buffer(), file_path), 64
                ):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})

    use_small_batches(spark)
    archives = spark.read.format("binaryFile").load(path)
    return archives.select("path", "content").mapInArrow(
        split_archives, "record binary"
    )


def _iter_records(content: pa.Buffer, file_path: str) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    header_lines = []
    for line in stream:
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            header, header_lines = b"".join(header_lines), []
            length_match = _CONTENT_LENGTH.search(header)
            if not length_match or not header.startswith(b"WARC/"):
                raise ValueError(f"{file_path} holds something that is no WARC record.")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise ValueError(f"{file_path} ends within a record.")
            yield header + line + block
    if header_lines:
        raise ValueError(f"{file_path} ends within a record.")


def header_value(headers: Column | str, name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null if absent or empty."""
    return F.get(
        F.regexp_extract_all(headers, F.lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*\S)"), 1), 0
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each raw `record` into its WARC fields, HTTP `status`, `http_head` and `payload`.

    `capture` is a digest of the whole record. Missing or unparseable fields are null, so a null
    or corrupt record yields a row of nulls. `is_truncated` flags records shorter than their
    declared length.
    """

    def extract_headers(col_name: str) -> Column:
        return F.substring_index(F.col(col_name).cast("string"), _BLANK_LINE, 1)

    def get_body_start(header_col: str) -> Column:
        return F.octet_length(header_col) + len(_BLANK_LINE) + 1

    def get_warc_field(name: str) -> Column:
        return header_value("warc_head", f"WARC-{name}")

    is_incomplete = F.coalesce(F.octet_length("block") < F.col("length"), F.lit(True))
    status = F.regexp_extract("http_head", r"\AHTTP/\S+ (\d{3})", 1)
    return (
        records.select(F.col("record").cast("binary"))
        .withColumn("warc_head", extract_headers("record"))
        .withColumn(
            "length", header_value("warc_head", "Content-Length").try_cast("int")
        )
        .withColumn(
            "block", F.substring("record", get_body_start("warc_head"), "length")
        )
        .withColumn("http_head", extract_headers("block"))
        .select(
            F.unhex(F.md5("record")).alias("capture"),
            get_warc_field("Record-ID").alias("record_id"),
            F.lower(get_warc_field("Type")).alias("record_type"),
            F.btrim(get_warc_field("Target-URI"), F.lit("<>")).alias("target_uri"),
            get_warc_field("Date").try_cast("timestamp").alias("captured_at"),
            get_warc_field("Profile").alias("profile"),
            get_warc_field("Refers-To").alias("refers_to"),
            get_warc_field("Payload-Digest").alias("payload_digest"),
            (get_warc_field("Truncated").isNotNull() | is_incomplete).alias(
                "is_truncated"
            ),
            status.try_cast("int").alias("status"),
            F.regexp_replace("http_head", r"\r\n[ \t]+", " ").alias("http_head"),
            F.substr("block", get_body_start("http_head")).alias("payload"),
        )
    )
