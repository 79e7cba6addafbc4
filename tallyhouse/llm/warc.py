"""Read plain or gzipped WARC web archives (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import column

_PARSED_SCHEMA = (
    "record_id string, record_type string, url string, date string, profile string, is_partial boolean, status int, "
    "headers array<struct<name: string, value: string>>, payload binary, error string"
)
_BATCH_BYTES = 1 << 22
_BATCH_RECORDS = 2_000
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})[^\n]*\n")


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read `name: value` headers up to the first empty line. An indented line continues the previous header."""
    headers: list[tuple[str, str]] = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def _read_record(stream: BinaryIO, version_line: bytes) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("a record doesn't start with WARC/")
    headers = {name.lower(): value for name, value in _read_headers(stream)}
    length = int(headers.get("content-length", ""))
    if not 0 <= length < 1 << 31 or len(block := stream.read(length)) < length:
        raise ValueError("a record doesn't have its Content-Length")
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri", "").removeprefix("<").removesuffix(">")
        or None,
        "date": headers.get("warc-date"),
        "profile": headers.get("warc-profile"),
        "is_partial": "warc-truncated" in headers or "warc-segment-number" in headers,
        "payload": block,
    }
    if record["record_type"] in ("response", "revisit") and (
        status_line := _STATUS_LINE_PATTERN.match(block)
    ):
        message = io.BytesIO(block)
        message.seek(status_line.end())
        record |= {
            "status": int(status_line[1]),
            "headers": _read_headers(message),
            "payload": message.read(),
        }
    return record


def _read_archive(content: bytes) -> Iterator[dict]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        for line in iter(stream.readline, b""):
            if line.strip():
                yield _read_record(stream, line)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


def parse_warc(archives_df: DataFrame, content_column: str = "content") -> DataFrame:
    """Parse a binary column of WARC archives into one row per record. Null or empty archives produce no rows.

    HTTP responses are split into `status`, `headers` and `payload`; other blocks go entirely into `payload`. Payloads
    keep their original encodings. `date` is UTC, or null if it can't be parsed. A corrupt archive produces the records
    before the corruption, followed by one row with only `error` set.
    """
    schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for archive in (value for batch in batches for value in batch[0].drop_null()):
            for record in _read_archive(archive.as_py()):
                records.append(record)
                buffered_bytes += len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(records) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    parsed_df = archives_df.select(column(content_column).alias("content")).mapInArrow(
        parse_batches, schema
    )
    return parsed_df.withColumn(
        "date", regexp_extract("date", "^(.*)Z$", 1).try_cast("timestamp_ntz")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the WARC files at `path`. A task loads one whole file at a time; each must be under 2 GB."""
    return parse_warc(spark.read.format("binaryFile").load(path))
