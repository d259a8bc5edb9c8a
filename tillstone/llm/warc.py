"""Read the records of WARC files (ISO 28500), plain or gzipped, with their HTTP responses."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_to_timestamp
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone.llm.tasks import limit_batch_size

# Maps output columns to WARC header fields.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_RECORD = ", ".join(f"{name} string" for name in _FIELDS) + (
    ", status int, headers map<string, string>, body binary, error string"
)
_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b[^\n]*\n")
_BATCH_BYTES, _BYTES_PER_RECORD = 4 << 20, 1 << 10


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Run `parse_archives` on the files under `path`. Each is read whole, so the limit is 2 GB."""
    return parse_archives(
        spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse binary `content` into one row per WARC record. Null or empty content yields no rows.

    Response and revisit records include the HTTP `status` and `headers`, with lowercase names and
    repeated values joined by commas. `body` is the raw remainder of the block. Unparseable dates
    become null. Corrupt data yields one row with an `error`, and parsing resumes at the next
    record unless the gzip stream itself is corrupt.
    """
    limit_batch_size(archives.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in iter_records(content.as_py() or b""):
                buffer.append(record)
                buffer_bytes += len(record.get("body", b"")) + _BYTES_PER_RECORD
                if buffer_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    records_df = archives.select("content").mapInArrow(parse_batches, _RECORD)
    return records_df.withColumn("captured_at", try_to_timestamp("captured_at"))


def iter_records(archive: bytes) -> Iterator[dict]:
    """Yield the records of an archive, decompressing them one at a time."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    in_corrupt_section = False
    try:
        for line in stream:
            if _VERSION_LINE.fullmatch(line):
                record = _record(stream)
                in_corrupt_section = "error" in record
                yield record
            elif line.strip() and not in_corrupt_section:
                in_corrupt_section = True
                yield {"error": "not a record"}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"error": "broken compression"}


def _record(stream: BinaryIO) -> dict:
    headers = _read_headers(stream)
    record = {column: headers.get(field) for column, field in _FIELDS.items()}
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return record | {"error": "no length"}
    # A corrupt Content-Length may far exceed the file size, so read in chunks to limit allocation.
    block = io.BytesIO()
    remaining = int(headers["content-length"])
    while chunk := stream.read(min(remaining, _BATCH_BYTES)):
        remaining -= block.write(chunk)
    if remaining:
        return record | {"error": "cut short"}

    status_line = _STATUS_LINE.match(block.getvalue())
    if not status_line or record["record_type"] not in ("response", "revisit"):
        return record | {"body": block.getvalue()}
    block.seek(status_line.end())
    return record | {
        "status": int(status_line[1]),
        "headers": _read_headers(block),
        "body": block.read(),
    }


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next empty line."""
    headers, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name is not None:
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
