"""Parse and serialize WARC records (ISO 28500), and read WARC files into a DataFrame."""

import gzip
import hashlib
import io
import re
import string
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwork.llm.arc import read_up_to
from tillwork.llm.arrays import Batches, rows_to_batches, iter_rows

# Exceptions raised when reading a corrupt or truncated gzip stream.
GZIP_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.timestamp("us", "UTC"),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "intact": pa.bool_(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class WarcRecord(NamedTuple):
    """A WARC record's header fields (excluding Content-Length) and content block."""

    fields: dict[str, str]
    block: bytes

    def serialized(self) -> bytes:
        """Serialize the record in WARC/1.1 format."""
        fields = self.fields | {"Content-Length": len(self.block)}
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return f"WARC/1.1\r\n{header}\r\n".encode() + self.block + b"\r\n\r\n"


def compute_digest(content: bytes) -> str:
    """Return the SHA-256 digest of `content`, formatted for a WARC digest field."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    header_end = separator.end() if separator else len(block)
    return block[:header_end], block[header_end:]


def read_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield WARC records with lowercased field names. Raise `ValueError` on malformed input."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        content_length = int(fields.pop("content-length", "-1"))
        block = read_up_to(stream, max(content_length, 0))
        if len(block) != content_length:
            raise ValueError(
                f"record {fields.get('warc-record-id')} is cut off or has no length"
            )
        yield WarcRecord(fields, block)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `folder`, returning one row per record.

    Columns include `file`, `record_id`, `record_type`, `target_uri`, `date`, `refers_to`,
    `payload_digest`, `http_head` and `payload`. `intact` indicates whether the block matches its
    SHA-256 digest, and is null if it has none. Files are streamed regardless of size.
    """

    def parse_records(batches: Batches) -> Iterator[tuple]:
        for (path,) in iter_rows(batches):
            with open_archive(path) as stream:
                for fields, block in read_warc(stream):
                    is_http = fields.get("content-type", "").startswith(
                        "application/http"
                    )
                    http_head, payload = split_http(block) if is_http else (b"", block)
                    expected_digest, date = fields.get(
                        "warc-block-digest", ""
                    ), fields.get("warc-date")
                    yield (
                        path,
                        *map(
                            fields.get,
                            ("warc-record-id", "warc-type", "warc-target-uri"),
                        ),
                        datetime.fromisoformat(date) if date else None,
                        *map(fields.get, ("warc-refers-to", "warc-payload-digest")),
                        (
                            expected_digest == compute_digest(block)
                            if re.match("sha256:.{64}", expected_digest)
                            else None
                        ),
                        http_head.decode("latin-1"),
                        payload,
                    )

    return list_archive_files(spark, folder, "warc").mapInArrow(
        lambda batches: rows_to_batches(parse_records(batches), _RECORDS_SCHEMA),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def list_archive_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the `path` URIs of plain and gzipped archives under `folder`, partitioned by size."""
    options = {
        "pathGlobFilter": f"*.{{{suffix},{suffix}.gz}}",
        "recursiveFileLookup": "true",
    }
    files = spark.read.format("binaryFile").options(**options).load(folder)
    return files.select(F.col("_metadata.file_path").alias("path"))


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
    )


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it starts with the gzip magic bytes."""
    file_system, path = locate(uri)
    with file_system.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(raw, 1 << 20)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )
