"""Convert a crawl from ARC to WARC files, deduplicating repeated payloads."""

import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from pathlib import PurePosixPath
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwork.llm.arc import ArcRecord, CorruptRegion, read_arc
from tillwork.llm.arrays import Batches, rows_to_batches, iter_rows
from tillwork.llm.warc import (
    GZIP_ERRORS,
    WarcRecord,
    list_archive_files,
    compute_digest,
    locate,
    open_archive,
    split_http,
)
from tillwork.operators.lookup import lookup
from tillwork.session import shuffle_partitions
from tillwork.sources.files import Folder
from tillwork.sources.scratch import materialize, workspace

# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Fallback for records with an invalid date, since WARC requires one.
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_CAPTURES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "http_head": pa.string(),
    }
)
_REPORT_SCHEMA = pa.schema(
    {"arc_file": pa.string(), "warc_file": pa.string()}
    | dict.fromkeys(("records", "revisits", "damaged"), pa.int64())
    | {"first_problem": pa.string()}
)


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ARC file under `source` to a WARC file in the new folder `target`.

    The version block becomes a warcinfo record, HTTP and DNS captures become responses, and
    anything else becomes a resource. Record ids are derived from the file name and the record's
    offset, URL, date and length, so task retries and reruns write identical bytes.

    HTTP responses with payloads of at least `min_revisit_bytes` are deduplicated by payload. The
    first is stored in full, and the rest become revisit records with their own HTTP headers.
    Captures are ordered by date, or by `precedence` if given: an expression over `date`,
    `target_uri` and `http_head`. Ties are broken by file and offset. Empty payloads get no special
    handling, and an empty source folder produces no files.

    Returns one row per file: `arc_file`, `warc_file`, counts of `records`, `revisits` and
    `damaged` regions, and the `first_problem`. Corrupt input never aborts the conversion.
    Incomplete records are written with the available content and marked as truncated.
    """
    if Folder(spark, target).names("."):
        raise FileExistsError(f"{target} is not empty")
    root = locate(Folder(spark, source).uri())[1]
    target_uri = Folder(spark, target).uri()

    def index_captures(batches: Batches) -> Iterator[tuple]:
        for (path,) in iter_rows(batches):
            name = _relative_path(root, path)
            for arc in _read_arc_file(path):
                if isinstance(arc, CorruptRegion) or arc.truncated:
                    continue
                headers, payload = split_http(arc.content)
                if headers and len(payload) >= min_revisit_bytes:
                    identity = _build_identity_fields(arc, name).values()
                    yield path, arc.offset, *identity, compute_digest(
                        payload
                    ), headers.decode("latin-1")

    def convert_files(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for path, revisits in zip(batch["path"].to_pylist(), batch["revisits"]):
                originals = {
                    row["offset"]: row["original"] for row in revisits.as_py() or []
                }
                yield _convert_file(
                    path, _relative_path(root, path), originals, target_uri
                )

    files = list_archive_files(spark, source, "arc")
    with workspace(spark, "arc") as checkpoint:
        index = files.mapInArrow(
            lambda paths: rows_to_batches(index_captures(paths), _CAPTURES_SCHEMA),
            from_arrow_schema(_CAPTURES_SCHEMA),
        )
        sort_key = F.col("date") if precedence is None else precedence
        revisits = _find_revisits(
            checkpoint(index.withColumn("turn", sort_key).drop("http_head"))
        )
        files_with_revisits = files.repartition(shuffle_partitions(spark), "path").join(
            revisits, "path", "left"
        )
        report = files_with_revisits.mapInArrow(
            lambda paths: rows_to_batches(convert_files(paths), _REPORT_SCHEMA),
            from_arrow_schema(_REPORT_SCHEMA),
        )
        return materialize(report, "arc-report")


def to_warc(
    arc: ArcRecord, file_name: str, original: dict[str, str] | None = None
) -> WarcRecord:
    """Convert a record from ARC file `file_name` to WARC, as a revisit of `original` if given."""
    record_id, uri, date = _build_identity_fields(arc, file_name).values()
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": date}
    block = arc.content
    if arc.url.startswith("filedesc://"):
        fields |= {"WARC-Type": "warcinfo", "Content-Type": "text/plain"}
        fields["WARC-Filename"] = _make_warc_name(file_name)
    else:
        headers, payload = split_http(block)
        fields |= {
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": compute_digest(payload),
        }
        if arc.ip not in ("-", "0", "0.0.0.0"):
            fields["WARC-IP-Address"] = arc.ip
        if headers:
            fields["Content-Type"] = "application/http; msgtype=response"
        else:
            is_mime_type = re.fullmatch(r"[\w.+-]+/[ -~]+", arc.content_type, re.ASCII)
            fields["Content-Type"] = (
                arc.content_type if is_mime_type else "application/octet-stream"
            )
            fields["WARC-Type"] = (
                "response" if arc.url.startswith("dns:") else "resource"
            )
        if original:
            block = headers
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": original["target_uri"],
                "WARC-Refers-To-Date": original["date"],
            }
    if arc.truncated:
        fields["WARC-Truncated"] = "unspecified"
    return WarcRecord(fields | {"WARC-Block-Digest": compute_digest(block)}, block)


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return the `offset` and `original` of every duplicate capture, grouped by `path`."""
    order = F.struct("turn", "path", "offset")
    original = F.min_by(F.struct("record_id", "target_uri", "date"), order).alias(
        "original"
    )
    originals = index.groupBy("payload_digest").agg(
        original, F.count("*").alias("captures")
    )
    return (
        lookup(index, originals.where("captures > 1"), "payload_digest", how="inner")
        .where("record_id != original.record_id")
        .groupBy("path")
        .agg(F.collect_list(F.struct("offset", "original")).alias("revisits"))
    )


def _convert_file(
    path: str, name: str, originals: dict[int, dict], target_uri: str
) -> tuple:
    """Convert one ARC file and return its report row.

    Writes to a hidden temporary file and then renames it, so readers never see partial output.
    """
    file_system, folder = locate(target_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    n_records, n_corrupt, first_problem = 0, 0, None
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        for arc in _read_arc_file(path):
            if isinstance(arc, ArcRecord):
                record = to_warc(arc, name, originals.get(arc.offset))
                out.write(gzip.compress(record.serialized(), compresslevel=3, mtime=0))
                n_records += 1
            if isinstance(arc, CorruptRegion) or arc.truncated:
                problem = (
                    arc.problem if isinstance(arc, CorruptRegion) else "record cut off"
                )
                first_problem = first_problem or f"{problem} at byte {arc.offset}"
                n_corrupt += 1
    file_system.move(temp_path, f"{folder}/{_make_warc_name(name)}")
    output_uri = f"{target_uri.rstrip('/')}/{_make_warc_name(name)}"
    return path, output_uri, n_records, len(originals), n_corrupt, first_problem


def _read_arc_file(path: str) -> Iterator[ArcRecord | CorruptRegion]:
    offset = 0
    with open_archive(path) as stream:
        try:
            for arc in read_arc(stream):
                offset = arc.offset
                yield arc
        except GZIP_ERRORS:
            yield CorruptRegion(offset, "compression broken after the record")


def _build_identity_fields(arc: ArcRecord, file_name: str) -> dict[str, str]:
    """Return a record's WARC id, target URI and date."""
    date = (arc.date or UNKNOWN_DATE).isoformat().replace("+00:00", "Z")
    record_key = f"{file_name} {arc.offset} {arc.url} {date} {len(arc.content)}"
    return {
        "record_id": f"<{uuid5(NAMESPACE_URL, record_key).urn}>",
        "target_uri": quote(arc.url, safe=_URI_PUNCTUATION),
        "date": date,
    }


def _relative_path(root: str, uri: str) -> str:
    path = PurePosixPath(locate(uri)[1])
    return path.name if path == PurePosixPath(root) else str(path.relative_to(root))


def _make_warc_name(arc_name: str) -> str:
    """Build a sanitized file name that is unique even if subfolders contain same-named files."""
    stem = re.sub(
        r"[^\w.-]", "_", re.sub(r"\.arc(\.gz)?$", "", arc_name), flags=re.ASCII
    )
    path_hash = hashlib.sha256(arc_name.encode()).hexdigest()[:16]
    return f"{stem[-200:].lstrip('._')}-{path_hash}.warc.gz"
