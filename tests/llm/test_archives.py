"""Tests for ARC to WARC conversion and reading. All captures and corruption are synthetic."""

import gzip
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.support import assert_rows_equal
from tillwork.llm.arc import CorruptRegion, read_arc
from tillwork.llm.arc_to_warc import convert_archives, to_warc
from tillwork.llm.warc import read_archives, read_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A page body with lines that resemble ARC and WARC records.
HTML_BODY = (
    b"<p>\n\nhttp://b.test/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
    * 2
)


def make_arc_record(
    url, content, version=1, date="19991231235959", content_type="text/html"
):
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    header = f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n"
    return header.encode() + content + b"\n"


def make_version_block(version):
    return make_arc_record(
        "filedesc://crawl.arc", f"{version} 0 Test\nURL ...\n".encode(), version
    )


@pytest.fixture
def convert(spark, tmp_path):
    """Provide a helper that writes and converts ARC files, returning the report and WARC rows."""

    def run_conversion(files, target="new"):
        source = tmp_path / "old crawl"
        source.mkdir(exist_ok=True)
        for name, content in files.items():
            (source / name).parent.mkdir(exist_ok=True)
            (source / name).write_bytes(content)
        report = convert_archives(spark, str(source), str(tmp_path / target))
        return report, (
            read_archives(spark, str(tmp_path / target)).collect() if files else []
        )

    return run_conversion


@pytest.mark.parametrize("version", [1, 2])
def test_parses_headers_with_spaces_and_malformed_dates(version):
    record = make_arc_record(
        "http://a.test/a b", HTML_BODY, version, "199912312359", "text/html; charset=x"
    )
    stream = io.BytesIO(
        make_version_block(version)
        + record
        + make_arc_record("x:", b"", version, "19991399000000")
    )
    _, page, undated = read_arc(stream)
    date = datetime(1999, 12, 31, 23, 59, tzinfo=UTC)
    fields = (
        "http://a.test/a b",
        "192.0.2.1",
        date,
        "text/html; charset=x",
        HTML_BODY,
        False,
    )
    assert page == (len(make_version_block(version)), version, *fields)
    assert (undated.date, undated.content) == (None, b"")


def test_reader_resumes_after_corrupt_region():
    valid = make_arc_record("http://a.test/", b"abc")
    records = list(
        read_arc(io.BytesIO(valid + b"\xff junk\nmore junk\n" + valid + valid[:-3]))
    )
    assert records[1] == CorruptRegion(len(valid), "not a header line")
    assert [(arc.content, arc.truncated) for arc in records[2:]] == [
        (b"abc", False),
        (b"a", True),
    ]


def test_converted_record_has_expected_fields():
    (arc,) = read_arc(
        io.BytesIO(make_arc_record("http://a.test/a b", HTTP_HEADERS + HTML_BODY))
    )
    warc_bytes = to_warc(arc, "crawl.arc").serialized()
    ((fields, block),) = read_warc(io.BytesIO(warc_bytes))
    assert warc_bytes.startswith(b"WARC/1.1\r\n") and block == HTTP_HEADERS + HTML_BODY
    assert fields.pop("warc-record-id").startswith("<urn:uuid:")
    assert fields == {
        "warc-type": "response",
        "warc-date": "1999-12-31T23:59:59Z",
        "warc-target-uri": "http://a.test/a%20b",
        "warc-ip-address": "192.0.2.1",
        "warc-payload-digest": f"sha256:{hashlib.sha256(HTML_BODY).hexdigest()}",
        "warc-block-digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "content-type": "application/http; msgtype=response",
    }
    with pytest.raises(ValueError, match="cut off"):
        list(read_warc(io.BytesIO(warc_bytes[:-9])))


def test_record_types_and_revisits_across_files_and_versions(convert):
    large_payload = bytes(range(256)) * 40_000
    v1_records = [
        make_version_block(1),
        make_arc_record("http://late.test/", HTTP_HEADERS + HTML_BODY),
        make_arc_record("dns:a", b"A"),
    ]
    v1_records += [
        make_arc_record("http://small.test/", HTTP_HEADERS + HTML_BODY[:99])
    ] * 2 + [make_arc_record("ftp://a/", large_payload)]
    v2_records = [
        make_version_block(2),
        make_arc_record(
            "http://early.test/", HTTP_HEADERS + HTML_BODY, 2, "19960101000000"
        ),
    ]
    v2_records += [
        make_arc_record("http://late.test/", HTTP_HEADERS + HTML_BODY, 2),
        make_arc_record("http://empty.test/", HTTP_HEADERS, 2),
    ]
    files = {
        "crawl.arc": b"".join(v1_records),
        "é 2/crawl.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    report, rows = convert(files)
    assert_rows_equal(
        report.select("records", "revisits", "damaged"), [(6, 1, 0), (4, 1, 0)]
    )
    assert (
        all(row.intact for row in rows) and len({row.record_id for row in rows}) == 10
    )

    uri_by_id = {row.record_id: row.target_uri for row in rows}
    actual = [
        (
            row.target_uri,
            row.record_type,
            uri_by_id.get(row.refers_to),
            bytes(row.payload),
        )
        for row in rows
        if row.record_type != "warcinfo"
    ]
    assert sorted(actual) == [
        ("dns:a", "response", None, b"A"),
        ("ftp://a/", "resource", None, large_payload),
        ("http://early.test/", "response", None, HTML_BODY),
        ("http://empty.test/", "response", None, b""),
        *[("http://late.test/", "revisit", "http://early.test/", b"")] * 2,
        *[("http://small.test/", "response", None, HTML_BODY[:99])] * 2,
    ]


def test_reports_corruption_and_converts_remaining_records(convert):
    valid = make_arc_record("http://a.test/", HTTP_HEADERS + b"abc")
    truncated_gzip = gzip.compress(valid) + gzip.compress(valid)[:15]
    report, rows = convert(
        {"a.arc": b"junk\n" + valid + valid[:-2], "b.arc.gz": truncated_gzip}
    )
    expected = [(2, 2, "not a header line at byte 0")]
    expected.append((1, 1, "compression broken after the record at byte 0"))
    assert_rows_equal(report.select("records", "damaged", "first_problem"), expected)
    assert sorted(bytes(row.payload) for row in rows) == [b"ab", b"abc", b"abc"]


def test_conversion_is_deterministic_and_does_not_overwrite(convert, tmp_path):
    files = {
        "a.arc": make_version_block(1)
        + make_arc_record("http://a.test/", HTTP_HEADERS + HTML_BODY) * 2
    }
    for target in ("one", "two"):
        convert(files, target)
    first_output, second_output = map(Path.read_bytes, tmp_path.glob("*/*.warc.gz"))
    assert first_output == second_output
    with pytest.raises(FileExistsError):
        convert(files, "one")


def test_no_files(convert):
    assert convert({})[0].collect() == []
