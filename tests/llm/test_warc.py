"""Tests for reading and writing WARC archives. All pages and file corruption are synthetic."""

import gzip
import zlib
from pathlib import Path

import pytest

from fundtally.llm import warc
from fundtally.llm.warc_records import format_record, parse_archive, payload_digest
from fundtally.operators import skew
from fundtally.session import temporary_setting
from tests.compare import sort_rows, rows
from tests.llm import corpora

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00日\U0001f600"


def record(record_type, record_id, *concurrent_ids, block=b"", more=""):
    concurrent_headers = "".join(
        f"warc-concurrent-to: <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("broadcast_rows", [skew.MAX_BROADCAST_ROWS, 0])
def test_pages_round_trip_with_revisits_resolved(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    long_text = corpora.prose(1, 100_000)
    url = "http://a.example/"
    cases = [
        (9, url, EDGE_CASE_PAYLOAD, "revisit", 2),
        (2, url, EDGE_CASE_PAYLOAD, "response", None),
        (2, url, EDGE_CASE_PAYLOAD, "revisit", 2),
        (None, url, EDGE_CASE_PAYLOAD, "revisit", 2),
        (-3, url, None, "response", None),
        (4, url, "", "revisit", -3),
        (5, url, long_text, "response", None),
        (5, url, "other", "response", None),
    ]
    pages_df = spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA)
    archive_dir = str(tmp_path / "crawl")
    warc.write_archives(
        pages_df.selectExpr("*", "1 AS payload", "2 AS page"), archive_dir, None, 0, 2
    )
    expected = [
        (
            page_id,
            url,
            record_type,
            payload,
            len(payload),
            payload_digest(payload),
            original_id,
        )
        for page_id, url, html, record_type, original_id in cases
        for payload in [(html or "").encode()]
    ]
    assert rows(warc.read_pages(spark, archive_dir)) == sort_rows(expected)


def test_writes_one_gzip_member_per_record_and_skips_dedup_of_small_payloads(
    spark, tmp_path
):
    pages = [(1, "http://a.example/é x\r\nWARC-Type: bad", "hi"), (2, None, "hi")]
    archive_dir = str(tmp_path / "crawl")
    warc.write_archives(
        spark.createDataFrame(pages, PAGE_SCHEMA), archive_dir, min_revisit_bytes=3
    )
    records = []
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            (parsed,) = parse_archive(decompressor.decompress(remaining))
            assert decompressor.eof
            records.append(
                (parsed["target_uri"], parsed["record_type"], parsed["intact"])
            )
            remaining = decompressor.unused_data
    uris = ["about:blank", "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20bad"]
    record_types = ["metadata", "request", "response"]
    assert sorted(records) == [
        (uri, record_type, True) for uri in uris for record_type in record_types
    ]


def test_assembles_captures_across_files_from_links_in_either_direction(
    spark, tmp_path
):
    first = [
        record("warcinfo", "i"),
        record("metadata", "m1", "q1", "r1"),
        record("request", "q2"),
    ]
    first += [record("request", "lone", "gone"), record("metadata", "m2", "r1")]
    second = [
        record("response", "r1"),
        record("request", "q1", "r1"),
        record("resource", "r3"),
    ]
    second += [record("revisit", "r2", "q2")]
    (tmp_path / "one.warc").write_bytes(b"".join(first))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(second)))
    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    id_exprs = [
        f"{column}.record_id AS {column}"
        for column in ("response", "requests", "metadata")
    ]
    assert rows(captures_df.selectExpr("capture_id", *id_exprs)) == [
        ("<lone>", None, ["<lone>"], []),
        ("<r1>", "<r1>", ["<q1>"], ["<m1>", "<m2>"]),
        ("<r2>", "<r2>", ["<q2>"], []),
        ("<r3>", "<r3>", [], []),
    ]


def test_parses_folded_headers_and_flags_digest_mismatch():
    headers = "Content-Type:\r\n application/http\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
    (parsed,) = parse_archive(
        record("response", "r", block=b"HTTP/1.1 200 OK\n\nbody", more=headers)
    )
    assert (parsed["payload"], parsed["intact"]) == (b"body", False)
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_corrupt_archive_raises_error_with_file_name(spark, tmp_path):
    for corrupt_archive in (
        b"<html>",
        record("response", "r", block=b"0123456789")[:-9],
    ):
        with pytest.raises(ValueError):
            list(parse_archive(corrupt_archive))
    (tmp_path / "cut.warc.gz").write_bytes(
        format_record({"WARC-Type": "resource"}, b"abc")[:-12]
    )
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        warc.read_records(spark, str(tmp_path)).count()


def test_streaming_large_files_matches_whole_file_read(spark, tmp_path, monkeypatch):
    blocks = [b"%d " % number * 500 for number in range(1200)]
    archive = b"".join(
        record("resource", n, block=block) for n, block in enumerate(blocks)
    )
    (tmp_path / "plain 100%+.warc").write_bytes(archive)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(archive))
    (tmp_path / "small.warc").write_bytes(record("resource", "small"))
    columns = "record_id", "payload_bytes", "payload_digest"
    whole_file_rows = rows(warc.read_records(spark, str(tmp_path)), *columns)
    monkeypatch.setattr(warc, "MAX_WHOLE_FILE_BYTES", 1000)
    with temporary_setting(spark, "spark.sql.sources.binaryFile.maxLength", 1000):
        assert (
            rows(warc.read_records(spark, str(tmp_path)), *columns) == whole_file_rows
        )
    assert len(whole_file_rows) == 2 * len(blocks) + 1
