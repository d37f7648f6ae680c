"""Write pages to WARC archives and read archives as one nested row per capture.

A capture is a transaction of several records: a request, a response or a revisit of an earlier
response, and metadata. The records reference each other through ``WARC-Concurrent-To`` and may
appear in any order and in different files, so they are assembled by joining on record IDs.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    format_string,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sha1,
    sha2,
    sort_array,
    struct,
    unhex,
)

from fundtally.llm import warc_records
from fundtally.llm.shards import arrow_schema
from fundtally.llm.warc_records import format_record, parse_archive
from fundtally.operators.skew import broadcast_if_small, join_lookup
from fundtally.sources.file_system import Folder
from fundtally.workspace import save

CAPTURES_PER_FILE = 2_000
# Spark loads each binary file fully into memory. Larger files are streamed by the task instead.
MAX_WHOLE_FILE_BYTES = 64 << 20

_ROWS_PER_BATCH = 500
_MAIN_TYPES = ("response", "revisit", "resource")
# RFC 3986 reserved characters, plus the percent sign used for escaping.
_URI_MARKS = ":/?#[]@!$&'()*+,;=%"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    captures_per_file: int = CAPTURES_PER_FILE,
) -> None:
    """Write one capture per (``page_id``, ``url``, ``html``) row to a new folder of archives.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first by ID (nulls last) and URL is stored, and the
    rest, including duplicate rows, become revisit records. A null URL becomes ``about:blank``.
    The metadata record holds the ``page-id``, if present. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_dir = Folder(pages.sparkSession, folder)
    crawl_id = f"{output_dir.uri} {date}"

    def format_captures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                lines = [_format_capture(crawl_id, date, **row)[:-1] for row in rows]
                yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    # Spark's text writer commits each task's files exactly once on any file system, but appends a
    # separator to every row. A small gzip member ends in a zero byte, so use that as the separator.
    lines = _prepare_captures(pages, min_revisit_bytes).mapInArrow(
        format_captures, "line binary"
    )
    writer = lines.select(col("line").cast("string")).write
    writer.option("maxRecordsPerFile", captures_per_file).text(
        folder, "none", lineSep="\0"
    )
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).move_to(
                output_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read records from all ``.warc`` and ``.warc.gz`` files under a folder; see ``warc_records``.

    If ``payloads`` is false, responses are still read and hashed, but their payloads are dropped.
    Files can be any size, but those larger than ``MAX_WHOLE_FILE_BYTES`` must be on a file system
    that PyArrow supports.
    """
    schema = arrow_schema(warc_records.RECORD_SCHEMA)

    def stream_records(uri: str) -> Iterator[dict]:
        filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        with filesystem.open_input_file(path) as file:
            yield from parse_archive(file)

    def iter_records(uri: str, content: bytes | None) -> Iterator[dict]:
        try:
            for record in (
                stream_records(uri) if content is None else parse_archive(content)
            ):
                if not payloads and record["record_type"] in _MAIN_TYPES:
                    record["payload"] = None
                yield record
        except (ValueError, gzip.BadGzipFile, EOFError, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch["uri"], batch["content"]):
                records = iter_records(uri.as_py(), content.as_py())
                while chunk := list(islice(records, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    uri = col("_metadata.file_path").alias("uri")
    size = col("length")
    small_files = files.filter(size <= MAX_WHOLE_FILE_BYTES).select(uri, "content")
    large_files = files.filter(size > MAX_WHOLE_FILE_BYTES).select(uri)
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        parse_files, warc_records.RECORD_SCHEMA
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group WARC records into one row per capture.

    Returns ``capture_id``, ``response``, and arrays of ``requests`` and ``metadata``. ``response``
    is a response, revisit or resource record, and its ID is the capture ID. References between it
    and its companion (request and metadata) records may point either way. A companion linked to
    several responses is assigned to the lowest ID, and an unmatched one becomes a capture with a
    null ``response``. Other record types are dropped.
    """
    records = save(records)
    record = struct(*records.drop("concurrent_to").columns)
    record_type = col("record_type")
    responses = records.filter(record_type.isin(*_MAIN_TYPES))
    companions = records.filter(record_type.isin("request", "metadata"))

    capture_id = col("record_id").alias("capture_id")
    response_refs = responses.select(
        explode("concurrent_to").alias("companion"), capture_id
    )
    companion_refs = companions.select(
        col("record_id").alias("companion"),
        explode("concurrent_to").alias("capture_id"),
    ).join(responses.select(capture_id), "capture_id", "left_semi")
    capture_lookup = (
        response_refs.unionByName(companion_refs)
        .groupBy(col("companion").alias("record_id"))
        .agg(F.min("capture_id").alias("owner"))
    )
    companions_by_capture = (
        companions.join(capture_lookup, "record_id", "left")
        .groupBy(coalesce("owner", "record_id").alias("capture_id"))
        .agg(sort_array(collect_list(record)).alias("companions"))
    )

    def filter_by_type(type_name: str) -> Column:
        matches = F.filter("companions", lambda x: x["record_type"] == type_name)
        return coalesce(matches, array())

    return (
        responses.select(capture_id, record.alias("response"))
        .join(companions_by_capture, "capture_id", "full")
        .select(
            "capture_id",
            "response",
            filter_by_type("request").alias("requests"),
            filter_by_type("metadata").alias("metadata"),
        )
    )


def read_pages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the output of ``write_archives`` as one row per capture, with revisits resolved.

    Returns ``page_id``, ``url``, ``record_type``, the full ``payload``, ``payload_bytes``,
    ``payload_digest`` and, for revisits, the original page's ID in ``refers_to``. A revisit whose
    original response is missing from the folder has a digest but no payload.
    """
    fields = get("metadata", 0)["payload"].cast("string")
    page_id = regexp_extract(fields, r"(?m)^page-id: (-?\d+)", 1).try_cast("long")
    captures = assemble_captures(read_records(spark, folder, payloads))
    pages = save(
        captures.filter(col("response").isNotNull()).select(
            page_id.alias("page_id"), "response.*"
        )
    )
    revisits = pages.filter(col("record_type") == "revisit")
    responses = pages.filter(col("record_type") != "revisit")
    originals = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original"),
        "payload",
        "payload_bytes",
    )
    resolved = revisits.drop("payload", "payload_bytes").join(
        originals, "refers_to", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        col("target_uri").alias("url"),
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
        col("original").alias("refers_to"),
    )


def _prepare_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the ``_format_capture`` arguments per page. Only duplicate payloads are grouped."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    page_id = col("page_id").cast("long")
    url = col("url").cast("string")
    hashed_pages = pages.select(
        unhex(sha2(payload, 256)).alias("content"),
        struct(page_id.isNull(), page_id.alias("page_id"), url.alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
    )
    dedup_candidates = save(
        hashed_pages.filter(length("payload") >= min_revisit_bytes).select(
            "content",
            "page",
            unhex(sha1("payload")).alias("sha1"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    duplicate_groups = save(
        dedup_candidates.groupBy("content")
        .agg(F.min(struct("page", "serial")).alias("first"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    duplicate_hashes = broadcast_if_small(duplicate_groups.select("content"))

    unique_pages = hashed_pages.join(duplicate_hashes, "content", "left_anti").select(
        format_string("single %d", monotonically_increasing_id()).alias("key"),
        "page",
        "payload",
    )
    originals = (
        hashed_pages.join(duplicate_hashes, "content", "left_semi")
        .groupBy(F.hex("content").alias("key"))
        .agg(F.min("page").alias("page"), first("payload").alias("payload"))
    )
    original = struct(F.hex("content").alias("key"), "first.page.url", "sha1")
    revisits = (
        join_lookup(dedup_candidates, duplicate_groups, ["content"])
        .filter(col("serial") != col("first.serial"))
        .select(
            format_string("revisit %d", "serial").alias("key"),
            "page",
            original.alias("original"),
        )
    )
    captures = unique_pages.union(originals).unionByName(
        revisits, allowMissingColumns=True
    )
    return captures.select("key", "page.page_id", "page.url", "payload", "original")


def _format_capture(
    crawl_id: str,
    date: str,
    key: str,
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    original: dict | None,
) -> bytes:
    """Serialize the request, response or revisit, and metadata records for capture ``key``."""
    uri = _escape_uri(url)
    response_id = _make_record_id(crawl_id, key, "response")

    def build_record(
        kind: str, content_type: str, block: bytes, extra_headers: dict[str, str]
    ) -> bytes:
        record_id = (
            response_id if kind in _MAIN_TYPES else _make_record_id(crawl_id, key, kind)
        )
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return format_record(headers | extra_headers, block)

    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is None:
        kind, block = "response", b"%sContent-Length: %d\r\n\r\n%s" % (
            head,
            len(payload),
            payload,
        )
        payload_headers = {
            "WARC-Payload-Digest": f"sha1:{warc_records.payload_digest(payload)}"
        }
    else:
        kind, block = "revisit", head + b"\r\n"
        payload_headers = {
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(original['sha1']).decode()}",
            "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(crawl_id, original["key"], "response"),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    fields = b"" if page_id is None else b"page-id: %d\r\n" % page_id
    link_headers = {"WARC-Concurrent-To": response_id}
    return (
        build_record(
            "request", "application/http; msgtype=request", request, link_headers
        )
        + build_record(
            kind, "application/http; msgtype=response", block, payload_headers
        )
        + build_record("metadata", "application/warc-fields", fields, link_headers)
    )


def _make_record_id(crawl_id: str, key: str, kind: str) -> str:
    digest = hashlib.sha1(f"{crawl_id} {key} {kind}".encode()).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode line breaks, spaces and other URL characters that are unsafe in a header."""
    return quote(url, safe=_URI_MARKS) if url else "about:blank"
