"""Serialize and parse individual WARC (ISO 28500) records."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, http_head string, "
    "payload binary, payload_bytes long, payload_digest string, intact boolean"
)

_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_READ = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in WARC archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to any record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(
        header.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0
    )


def parse_archive(content: bytes | BinaryIO) -> Iterator[dict]:
    """Yield a ``RECORD_SCHEMA`` dict per record from bytes or an open file, plain or gzipped.

    The payload is the raw HTTP body, or the whole block for non-HTTP records. Its digest is
    recomputed, and ``intact`` is false if the record declares a different SHA-1. A revisit keeps
    its declared digest. Raises ``ValueError`` if the archive is truncated or is not valid WARC.
    """
    file = io.BytesIO(content) if isinstance(content, bytes) else content
    stream = io.BufferedReader(file, _BYTES_PER_READ)
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:40]!r}")
        fields = _read_fields(stream)
        headers = dict(fields)
        size = int(headers.get("content-length", "-1"))
        if size < 0 or "warc-record-id" not in headers:
            raise ValueError("a record has no length or no id")
        if len(block := stream.read(size)) < size:
            raise ValueError("a record is cut short")
        yield _parse_record(fields, block)


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    fields: list[tuple[str, str]] = []
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            value += " " + line.strip()
        else:
            name, _, value = line.partition(":")
        fields.append((name.lower(), value.strip()))
    return fields


def _parse_record(fields: list[tuple[str, str]], block: bytes) -> dict:
    headers = dict(fields)
    http_head, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        separator = _BLANK_LINE.search(block)
        http_head = block[: separator.start()].decode("latin-1")
        payload = block[separator.end() :]
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = declared_digest if algorithm == "SHA1" else None
    record_type = headers.get("warc-type")
    digest = (
        payload_digest(payload)
        if record_type in ("response", "resource")
        else declared_digest
    )
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "http_head": http_head,
        "payload": None if record_type == "revisit" else payload,
        "payload_bytes": None if record_type == "revisit" else len(payload),
        "payload_digest": digest,
        "intact": declared_digest in (None, digest),
    }
