"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa

RECORD_ARROW_TYPE = pa.struct(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("headers", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)

_GZIP_WINDOW = 31
_GZIP_LEVEL = 3


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def gzip_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that other tools can seek to it."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WINDOW)
    return compressor.compress(header + block + b"\r\n\r\n") + compressor.flush()


def _read_fields(stream: BinaryIO) -> list[list[str]]:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1][1] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields.append([name.lower(), value.strip()])
    return fields


def _split_block(content_type: str, block: bytes) -> tuple[bytes, bytes]:
    """Split a content block into its headers (HTTP headers or metadata fields) and payload."""
    if content_type.startswith("application/warc-fields"):
        return block, b""
    if content_type.startswith("application/http"):
        return block.partition(b"\r\n\r\n")[::2]
    return b"", block


def read_records(stream: BinaryIO, payloads: bool) -> Iterator[tuple]:
    """Yield records as tuples matching ``RECORD_ARROW_TYPE``. Raise if the archive is corrupt.

    Digests are computed from the payload, except for revisits, which use the digest in the header.
    """
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields = _read_fields(stream)
        get_field = dict(fields).get
        length = int(get_field("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length or not get_field("warc-record-id"):
            raise ValueError(f"The record {get_field('warc-record-id')} is incomplete")
        headers, payload = _split_block(get_field("content-type", "").lower(), block)
        if get_field("warc-type") == "revisit":
            digest = (
                get_field("warc-payload-digest", "").rpartition(":")[2].upper() or None
            )
        elif payload or get_field("warc-type") in ("response", "resource"):
            digest = base32(hashlib.sha1(payload).digest())
        else:
            digest = None
        yield (
            get_field("warc-record-id"),
            get_field("warc-type"),
            [value for name, value in fields if name == "warc-concurrent-to"],
            get_field("warc-refers-to"),
            get_field("warc-target-uri"),
            get_field("warc-date"),
            headers.decode(errors="replace"),
            len(payload),
            digest,
            payload if payloads else None,
        )
