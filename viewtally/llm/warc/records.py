"""Streaming serialisation and parsing of individual WARC records (ISO 28500)."""

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator, Mapping
from itertools import count
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_MAX_LINE_BYTES = 1 << 24


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the running length and SHA-1 including this chunk."""

    record_no: int
    fields: dict[str, str]
    chunk_no: int
    is_last: bool
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def build_record_headers(page: Mapping, date: str) -> bytes:
    """Build the WARC and HTTP headers that precede a page's payload."""
    is_revisit = page["original_id"] is not None
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["length"]},
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _DEFAULT_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{b32encode(page['sha1']).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["original_id"], page["content"])
            if is_revisit
            else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else page["length"]),
    }
    return _encode_header(_VERSION, fields) + http_header


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in a decompressed archive, with field names lowercased.

    For HTTP messages the payload is the raw body; for other records it is the whole content block.
    Every record yields at least one chunk. Raises ValueError if the archive is corrupt.
    """
    for record_no in count():
        while (version := stream.readline(_MAX_LINE_BYTES)).isspace():
            continue
        if not version:
            return
        if not version.startswith(b"WARC/"):
            raise ValueError(f"record {record_no} does not begin with a WARC version")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError(f"record {record_no} does not state its length")
        remaining = int(fields["content-length"])
        if fields.get("content-type", "").lower().startswith("application/http"):
            remaining -= _skip_http_header(stream, remaining)
        digest = hashlib.sha1(usedforsecurity=False)
        payload_bytes = remaining
        for chunk_no in count():
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise ValueError(f"record {record_no} is cut short")
            digest.update(data)
            remaining -= len(data)
            length_and_digest = (payload_bytes - remaining, digest.hexdigest())
            yield Chunk(
                record_no, fields, chunk_no, not remaining, data, *length_and_digest
            )
            if not remaining:
                break


def _make_record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {content_hash.hex()}').urn}>"


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and fields:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _skip_http_header(stream: BinaryIO, block_bytes: int) -> int:
    skipped = 0
    while line := stream.readline(min(block_bytes - skipped, _MAX_LINE_BYTES)):
        skipped += len(line)
        if line in (b"\r\n", b"\n"):
            break
    return skipped
