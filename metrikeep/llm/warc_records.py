"""Serialization and parsing of WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# WARC format constants.
VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"

GZIP_WINDOW_BITS = 31
GZIP_LEVEL = 3


class Capture(NamedTuple):
    """The fields that identify a record. `payload_digest` is the payload's hex-encoded SHA-1."""

    page_id: int | None
    url: str | None
    payload_digest: str

    @property
    def record_id(self) -> str:
        return _record_id(repr(tuple(self)))

    @property
    def target_uri(self) -> str:
        """The URL, percent-encoded for use in a header line."""
        return quote(self.url or UNKNOWN_URI, safe=string.punctuation)


class Record(NamedTuple):
    """A parsed record. A revisit has no payload, and `refers_to` holds its response's page id."""

    page_id: int | None
    target_uri: str
    record_type: str
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def build_warcinfo_record(first_capture: Capture, date: str) -> bytes:
    """Build an archive's leading warcinfo record, deriving its id from `first_capture`."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(first_capture.record_id),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: metrikeep\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit with only the HTTP header if `original` is set."""
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target_uri,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page.payload_digest)),
        "Content-Type": HTTP_RESPONSE,
        "Page-ID": page.page_id,
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target_uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def parse_record(gzip_member: bytes) -> Record:
    """Parse a record built by `build_page_record`, raising `ValueError` if it is corrupt."""
    try:
        header, _, body = zlib.decompress(gzip_member, GZIP_WINDOW_BITS).partition(
            BLANK_LINE
        )
    except zlib.error as error:
        raise ValueError(f"damaged WARC record: {error}") from error
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != VERSION or body[int(fields["Content-Length"]) :] != BLANK_LINE:
        raise ValueError(f"malformed WARC record: {header!r}")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    payload = body[: -len(BLANK_LINE)].partition(BLANK_LINE)[2]
    return Record(
        page_id=page_id,
        target_uri=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        payload_digest=base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        refers_to=refers_to,
        payload=payload if fields["WARC-Type"] == RESPONSE else None,
    )


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join([VERSION, *lines]).encode()
    return zlib.compress(
        header + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, GZIP_WINDOW_BITS
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
