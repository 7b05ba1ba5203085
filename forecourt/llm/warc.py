"""Encoding and decoding of single WARC 1.1 records (ISO 28500) containing HTTP responses."""

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BREAK, _BLANK_LINE = "\r\n", b"\r\n\r\n"


class Record(NamedTuple):
    """A record's WARC fields and HTTP headers, both keyed by lowercase name, and its payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes

    def payload_digest(self) -> str | None:
        """Return the hex SHA-1 of the payload, or of the referenced payload for a revisit."""
        algorithm, _, declared = self.fields.get("warc-payload-digest", "").partition(
            ":"
        )
        if algorithm.lower() == "sha1":
            declared = (
                declared.lower()
                if len(declared) == 40
                else base64.b32decode(declared, True).hex()
            )
        else:
            declared = None
        if self.is_revisit():
            return declared
        actual = hashlib.sha1(self.payload).hexdigest()
        if declared not in (None, actual):
            raise ValueError("The payload does not match its digest")
        return actual

    def payload_bytes(self) -> int | None:
        """Return the payload size in bytes, or the HTTP Content-Length for a revisit."""
        if self.is_revisit():
            return parse_int64(self.http.get("content-length"))
        return len(self.payload)

    def is_revisit(self) -> bool:
        """Return whether this record only references another record's payload."""
        return self.fields.get("warc-type") == "revisit"


def parse_int64(field: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing or invalid."""
    number = int(field) if re.fullmatch(r"-?[0-9]{1,19}", field or "") else None
    return number if number is None or -(2**63) <= number < 2**63 else None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as `sha1:<base32>`, the form used by WARC tools."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode(
    fields: Mapping[str, object], http_headers: Mapping[str, object], payload: bytes
) -> bytes:
    """Encode a record as an independently readable gzip member. Null fields are omitted."""
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + payload
    content_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = (
        _encode_headers("WARC/1.1", {**fields, **content_fields}) + block + _BLANK_LINE
    )
    return zlib.compress(record, zlib.Z_BEST_SPEED, GZIP_WBITS)


def decode(data: bytes) -> Record:
    """Decode one optionally gzipped record. Raise ValueError or zlib.error if it is corrupt."""
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, GZIP_WBITS)
    header, _, body = data.partition(_BLANK_LINE)
    fields = _parse_headers(header)
    content_length = int(fields.get("content-length", -1))
    if not header.startswith(b"WARC/") or not 0 <= content_length <= len(body):
        raise ValueError("These bytes are not a whole WARC record")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, {}, body[:content_length])
    http_header, _, payload = body[:content_length].partition(_BLANK_LINE)
    return Record(fields, _parse_headers(http_header), payload)


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BREAK.join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace")
        .replace(f"{_BREAK} ", " ")
        .replace(f"{_BREAK}\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split(_BREAK)[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}
