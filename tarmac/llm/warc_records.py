"""Encode and decode WARC 1.1 records and CDXJ index lines."""

import base64
import hashlib
import json
import re
import string
import uuid
import zlib
from collections.abc import Mapping
from datetime import datetime
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_SIGNATURE = b"\x1f\x8b"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(page_id: int, url: str | None) -> str:
    """Return the URL with header-unsafe characters percent-encoded, or a URN if the URL is missing."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def encode_record(page: Mapping, captured_at: datetime) -> bytes:
    """Encode a page as a gzip member holding a response record, or a revisit record if ``original_id`` is set."""
    payload = page["payload"]
    is_revisit = page["original_id"] is not None
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers if is_revisit else http_headers + payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], captured_at),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri(page["page_id"], page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original_id"], captured_at)
        headers["WARC-Refers-To-Target-URI"] = target_uri(
            page["original_id"], page["original_url"]
        )
        headers["WARC-Refers-To-Date"] = headers["WARC-Date"]
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE, 3, _GZIP
    )


def decode_record(data: bytes) -> dict:
    """Parse an uncompressed or gzipped record into its fields. Raises ValueError if it is corrupt.

    The payload is the raw content block without its HTTP headers. Its digest is computed from the bytes read,
    except for revisit records, which have no payload and use the declared digest.
    """
    try:
        data = (
            zlib.decompress(data, _GZIP) if data.startswith(_GZIP_SIGNATURE) else data
        )
    except zlib.error as error:
        raise ValueError(f"Damaged WARC record: {error}") from error
    warc_header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", warc_header.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= content_length <= len(body):
        raise ValueError(
            "Damaged WARC record: its header or the end of its block is missing"
        )
    payload = body[:content_length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    is_revisit = headers.get("warc-type") == "revisit"
    page_id = headers.get("warc-page-id", "")
    declared_digest = (
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None,
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": declared_digest if is_revisit else payload_digest(payload),
        "payload": None if is_revisit else payload,
    }


def encode_index_line(
    url: str, captured_at: datetime, filename: str, offset: int, length: int
) -> bytes:
    """Encode a CDXJ line keyed by the URL in sortable SURT form (host reversed): ``com,example)/page``."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    surt_key = ",".join(reversed(host.split("."))) + ")/" + path
    location = {"url": url, "filename": filename, "offset": offset, "length": length}
    return f"{surt_key.replace('!', '%21')} {captured_at:%Y%m%d%H%M%S} {json.dumps(location)}\n".encode()


def decode_index_line(line: bytes) -> dict | None:
    """Parse the JSON object of a CDXJ line. Returns None for blank lines and metadata lines."""
    return (
        None
        if not line.strip() or line.startswith(b"!")
        else json.loads(line.split(b" ", 2)[-1])
    )


def _record_id(page_id: int, captured_at: datetime) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}@{captured_at.isoformat()}').urn}>"
