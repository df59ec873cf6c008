"""Build WARC 1.1 (ISO 28500) records for pages, and parse and validate records of any type."""

import base64
import hashlib
import re
import string
import uuid
from typing import Any
from urllib.parse import quote

# Header fields required by the standard, for all records and per record type.
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII)
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n|\Z")


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit if ``original`` (``page_id`` and ``url``) is given."""
    digest = _sha1(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into columns. Raises ``ValueError`` on an invalid header, length or digest."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_header(header)
    block = body.removesuffix(_BLANK_LINE)
    if len(body) != int(fields["content-length"]) + len(_BLANK_LINE) or len(
        block
    ) == len(body):
        raise ValueError("the block does not end where Content-Length says")
    _verify_digest(fields, "warc-block-digest", block)

    payload = None
    digest = fields.get("warc-payload-digest", "").partition("sha1:")[2] or None
    if fields["warc-type"] != "revisit":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block[_END_OF_HTTP_HEADER.search(block).end() :] if is_http else block
        if "warc-truncated" not in fields and "warc-segment-number" not in fields:
            _verify_digest(fields, "warc-payload-digest", payload)
        digest = _sha1(payload)
    page_id = int(fields["page-id"]) if "page-id" in fields else None
    if not -(2**63) <= (page_id or 0) < 2**63:
        raise ValueError("Page-ID is out of range")
    url = fields.get("warc-target-uri", _NO_URL).strip("<>")
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "date": fields["warc-date"],
        "page_id": page_id,
        "url": None if url == _NO_URL else url,
        "original_record_id": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = _HEADER_FOLD.sub(" ", header.decode()).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("the record does not start with a WARC version")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or name.lower() in _REQUIRED_FIELDS and name.lower() in fields:
            raise ValueError(f"malformed or repeated field {line[:40]!r}")
        fields[name.lower()] = value.strip(" \t")
    for name in _REQUIRED_FIELDS + _REQUIRED_FIELDS_BY_TYPE.get(
        fields.get("warc-type"), ()
    ):
        if not fields.get(name):
            raise ValueError(f"{name} is missing")
    if not fields["content-length"].isdigit() or not _DATE.fullmatch(
        fields["warc-date"]
    ):
        raise ValueError("malformed Content-Length or WARC-Date")
    return fields


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        base32 = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32, digest.hex()):
            raise ValueError(f"{field_name} does not match")


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Derive a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return (
        quote(url, safe=string.punctuation.replace("<", "").replace(">", ""))
        if url
        else _NO_URL
    )
