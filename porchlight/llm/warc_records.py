"""Encode and decode WARC 1.1 records (ISO 28500), with one gzip member per record to allow random access."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Mapping
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# Standard profile URI for a revisit whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 31


class DamagedRecord(ValueError):
    """Raised when an index entry points to a truncated or corrupt record."""


def encode_record(page: Mapping, captured_at: str) -> bytes:
    """Serialize a page as a gzipped WARC record. Revisit records keep the HTTP header but omit the payload."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _encode_header("HTTP/1.1 200 OK", http_fields) + (page["payload"] or b"")
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["payload_digest"]
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["record_type"] == REVISIT:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], page["payload_digest"]
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Page-ID": page["refers_to"],
        }
    return zlib.compress(
        _encode_header(_VERSION, fields) + block + _BLANK_LINE, wbits=_GZIP
    )


def decode_record(gzip_member: bytes) -> dict:
    """Parse a gzipped WARC record and verify its digests. Revisit records have no ``payload``."""
    try:
        warc_header, _, body = zlib.decompress(gzip_member, wbits=_GZIP).partition(
            _BLANK_LINE
        )
    except zlib.error as error:
        raise DamagedRecord(str(error)) from error
    fields = _parse_header_fields(warc_header)
    block = body[: int(fields["Content-Length"])]
    http_header, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == RESPONSE
    is_block_valid = _digest(block) == fields["WARC-Block-Digest"]
    if not is_block_valid or (
        is_response and _digest(payload) != fields["WARC-Payload-Digest"]
    ):
        raise DamagedRecord(f"{fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_header_fields(http_header)["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }


def _encode_header(first_line: str, fields: Mapping) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode header-unsafe characters. The field is required, so a missing URL becomes ``about:blank``."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page_id: int | None, url: str | None, payload_digest: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {payload_digest} {url}').urn}>"
    )
