"""Serialize and parse WARC 1.1 records and the dictionary frame of a Zstandard-compressed WARC file."""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

# Header of the skippable Zstandard frame that the format reserves for the dictionary: magic number, then size.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER = struct.Struct("<II")

# Extension fields that link a record to its source table.
PAGE_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_FIELD = "WARC-Refers-To-Page-ID"


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    return FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary


def read_dictionary(file: BinaryIO) -> bytes:
    """Read the dictionary (empty bytes if absent), leaving the file positioned at its first record."""
    magic, size = FRAME_HEADER.unpack(file.read(FRAME_HEADER.size))
    if magic == DICTIONARY_MAGIC:
        return file.read(size)
    file.seek(0)
    return b""


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that holds a file's metadata."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields,
        _serialize_fields({"software": "daybars", "format": "WARC File Format 1.1"}),
    )


def build_page_record(
    page: Mapping[str, Any], date: str, file_name: str, record_index: int
) -> bytes:
    """Build a response record, or a revisit record (HTTP headers only) if the page has an ``original``.

    The record id is derived from the file name and record index. If ``is_cited`` is set, it is derived from
    the page instead, so that revisits in other files can compute the same id.
    """
    payload = page["payload"]
    original = page.get("original")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_cited_id(response: Mapping[str, Any]) -> str | None:
        return (
            _make_record_id(response["page_id"], response["url"], digest, date)
            if response.get("is_cited")
            else None
        )

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_cited_id(page)
        or _make_record_id(file_name, record_index),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_cited_id(original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_FIELD: original["page_id"],
        }
    http_headers = _serialize_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    return _serialize_record(
        fields,
        b"HTTP/1.1 200 OK\r\n"
        + http_headers
        + b"\r\n"
        + (b"" if original else payload),
    )


def parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield responses and revisits from uncompressed WARC data, recomputing each response's size and digest."""
    while version_line := stream.readline():
        fields = _read_fields(iter(stream.readline, b""))
        block = stream.read(int(fields.get("content-length", 0)))
        if (
            not version_line.startswith(b"WARC/")
            or stream.read(len(RECORD_END)) != RECORD_END
        ):
            raise ValueError("a WARC record is damaged or cut short")
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(b"\r\n\r\n")
        if fields["warc-type"] == "response":
            size = len(payload)
            digest = hashlib.sha1(payload).digest()
        else:
            size = _parse_optional_int(
                _read_fields(iter(http_headers.splitlines()[1:])).get("content-length")
            )
            payload = None
            digest = base64.b32decode(
                fields["warc-payload-digest"].removeprefix("sha1:")
            )
        yield {
            "page_id": _parse_optional_int(fields.get(PAGE_FIELD.lower())),
            "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"],
            "refers_to": _parse_optional_int(fields.get(ORIGINAL_PAGE_FIELD.lower())),
            "payload_bytes": size,
            "payload_digest": digest.hex(),
            "payload": payload,
        }


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return b"".join(
        [
            VERSION_LINE,
            _serialize_fields({**fields, "Content-Length": len(block)}),
            b"\r\n",
            block,
            RECORD_END,
        ]
    )


def _serialize_fields(fields: Mapping[str, object]) -> bytes:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def _read_fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    while line := next(lines, b"").strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=URI_PUNCTUATION) if url else UNKNOWN_URI


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
