"""Serialization and parsing of WARC records (ISO 28500) and the HTTP messages they contain."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# Terminates a record's header, the record itself and an HTTP header section.
BLANK_LINE = b"\r\n\r\n"

HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*|\r?)\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")
_READ_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record: headers keyed by lowercase name, the content block and an optional error message."""

    headers: dict[str, str]
    block: bytes
    problem: str | None = None

    def number(self, header_name: str) -> int | None:
        value = self.headers.get(header_name, "")
        return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def record_id(name: str) -> str:
    """Derive a deterministic record id from ``name``, so retried tasks write identical records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0"
        + BLANK_LINE
    )


def serialize_segments(
    headers: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, segmenting blocks larger than ``segment_bytes``. The trailing blank line is omitted."""
    if len(block) <= segment_bytes:
        yield _serialize_record(headers, block)
        return
    yield _serialize_record(headers | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = headers["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}/{segment_number}"),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _serialize_record(
            continuation_headers, block[start : start + segment_bytes]
        )


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode()
        + BLANK_LINE
        + block
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield a file's records in order. After a corrupt record, parsing resumes at the next WARC version line."""
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        record = Record(_fields(stream), b"")
        remaining = record.number("content-length")
        chunks = []
        if remaining is None:
            yield record._replace(problem="no content length")
            continue
        while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
            chunks.append(chunk)
            remaining -= len(chunk)
        problem = (
            "truncated"
            if remaining
            else "wrong content length" if stream.readline().strip() else None
        )
        yield Record(record.headers, b"".join(chunks), problem)


def _fields(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip(" \t")
    return headers


def reassemble_segments(segments: list[Record]) -> Record:
    """Reassemble a record from segments in any order, ignoring duplicate segments."""
    segments = sorted(
        segments,
        key=lambda segment: (segment.number("warc-segment-number") or 0, segment.block),
    )
    blocks = {
        segment.number("warc-segment-number"): segment.block for segment in segments
    }
    block = b"".join(blocks.values())
    total_length = segments[-1].number("warc-segment-total-length")
    if segment_problems := [segment.problem for segment in segments if segment.problem]:
        problem = segment_problems[0]
    elif any(
        segment.block != blocks[segment.number("warc-segment-number")]
        for segment in segments
    ):
        problem = "conflicting segments"
    elif list(blocks) != list(range(1, len(blocks) + 1)) or total_length is None:
        problem = "missing segments"
    else:
        problem = None if total_length == len(block) else "wrong total length"
    return Record(segments[0].headers, block, problem)


def extract_payload(record: Record) -> tuple[bytes | None, str | None]:
    """Return (payload, None), or (None, problem) on error. An HTTP payload is the body after chunked decoding."""
    if record.problem or record.headers.get("warc-type") == "revisit":
        return None, record.problem
    payload = body = record.block
    if record.headers.get("content-type", "").lower().startswith("application/http"):
        http_headers, body = [
            *_HEADER_END_PATTERN.split(record.block, maxsplit=1),
            b"",
        ][:2]
        payload = (
            _decode_chunked(body)
            if _CHUNKED_ENCODING_PATTERN.search(http_headers)
            else body
        )
    if payload is None:
        return None, "broken chunks"
    # Some crawlers compute the digest before decoding the chunked body, so accept either form.
    expected_digest = record.headers.get("warc-payload-digest", "")
    if (
        re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
        and expected_digest != digest(payload)
        and expected_digest != digest(body)
    ):
        return None, "wrong payload digest"
    return payload, None


def _decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, dropping chunk extensions and trailer fields. Return None if it is malformed."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        start = size_match.end()
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        if start + size > len(body) or not (
            end_match := _CHUNK_END_PATTERN.match(body, start + size)
        ):
            return None
        chunks.append(body[start : start + size])
        offset = end_match.end()
    return None
