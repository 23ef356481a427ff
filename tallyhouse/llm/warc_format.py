"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the chunked HTTP messages they contain."""

import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_NOT_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_IS_CHUNKED = re.compile(rb"\r\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE)
_CHUNK_HEAD = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_GZIP_WRAPPER = 16 + zlib.MAX_WBITS


def build_page_records(
    page: Mapping, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a revisit record if the page has `refers_to` set, otherwise a response record and any continuations."""
    record_id = _record_id(page["page_id"], page["digest"])
    uri = (
        _NOT_IN_URI.sub(
            lambda match: quote(match[0]), page["url"].decode(errors="replace")
        )
        or "about:blank"
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": uri}
    fields = {
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if page["refers_to"] is not None:
        original_id = _record_id(page["refers_to"], page["digest"])
        yield _serialize_record(
            "revisit",
            {**fields, "WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": original_id},
            _HTTP_HEAD,
        )
        return
    chunks = [*_split_bytes(page["payload"], chunk_bytes), b""]
    block = _HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks
    )
    first_segment, *continuations = _split_bytes(block, segment_bytes)
    yield _serialize_record(
        "response",
        {**fields, "WARC-Segment-Number": 1 if continuations else None},
        first_segment,
    )
    for segment_number, segment in enumerate(continuations, 2):
        fields = {
            "WARC-Record-ID": _record_id(record_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(continuations) + 1 else None
            ),
        }
        yield _serialize_record("continuation", fields, segment)


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a gzip member, ensuring the output ends in a zero byte.

    The gzip trailer ends with the input size, whose high byte is zero below 16 MiB. If not, append an empty member.
    """
    member = zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WRAPPER)
    return member if member.endswith(b"\0") else member + gzip_member(b"")


def consume_records(
    buffer: bytearray, is_end: bool
) -> Iterator[tuple[bytes, bytes, str | None]]:
    """Remove complete records from the front of the buffer, yielding each one's header, block and error, if any.

    Blocks are delimited by Content-Length, so they may contain arbitrary bytes, including other records.
    """
    offset = 0
    while (match := _RECORD_START.search(buffer, offset)) and (
        header_end := buffer.find(BLANK_LINE, match.start())
    ) >= 0:
        block_start = header_end + len(BLANK_LINE)
        header = bytes(buffer[match.start() : block_start])
        length_match = _CONTENT_LENGTH.search(header)
        block_end = block_start + (int(length_match[1]) if length_match else 0)
        if block_end > len(buffer) and not is_end:
            break
        if skipped := buffer[offset : match.start()].strip():
            yield b"", bytes(skipped), "not a record"
        error = (
            "no length"
            if not length_match
            else "truncated" if block_end > len(buffer) else None
        )
        yield header, bytes(buffer[block_start:block_end]), error
        offset = block_end
    del buffer[:offset]
    if is_end and buffer.strip():
        yield b"", bytes(buffer.strip()), "not a record"


def http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body without chunk framing or trailers, or None if the framing is malformed."""
    headers, separator, body = message.partition(BLANK_LINE)
    if not _IS_CHUNKED.search(headers):
        return body if separator else None
    chunks, offset = [], 0
    while match := _CHUNK_HEAD.match(body, offset):
        end = match.end() + int(match[1], 16)
        if end == match.end():
            return b"".join(chunks)
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[match.end() : end])
        offset = end + len(CRLF)
    return None


def _serialize_record(record_type: str, fields: Mapping, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def _record_id(base_id: object, suffix: object) -> str:
    """Build a deterministic record id, so task retries write the same ids and a revisit can derive its original's."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{base_id}/{suffix}').urn}>"


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]
