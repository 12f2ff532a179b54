"""Build WARC derivatives: a metadata record for each crawled response and a plain-text conversion of each text page.

Both reference the source response through `WARC-Refers-To`. The metadata record preserves the response's WARC and
HTTP headers and its digests, so the derivatives can be used in place of the much larger crawl.
"""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, octet_length, trim
from pyspark.sql.pandas.types import from_arrow_schema

from munipanel.executors import ship_library
from munipanel.llm.markup import parse_attributes, parse_page
from munipanel.llm.warc import (
    RECORD_SCHEMA,
    Record,
    rows_to_batches,
    extract_header_field,
    compute_warc_digest,
    parse_header_fields,
    read_archive,
    iter_records,
    write_archive,
)

MAX_DECOMPRESSED_BYTES = 1 << 27
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
HTML_TYPES = ("text/html", "application/xhtml+xml")

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS_PATTERN = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,8})[^\n]*\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_HTML_START_PATTERN = re.compile(rb"\s*<(?:!doctype html|html)", re.IGNORECASE)


class UnreadablePayloadError(ValueError):
    """Raised when a payload's content encoding cannot be decoded."""


def derive(response: Record) -> list[Record]:
    """Return a response's metadata record, plus a conversion record if the payload is HTML or other text."""
    warc_fields = parse_header_fields(response.head)
    warc_headers = _headers_to_dict(warc_fields)
    http_head, body = _split_http(response.block)
    http_fields = parse_header_fields(http_head)
    status_match = _STATUS_PATTERN.match(http_head)
    headers = _headers_to_dict(http_fields) if http_head else warc_headers
    payload = (
        _decode_chunked_body(body)
        if "chunked" in headers.get("transfer-encoding", "").lower()
        else body
    )
    metadata = {
        "warc_headers": warc_fields,
        "http_status": status_match and int(status_match[1]),
        "http_headers": http_fields,
        "block_digest": _verify_digest(
            warc_headers.get("warc-block-digest"), response.block
        ),
        # Crawlers differ on whether the payload digest is computed before or after chunked decoding.
        "payload_digest": _verify_digest(
            warc_headers.get("warc-payload-digest"), payload, body
        ),
    }
    try:
        text, page_metadata = _extract_text(
            _decompress_payload(payload, headers.get("content-encoding", "")),
            headers.get("content-type", ""),
        )
    except UnreadablePayloadError as error:
        text, page_metadata = None, {"problem": str(error)}

    refers_to = warc_headers.get("warc-record-id") or _record_id(
        compute_warc_digest(response.head.encode() + response.block)
    )
    common_headers = {
        "WARC-Date": warc_headers.get("warc-date", UNKNOWN_DATE),
        "WARC-Target-URI": warc_headers.get("warc-target-uri"),
        "WARC-Refers-To": refers_to,
        "WARC-Source-Payload-Digest": metadata["payload_digest"]["value"],
    }
    contents = [
        (
            "metadata",
            "application/json",
            json.dumps(metadata | page_metadata, separators=(",", ":")),
        )
    ]
    if text is not None:
        contents.append(("conversion", "text/plain; charset=utf-8", text))
    return [
        Record.of(
            {
                "WARC-Type": warc_type,
                "WARC-Record-ID": _record_id(warc_type + refers_to),
                **common_headers,
                "Content-Type": media_type,
            }.items(),
            content.encode(errors="replace"),
        )
        for warc_type, media_type, content in contents
    ]


def derive_records(records: DataFrame) -> DataFrame:
    """Build derivatives for the `response` records in `records` (`head`, `block`) without a shuffle.

    A conversion contains all visible text, one line per block. The metadata is JSON with the source headers in their
    original order, the digests and their verification results, and the title and links of HTML pages. Non-text
    payloads get metadata only. So do payloads that cannot be decompressed within `MAX_DECOMPRESSED_BYTES`, with the
    error recorded in `problem`.

    Ids are derived from the response's id, or from its content if it has none, so reruns and duplicate rows produce
    identical records. Null blocks are treated as empty, rows without a head are skipped, and other columns are ignored.
    """
    ship_library(records.sparkSession)
    responses = records.where(
        lower(trim(extract_header_field("WARC-Type"))) == "response"
    )
    filled = responses.select("head", coalesce("block", lit(b"")).alias("block"))
    return filled.mapInArrow(_derive_batches, from_arrow_schema(RECORD_SCHEMA))


def build_derivatives(records: DataFrame, folder: str) -> DataFrame:
    """Write the derivatives to an archive, read it back, and return one summary row per derivative."""
    write_archive(derive_records(records), folder)
    archived = read_archive(records.sparkSession, folder)
    header_by_column = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "url": "WARC-Target-URI",
        "source_payload_digest": "WARC-Source-Payload-Digest",
        "block_digest": "WARC-Block-Digest",
    }
    summary = archived.select(
        *(
            extract_header_field(header).alias(column)
            for column, header in header_by_column.items()
        ),
        octet_length("block").cast("long").alias("n_bytes"),
        col("block").cast("string").alias("content"),
        "damage",
    )
    return summary.where("NOT record_type <=> 'warcinfo'")


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return rows_to_batches(
        chain.from_iterable(map(derive, iter_records(batches))), RECORD_SCHEMA
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _headers_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _split_http(block: bytes) -> tuple[str, bytes]:
    if not block.startswith(b"HTTP/"):
        return "", block
    separator = _HEADER_END_PATTERN.search(block)
    return block[: separator.start()].decode("latin-1"), block[separator.end() :]


def _verify_digest(declared: str | None, *candidates: bytes) -> dict:
    """Return the declared digest (hex or base32) and whether it matches any of the candidate byte strings.

    A missing digest is computed from the first candidate, with `verified` set to None.
    """
    if not declared:
        return {"value": compute_warc_digest(candidates[0]), "verified": None}
    algorithm, _, expected = (
        declared.lower().replace("-", "").rstrip("=").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return {"value": declared, "verified": None}
    digests = (hashlib.new(algorithm, content).digest() for content in candidates)
    encoded = (
        encode(digest)
        for digest in digests
        for encode in (base64.b16encode, base64.b32encode)
    )
    return {
        "value": declared,
        "verified": expected
        in (value.decode().lower().rstrip("=") for value in encoded),
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it has no chunks: some crawlers decode it but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding.lower() in ("", "identity") or not payload:
        return payload
    if encoding.lower() in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                decompressor = zlib.decompressobj(wbits)
                content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
                if decompressor.eof:
                    return content
    raise UnreadablePayloadError(f"the {encoding} encoding cannot be undone")


def _extract_text(content: bytes, content_type: str) -> tuple[str | None, dict]:
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type in HTML_TYPES or (
        not media_type and _HTML_START_PATTERN.match(content)
    ):
        page = parse_page(_decode_content(content, content_type))
        links = [
            link
            for anchor in page.anchors
            if (link := parse_attributes(anchor).get("href"))
        ]
        return "\n".join([block.text for block in page.blocks]), {
            "title": page.title,
            "links": links,
        }
    return (
        _decode_content(content, content_type)
        if media_type.startswith("text/")
        else None
    ), {}


def _decode_content(content: bytes, content_type: str) -> str:
    """Decode with the header's charset, falling back to the one declared at the start of the page, then UTF-8."""
    for declaration in (content_type.encode(), content[:1024]):
        if charset := _CHARSET_PATTERN.search(declaration):
            with suppress(LookupError, UnicodeError):
                return content.decode(charset[1].decode(), "replace").removeprefix(
                    "\ufeff"
                )
    return content.decode("utf-8-sig", "replace")
