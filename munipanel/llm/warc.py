"""Read and write WARC files (ISO 28500) as DataFrames of records.

A record consists of a `head` (the verbatim version line and header fields) and a content `block`. Each file is
streamed by one task, so files can be any size. Each record is written as a separate gzip member, which allows
random access by its offset in the index.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from munipanel.executors import create_file, open_file, ship_library
from munipanel.llm.tasks import batch_by_size
from munipanel.sources.storage import Storage

VERSION = "WARC/1.1"
MAX_FILE_BYTES = 1 << 30
RECORD_SCHEMA = pa.schema({"head": pa.string(), "block": pa.binary()})

_READ_SCHEMA = pa.schema(
    [*RECORD_SCHEMA, ("file", pa.string()), ("damage", pa.string())]
)
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
    }
)
_BATCH_BYTES = 4 << 20
_GZIP_LEVEL, _GZIP_FORMAT = 1, 31
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_RECORD_ID_PATTERN = re.compile(r"\nWARC-Record-ID:[ \t]*(\S*)", re.IGNORECASE)
_CONTENT_LENGTH_PATTERN = re.compile(
    r"\r?\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*(?=\r?\n|\Z)", re.IGNORECASE
)


class Record(NamedTuple):
    """A WARC record. `head` has no trailing line break."""

    head: str
    block: bytes

    @classmethod
    def of(cls, fields: Iterable[tuple[str, str | None]], block: bytes) -> "Record":
        """Build a record from the non-null header fields, adding the block digest and content length."""
        fields = [
            *fields,
            ("WARC-Block-Digest", compute_warc_digest(block)),
            ("Content-Length", len(block)),
        ]
        return cls(
            "\r\n".join(
                [
                    VERSION,
                    *[
                        f"{name}: {value}"
                        for name, value in fields
                        if value is not None
                    ],
                ]
            ),
            block,
        )


class CorruptArchiveError(ValueError):
    """Raised when a WARC file is malformed or truncated."""


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in the `sha1:<base32>` format used by crawlers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_header_fields(header: str) -> list[tuple[str, str]]:
    """Parse the fields after the first line of a WARC or HTTP header in order, unfolding continuation lines."""
    lines = (
        line.partition(":")
        for line in _LINE_FOLD_PATTERN.sub(" ", header).split("\n")[1:]
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def extract_header_field(name: str) -> Column:
    """Extract a header field from the `head` column, returning null if it is missing or empty."""
    value = regexp_extract("head", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse WARC records from an uncompressed stream."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        header = b"".join(lines).decode(errors="replace").rstrip("\r\n")
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
            raise CorruptArchiveError("a record has no Content-Length")
        yield Record(header, _read_block(stream, int(length_match[1])))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files at a path or glob, adding the source `file`.

    A corrupt file yields the records before the corruption, followed by one row with the error in `damage`.
    """
    files_df = spark.read.format("binaryFile").load(path)
    return _read_files(
        files_df.select(url_decode(replace("path", lit("+"), lit("%2B"))).alias("file"))
    )


def write_archive(
    df: DataFrame, folder: str, file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Write records to gzipped WARC files of up to about `file_bytes`, and return an index of record offsets.

    Each file starts with a `warcinfo` record. `Content-Length` is always recomputed from the block, null blocks are
    written as empty, and rows with a null `head` are dropped. Only files listed in the Parquet `index/` belong to
    the archive, so orphan files from failed tasks are harmless. Fails if the folder already has an index.
    """
    spark = df.sparkSession
    ship_library(spark)
    valid_df = df.where(col("head").isNotNull()).select(
        "head", coalesce("block", lit(b"")).alias("block")
    )
    write_partition = partial(
        _write_files, folder=Storage(spark).uri(folder), file_bytes=file_bytes
    )
    valid_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive written by `write_archive`, returning records in the same format as `read_warc`."""
    files_df = spark.read.parquet(f"{folder}/index").select("file").distinct()
    return _read_files(
        files_df.select(
            concat(lit(f"{Storage(spark).uri(folder)}/"), "file").alias("file")
        )
    )


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield a `Record` for each row of a partition's Arrow batches."""
    for batch in batches:
        for header, block in zip(batch["head"], batch["block"]):
            yield Record(header.as_py(), block.as_py())


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group `(head, block, ...)` rows into Arrow batches of bounded size."""
    for batch_rows in batch_by_size(
        rows, lambda row: len(row[0] or "") + len(row[1] or b""), _BATCH_BYTES
    ):
        yield pa.record_batch(list(zip(*batch_rows)), schema)


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks, so a corrupt length cannot allocate more memory than the file's content needs."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _BATCH_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("the file ends within a record")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _read_files(files_df: DataFrame) -> DataFrame:
    ship_library(files_df.sparkSession)
    return files_df.repartition(max(files_df.count(), 1)).mapInArrow(
        _stream_files, from_arrow_schema(_READ_SCHEMA)
    )


def _stream_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in batch["file"].to_pylist())
    return rows_to_batches(chain.from_iterable(map(_stream_file, files)), _READ_SCHEMA)


def _stream_file(file: str) -> Iterator[tuple]:
    with io.BufferedReader(open_file(file), 1 << 16) as stream:
        try:
            for record in parse_records(
                gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
            ):
                yield *record, file, None
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield None, None, file, str(error)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = iter_records(batches)
    for first_record in records:
        filename = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        index_rows = []
        with create_file(f"{folder}/records/{filename}") as stream:
            offset = stream.write(_to_gzip_member(_build_warcinfo_record(filename)))
            for record in chain([first_record], records):
                id_match, n_bytes = _RECORD_ID_PATTERN.search(
                    record.head
                ), stream.write(_to_gzip_member(record))
                index_rows.append(
                    (id_match and id_match[1], f"records/{filename}", offset, n_bytes)
                )
                offset += n_bytes
                if offset >= file_bytes:
                    break
        yield pa.record_batch(list(zip(*index_rows)), _INDEX_SCHEMA)


def _to_gzip_member(record: Record) -> bytes:
    header = (
        _CONTENT_LENGTH_PATTERN.sub("", record.head.rstrip("\r\n"))
        + f"\r\nContent-Length: {len(record.block)}\r\n\r\n"
    )
    return zlib.compress(
        header.encode() + record.block + b"\r\n\r\n", _GZIP_LEVEL, _GZIP_FORMAT
    )


def _build_warcinfo_record(filename: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record.of(
        fields.items(), b"software: munipanel\r\nformat: WARC File Format 1.1\r\n"
    )
