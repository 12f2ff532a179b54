"""Preview, read and write CSV files, with all columns read as strings."""

import io
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, transform

from munipanel.executors import open_file, ship_library
from munipanel.functions.expressions import quoted
from munipanel.functions.slugs import slugify
from munipanel.operators.joins import lookup_join
from munipanel.scratch import checkpointed
from munipanel.sources.csv_records import ENDS_IN_QUOTES_PATTERNS, CsvRecords
from munipanel.sources.csv_text import (
    DIALECT,
    parse_records,
    split_fields,
    split_records,
)
from munipanel.summaries import create_summary_df

# Maximum bytes read per file preview, even if an unclosed quote leaves a record incomplete.
PREVIEW_BYTES = 64 * 1024 * 1024

_FILE_OPTIONS = {**DIALECT, "header": "true", "encoding": "UTF-8"}


class CsvExport(NamedTuple):
    """Parsed CSV rows and the record count taken before parsing."""

    rows: DataFrame
    n_records: int


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory in the dialect that `read_csv` expects."""
    df.write.options(**_FILE_OPTIONS).csv(path)


def open_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    multiline: bool = True,
) -> CsvExport:
    """Read the UTF-8 CSV files at `path` into string columns. Empty fields become null.

    Every file must start with a header. Column names come from `columns` if given, or else from the first header.
    Files with the same columns in a different order are matched by name. Files with different column names raise
    an error, or are matched by position if `columns` is given. Pass `multiline=False` to treat every line break as
    a record delimiter, even inside quotes.
    """
    records = CsvRecords(spark, path, multiline=multiline)
    names = list(
        columns
        or spark.read.options(**_FILE_OPTIONS, multiLine=multiline).csv(path).columns
    )
    df = parse_records(records.body().toDF("_file", "record"), names)

    # Safe to collect: there is at most one distinct header per file, and the driver already lists every file.
    headers_df = records.headers().select(
        col("file").alias("_file"), split_fields(col("record")).alias("header")
    )
    distinct_headers = [
        row.header for row in headers_df.select("header").distinct().collect()
    ]
    mappings = [
        {"header": header, "_order": _match_header_positions(names, header)}
        for header in distinct_headers
    ]
    mismatched_headers = [
        mapping["header"] for mapping in mappings if mapping["_order"] is None
    ]
    if mismatched_headers and len(distinct_headers) > 1 and not columns:
        raise ValueError(
            f"the files have different headers: {names} and {mismatched_headers[0]}"
        )
    reordered = [
        mapping
        for mapping in mappings
        if mapping["_order"] not in (None, list(range(len(names))))
    ]
    if reordered:
        order_df = headers_df.join(
            create_summary_df(
                spark, reordered, "header array<string>, _order array<int>"
            ),
            "header",
        )
        df = lookup_join(df, checkpointed(order_df.drop("header")), ["_file"])
        fields_df = df.select("_order", array(*map(quoted, names)).alias("fields"))
        df = fields_df.selectExpr(
            *(f"fields[coalesce(_order[{i}], {i})]" for i in range(len(names)))
        ).toDF(*names)
    return CsvExport(df.drop("_file"), records.n_records)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with `open_csv` and return only the DataFrame."""
    return open_csv(spark, path, columns, multiline=multiline).rows


def get_file_stats(spark: SparkSession, path: str) -> Row:
    """Return `n_files` and `n_bytes` for the data files at `path` without opening them."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "count(*) AS n_files", "coalesce(sum(length), 0) AS n_bytes"
    ).first()


def preview_files(spark: SparkSession, path: str, n_records: int = 5) -> DataFrame:
    """Return the size, header (`record_no` 0) and first `n_records` records of each uncompressed file at `path`.

    Tasks stop reading a file once they have those records. `fields` holds the unquoted raw values, with empty values
    as null, truncated or padded to the header length. A file without a header yields one row with no fields.
    """
    ship_library(spark)
    input_files = spark.read.format("binaryFile").load(path).inputFiles()
    files_df = create_summary_df(
        spark, ({"file": unquote(file)} for file in input_files), "file string"
    )
    previews_df = files_df.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(
        partial(_read_file_previews, n_records=n_records + 1),
        "file string, n_bytes long, opening string",
    )
    records = transform(
        F.slice(split_records(col("opening")), 1, n_records + 1), split_fields
    )
    exploded_df = previews_df.select(
        "file", "n_bytes", records.alias("records")
    ).selectExpr(
        "file",
        "n_bytes",
        "get(records, 0) AS header",
        "posexplode_outer(records) AS (record_no, record)",
    )
    fields_expr = "coalesce(transform(header, (name, place) -> nullif(get(record, place), '')), array())"
    return exploded_df.selectExpr(
        "file",
        "coalesce(record_no, 0) AS record_no",
        "n_bytes",
        f"{fields_expr} AS fields",
    )


def _match_header_positions(
    names: Sequence[str], header: Sequence[str]
) -> list[int] | None:
    """Return each column's index in `header`, comparing slugified names, or None if they cannot be matched 1:1."""
    expected, actual = (
        [slugify(name) for name in name_list] for name_list in (names, header)
    )
    if expected == actual:
        return list(range(len(names)))
    is_permutation = sorted(expected) == sorted(actual) and len(set(expected)) == len(
        expected
    )
    return [actual.index(name) for name in expected] if is_permutation else None


def _read_file_previews(
    batches: Iterator[pa.RecordBatch], n_records: int
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        with io.BufferedReader(open_file(file)) as stream:
            lines, n_remaining, in_quotes = [], n_records, False
            while n_remaining and (
                raw_line := stream.readline(PREVIEW_BYTES - stream.tell())
            ):
                lines.append(
                    raw_line.decode("utf-8" if lines else "utf-8-sig", "replace")
                )
                if b'"' in raw_line:
                    in_quotes = pc.match_substring_regex(
                        lines[-1], ENDS_IN_QUOTES_PATTERNS[in_quotes]
                    ).as_py()
                n_remaining -= not in_quotes and lines[-1] not in ("\n", "\r\n")
            yield pa.record_batch(
                {
                    "file": [file],
                    "n_bytes": [stream.raw.size()],
                    "opening": ["".join(lines)],
                }
            )
