"""Split CSV files of any size into records in parallel, including files with multiline fields.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know whether it is
inside quotes. This module instead reads files as splittable text in two passes. The first pass parses each block
from both possible quote states and emits one summary row per block, from which the actual states are resolved.
The second pass emits each record from the block where it ends. The only text shuffled is the prefix of a record
that starts in an earlier block.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from munipanel.executors import ship_library
from munipanel.operators.joins import row_bytes
from munipanel.scratch import checkpointed

MAX_RECORD_BYTES = 256 * 1024 * 1024
# The plan takes about 50 bytes per 128 MB block, so this limit supports about a petabyte of input.
MAX_PLAN_BYTES = 512 * 1024 * 1024

# A quote starts quoting only at the beginning of a field. After the closing quote, the field extends to the next comma.
_QUOTED = r'(?:[^"]|"")*'
_CLOSED = rf'{_QUOTED}"(?:[^",][^,]*)?'
_UP_TO_OPEN_FIELD = rf'(?:(?:"{_CLOSED}|[^",][^,]*)?,)*"{_QUOTED}'
# Match a line that ends inside quotes: index 0 for lines that start outside quotes, index 1 for those that start inside.
ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_UP_TO_OPEN_FIELD}$",
    rf"^(?:{_QUOTED}|{_CLOSED},{_UP_TO_OPEN_FIELD})$",
)

_BLOCK_KEY = ["file", "block"]
_PLAN_COLUMNS = [*_BLOCK_KEY, "first_line", "starts_inside", "has_header"]
_PARSE_RESULT_TYPE = pa.struct(
    {
        "ends_inside": pa.bool_(),
        "n_records": pa.int64(),
        "first": pa.string(),
        "rest": pa.string(),
    }
)
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys([*_BLOCK_KEY, "first_line", "n_bytes"], pa.int64())
    | {"path": pa.string(), "outside": _PARSE_RESULT_TYPE, "inside": _PARSE_RESULT_TYPE}
)


class CsvRecords:
    """Unparsed records of the CSV files at a path. `n_records` is the record count, excluding headers.

    Raises ValueError for files that would lose records: those with an unclosed quote, a quoted field longer than
    `MAX_RECORD_BYTES`, or CR-only line endings. With `multiline=False`, every line is a record.
    """

    def __init__(self, spark: SparkSession, path: str, *, multiline: bool = True):
        ship_library(spark)
        self._multiline = multiline
        self._lines = spark.read.text(path, lineSep="\n").selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS block",
            "make_valid_utf8(value) AS line",
            "xxhash64(value) AS line_hash",
            "_metadata.file_name AS path",
        )
        self._blocks = checkpointed(
            _resolve_quote_states(self._survey(self._lines, keep_continued=False))
        )
        # The plan also holds partial records: a block's trailing text, or all of its text if one record spans it.
        plan_bytes = row_bytes(self._blocks.select(*_PLAN_COLUMNS, "rest")) + expr(
            "if(is_covered, n_bytes, 0)"
        )
        self._totals = self._blocks.agg(
            expr("coalesce(sum(n_records), 0) - count_if(has_header) AS n_records"),
            expr("count_if(starts_inside) AS n_continuing"),
            expr("count_if(is_covered) AS n_covered"),
            expr("count_if(has_header AND starts_inside) AS n_cut_headers"),
            expr("min(concat(path, ': ', fault)) AS fault"),
            F.sum(plan_bytes).alias("plan_bytes"),
        ).first()
        if self._totals.fault:
            raise ValueError(f"cannot read {self._totals.fault}")
        self.n_records = self._totals.n_records

    def headers(self) -> DataFrame:
        """Return the header `record` of each `file` that has one."""
        if self._totals.n_cut_headers:
            return self._all().where("is_header").drop("is_header")
        return self._blocks.where("has_header").selectExpr("file", "first AS record")

    def body(self) -> DataFrame:
        """Return each non-header `record` with its `file`."""
        return self._all().where("NOT is_header").drop("is_header")

    def _survey(self, lines_df: DataFrame, keep_continued: bool) -> DataFrame:
        summarize = partial(
            _summarize_blocks, multiline=self._multiline, keep_continued=keep_continued
        )
        return lines_df.mapInArrow(summarize, from_arrow_schema(_BLOCK_SUMMARY_SCHEMA))

    def _all(self) -> DataFrame:
        plan_df = self._blocks.select(*_PLAN_COLUMNS)
        if self._totals.n_continuing:
            plan_df = checkpointed(plan_df.join(self._beginnings(), _BLOCK_KEY, "left"))
        else:
            plan_df = plan_df.withColumn("begun", lit(None).cast("string"))
        lines_df = self._with_plan(plan_df).selectExpr(
            *_BLOCK_KEY,
            "line",
            "coalesce(starts_inside, raise_error('a file was split differently on its second read')) AS starts_inside",
            "has_header",
            "if(line_hash = first_line, begun, NULL) AS begun",
        )
        split_blocks = partial(_split_blocks_into_records, multiline=self._multiline)
        return lines_df.mapInArrow(
            split_blocks, "file long, record string, is_header boolean"
        )

    def _beginnings(self) -> DataFrame:
        """Return the prefix (`begun`) of each record that spans blocks, keyed by the block where it ends."""
        blocks_df = self._blocks
        if self._totals.n_covered:
            # A block's full text is only needed when a single record spans the entire block.
            spanned_df = self._with_plan(
                blocks_df.select(*_BLOCK_KEY, "is_covered")
            ).where("is_covered")
            text_df = self._survey(
                spanned_df.drop("is_covered"), keep_continued=True
            ).select(*_BLOCK_KEY, "inside")
            blocks_df = blocks_df.join(text_df, _BLOCK_KEY, "left").withColumn(
                "rest", coalesce("inside.rest", "rest")
            )
        fragments = array_sort(collect_list(struct("block", "rest")))
        grouped = blocks_df.where("ends_inside").groupBy("file", "open_record")
        prefixes_df = grouped.agg(
            F.max("next_block").alias("block"),
            array_join(fragments["rest"], "\n").alias("begun"),
        )
        return prefixes_df.drop("open_record")

    def _with_plan(self, plan_df: DataFrame) -> DataFrame:
        """Check the plan's size and broadcast join it to the lines. A shuffle join would not preserve line order."""
        if (self._totals.plan_bytes or 0) > MAX_PLAN_BYTES:
            raise ValueError(
                "too many blocks for one read; raise spark.sql.files.maxPartitionBytes"
            )
        return self._lines.join(broadcast(plan_df), _BLOCK_KEY, "left")


def _resolve_quote_states(survey: DataFrame) -> DataFrame:
    """Select the parse result for each block's actual quote state. A block sets, preserves or toggles the state."""
    file_window = Window.partitionBy("file").orderBy("block")
    n_toggles = F.sum(expr("int(outside.ends_inside AND NOT inside.ends_inside)")).over(
        file_window
    )
    reset_state = expr(
        "if(outside.ends_inside = inside.ends_inside, int(inside.ends_inside) + reversals, NULL)"
    )
    ends_inside = (
        coalesce(last(reset_state, ignorenulls=True).over(file_window), lit(0))
        + col("reversals")
    ) % 2 == 1
    spanned_bytes = F.sum(expr("if(is_covered, n_bytes, 0)")).over(
        Window.partitionBy("file", "open_record")
    )
    error_message = (
        when(expr("ends_inside AND next_block IS NULL"), "a quote is never closed")
        .when(
            spanned_bytes > MAX_RECORD_BYTES,
            "a quote stays open for longer than any record can be",
        )
        .when(
            expr(
                r"""has_header AND regexp_replace(first, '"[^"]*"', '') LIKE '%\r%'"""
            ),
            "its lines end in CR",
        )
    )
    return (
        survey.withColumns(
            {"reversals": n_toggles, "next_block": lead("block").over(file_window)}
        )
        .withColumn("state", ends_inside)
        .withColumn("starts_inside", lag("state", 1, False).over(file_window))
        .withColumn("reading", expr("if(starts_inside, inside, outside)"))
        .select(
            *_BLOCK_KEY,
            "path",
            "first_line",
            "n_bytes",
            "next_block",
            "starts_inside",
            "reading.*",
        )
        .withColumn("is_covered", expr("starts_inside AND n_records = 0"))
        .withColumn(
            "has_header",
            (col("n_records") > 0)
            & (F.sum("n_records").over(file_window) == col("n_records")),
        )
        .withColumn("open_record", count_if(~col("is_covered")).over(file_window))
        .withColumn("fault", error_message)
    )


class _BlockParser:
    """Incremental parser for the lines of one block, starting from a given quote state.

    A record continued from an earlier block is counted but not emitted, unless `keep_continued` is set.
    """

    def __init__(
        self, starts_inside: bool, keep_continued: bool, prefix: str | None = None
    ):
        self.inside = starts_inside
        self.n_records = 0
        self._first = None
        self._skipping = starts_inside and not keep_continued
        self._open_lines = [pa.array([] if prefix is None else [prefix], pa.string())]

    def take(
        self, lines: pa.Array, from_outside: np.ndarray, from_inside: np.ndarray
    ) -> pa.Array:
        """Consume `lines` and return the records they complete, skipping empty lines."""
        n_toggles = np.cumsum(np.append(False, from_outside & ~from_inside))
        is_reset = np.append(True, from_outside == from_inside)
        last_reset = np.maximum.accumulate(is_reset * np.arange(len(is_reset)))
        in_quotes = (
            np.append(self.inside, from_inside)[last_reset]
            + n_toggles
            - n_toggles[last_reset]
        ) % 2 == 1
        self.inside, record_ends = (
            bool(in_quotes[-1]),
            np.flatnonzero(~in_quotes[1:]) + 1,
        )
        if not len(record_ends):
            self._open_lines += [] if self._skipping else [lines]
            return lines[:0]
        all_lines = pa.concat_arrays([*self._open_lines, lines])
        offsets = np.append(0, record_ends + len(all_lines) - len(lines)).astype(
            np.int32
        )
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, all_lines), "\n")[
            int(self._skipping) :
        ]
        records = pc.if_else(
            pc.ends_with(records, "\r"),
            pc.utf8_slice_codeunits(records, 0, -1),
            records,
        )
        records = records.filter(pc.not_equal(records, ""))
        self.n_records += self._skipping
        if len(records) and not self.n_records:
            self._first = records[0].as_py()
        self.n_records += len(records)
        self._skipping, self._open_lines = False, [lines[record_ends[-1] :]]
        return records

    def outcome(self) -> tuple:
        return (
            self.inside,
            self.n_records,
            self._first,
            "\n".join(pa.concat_arrays(self._open_lines).to_pylist()),
        )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches by block. Relies on a task reading its blocks sequentially, with their lines in order."""

    def split_at_block_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            files, blocks = (batch[name].to_numpy() for name in _BLOCK_KEY)
            boundaries = (
                np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1]))
                + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return (
        group
        for _, group in groupby(
            split_at_block_boundaries(),
            lambda batch: (batch["file"][0], batch["block"][0]),
        )
    )


def _scan_quote_states(
    batch: pa.RecordBatch, multiline: bool
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    lines = batch["line"].cast(pa.string())
    end_states = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in ENDS_IN_QUOTES_PATTERNS
    )
    return lines, *(in_quotes & multiline for in_quotes in end_states)


def _summarize_blocks(
    batches: Iterator[pa.RecordBatch], multiline: bool, keep_continued: bool
) -> Iterator[pa.RecordBatch]:
    for block_batches in _group_by_block(batches):
        parsers, first_row, n_bytes = (
            [_BlockParser(state, keep_continued) for state in (False, True)],
            None,
            0,
        )
        for batch in block_batches:
            first_row = first_row or batch[:1].to_pylist()[0]
            scan_result = _scan_quote_states(batch, multiline)
            n_bytes += batch["line"].nbytes
            for parser in parsers:
                parser.take(*scan_result)
        outside, inside = (parser.outcome() for parser in parsers)
        summary = {
            "first_line": first_row["line_hash"],
            "n_bytes": n_bytes,
            "outside": outside,
            "inside": inside,
        }
        yield pa.RecordBatch.from_pylist([first_row | summary], _BLOCK_SUMMARY_SCHEMA)


def _split_blocks_into_records(
    batches: Iterator[pa.RecordBatch], multiline: bool
) -> Iterator[pa.RecordBatch]:
    for block_batches in _group_by_block(batches):
        parser = None
        for batch in block_batches:
            if parser is None:
                plan = batch[:1].to_pylist()[0]
                parser = _BlockParser(
                    plan["starts_inside"], plan["begun"] is not None, plan["begun"]
                )
            record_offset = parser.n_records
            records = parser.take(*_scan_quote_states(batch, multiline))
            is_header = (record_offset + np.arange(len(records)) == 0) & plan[
                "has_header"
            ]
            file_ids = np.full(len(records), plan["file"], np.int64)
            yield pa.record_batch(
                {"file": file_ids, "record": records, "is_header": is_header}
            )
