"""Passage-level deduplication: remove long passages that already appear in an earlier document.

1. Recompression assigns each word window an anchor, a high-level symbol shared by all identical windows.
   Consecutive windows with the same anchor form an anchor span. The scan emits only these spans, about one row
   per twenty words.
2. Anchors that occur in multiple documents identify candidate duplicates. All other spans are dropped.
3. Identical spans are verified and resolved as a whole, using a 128-bit digest of their words. This handles exact
   copies and the interior of long repeats.
4. When spans with the same anchor differ, such as at the edges of a repeat, the first occurrence of each variant
   is verified window by window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    inline,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from munipanel.llm.arrays import (
    expand_group_indices,
    build_list_array,
    sizes_to_offsets,
    find_run_offsets,
    build_struct_array,
)
from munipanel.llm.joins import SaltedKeys, with_group_aggregates
from munipanel.llm.recompression import find_window_anchors
from munipanel.llm.tables import read_table, document_order_key, sanitize_text
from munipanel.llm.tasks import make_text_udf
from munipanel.llm.words import Words, bytes_to_texts, split_words
from munipanel.scratch import stage_to_parquet

WINDOW_WORDS = 50
BROADCAST_DOCUMENTS = 1_000_000

# The hash distinguishes different texts that share an id.
_DOCUMENT_KEY_COLUMNS = ["seniority", "text_hash"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_ANCHOR_SPANS_TYPE = "array<struct<anchor long, start int, n_words int, digest_high long, digest_low long>>"
_WINDOWS_TYPE = "array<struct<start int, digest_high long, digest_low long>>"
_REMOVAL_RESULT_TYPE = "struct<text string, n_words long, n_removed long, removed array<struct<start int, n_words int>>>"


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also appears in a document with a smaller id.

    Words are delimited by ASCII whitespace, and windows are matched against the original input. Each word is
    removed with its trailing whitespace; the rest of the text is unchanged. Every row is returned with all its
    columns, plus `n_words`, `n_removed` and the `removed` word spans, which overwrite columns of the same name.

    A null text has no words and stays null. Repeats within a document are kept, and rows that share an id are not
    deduplicated against each other. Rows with a null id are ordered last. Duplicate rows, however many, all get
    the same result and are spread across tasks.
    """
    spark = documents.sparkSession
    texts = documents.select(*_document_key(), sanitize_text().alias("text"))
    anchor_spans_udf = make_text_udf(
        spark, partial(_find_anchor_spans, window=window), _ANCHOR_SPANS_TYPE
    )
    anchor_spans = stage_to_parquet(
        texts.select(
            *_DOCUMENT_KEY_COLUMNS, anchor_spans_udf("text").alias("stretches")
        )
    )
    salted_keys = SaltedKeys(anchor_spans, _DOCUMENT_KEY_COLUMNS)
    repeated_spans = _group_spans_by_document(
        _find_repeated_spans(texts, anchor_spans, salted_keys, window)
    )

    rows = documents.select(struct("*").alias("row"), *_document_key())
    rows_with_spans = salted_keys.join(
        rows, repeated_spans, spark_partition_id(), "left"
    )
    removal_result = make_text_udf(spark, _remove_spans, _REMOVAL_RESULT_TYPE)(
        sanitize_text("row.text"), "spans"
    )
    row = col("row").withField(
        "text", when(col("row.text").isNotNull(), col("cut.text"))
    )
    for field in ("n_words", "n_removed", "removed"):
        row = row.withField(field, col(f"cut.{field}"))
    return (
        rows_with_spans.select("row", removal_result.alias("cut"))
        .select(row.alias("row"))
        .select("row.*")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, the number of words removed as repeats, and a digest of the remaining words."""
    normalised_text = trim(
        regexp_replace(sanitize_text(), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def _document_key() -> list[Column]:
    return [
        document_order_key().alias("seniority"),
        xxhash64("doc_id", sanitize_text()).alias("text_hash"),
    ]


def _find_repeated_spans(
    texts: DataFrame, anchor_spans: DataFrame, salted_keys: SaltedKeys, window: int
) -> DataFrame:
    """Return possibly overlapping word spans whose union covers exactly the repeated windows."""
    aggregates = {
        "shared": F.min("seniority") < F.max("seniority"),
        "varied": F.min("digest_low") < F.max("digest_low"),
    }
    shared_spans = with_group_aggregates(
        anchor_spans.select(*_DOCUMENT_KEY_COLUMNS, inline("stretches")),
        ["anchor"],
        aggregates,
        "shared",
    )
    candidates = stage_to_parquet(
        _with_first_document(
            stage_to_parquet(shared_spans.drop("anchor", "n_rows", "shared")), "true"
        )
    )

    unresolved = stage_to_parquet(
        _group_spans_by_document(
            candidates.filter("varied AND seniority = first_holder")
        )
    )
    if unresolved.count() <= BROADCAST_DOCUMENTS:
        texts = texts.join(
            broadcast(unresolved.select("text_hash")), "text_hash", "left_semi"
        )
    windows_udf = make_text_udf(
        texts.sparkSession,
        partial(_expand_spans_to_windows, window=window),
        _WINDOWS_TYPE,
    )
    texts_to_verify = salted_keys.join(texts, unresolved, spark_partition_id())
    staged_windows = stage_to_parquet(
        texts_to_verify.select(
            *_DOCUMENT_KEY_COLUMNS, windows_udf("text", "spans").alias("windows")
        )
    )
    windows = staged_windows.select(
        *_DOCUMENT_KEY_COLUMNS, inline("windows"), lit(window).alias("n_words")
    )

    resolved = candidates.drop("varied").unionByName(
        _with_first_document(windows, "n_rows > 1")
    )
    return resolved.filter("seniority > first_holder")


def _with_first_document(spans: DataFrame, having: str) -> DataFrame:
    return with_group_aggregates(
        spans, _DIGEST_COLUMNS, {"first_holder": F.min("seniority")}, having
    ).drop(*_DIGEST_COLUMNS, "n_rows")


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct spans. The set is bounded by twice the word count, even with duplicate rows."""
    return spans.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("start", "n_words")).alias("spans")
    )


def _find_anchor_spans(texts: pa.Array, window: int) -> pa.Array:
    words = split_words(texts)
    anchors = find_window_anchors(words.hashes(), window)
    bounds = np.union1d(find_run_offsets(anchors), words.offsets)
    text_idx = np.searchsorted(words.offsets, bounds[:-1], "right") - 1
    start, end = bounds[:-1], np.minimum(
        bounds[1:] + window - 1, words.offsets[text_idx + 1]
    )
    text_idx, start, end = (
        values[end - start >= window] for values in (text_idx, start, end)
    )
    anchor_spans = build_struct_array(
        anchor=anchors[start].view(np.int64),
        **_build_span_fields(words, text_idx, start, end),
        **_hash_spans(words, start, end),
    )
    return build_list_array(text_idx, len(texts), anchor_spans)


def _expand_spans_to_windows(texts: pa.Array, spans: pa.Array, window: int) -> pa.Array:
    words = split_words(texts)
    text_idx, start, end = _spans_to_word_ranges(words, spans)
    span_idx, offset = expand_group_indices(end - start - window + 1)
    text_idx = text_idx[span_idx]
    start = start[span_idx] + offset
    start_in_text = (start - words.offsets[text_idx]).astype(np.int32)
    return build_list_array(
        text_idx,
        len(texts),
        build_struct_array(
            start=start_in_text, **_hash_spans(words, start, start + window)
        ),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    text_idx, start, end = _merge_overlapping_spans(
        *_spans_to_word_ranges(words, spans)
    )
    # Each text in the buffer is followed by a separator space, which must also be removed.
    separators = words.bounds[1:] - 1
    first_byte = words.starts[start]
    end_byte = np.where(
        end < words.offsets[text_idx + 1],
        words.starts.take(end, mode="clip"),
        separators[text_idx],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[separators] = False
    for span in map(slice, first_byte.tolist(), end_byte.tolist()):
        keep_mask[span] = False
    n_removed, bytes_removed = (
        np.bincount(text_idx, lengths, len(texts)).astype(np.int64)
        for lengths in (end - start, end_byte - first_byte)
    )
    return build_struct_array(
        text=bytes_to_texts(
            words.data[keep_mask],
            sizes_to_offsets(np.diff(words.bounds) - 1 - bytes_removed),
        ).cast(pa.string()),
        n_words=words.counts,
        n_removed=n_removed,
        removed=build_list_array(
            text_idx,
            len(texts),
            build_struct_array(**_build_span_fields(words, text_idx, start, end)),
        ),
    )


def _spans_to_word_ranges(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and end offsets in the flattened word array."""
    text_idx, _ = expand_group_indices(spans.value_lengths().fill_null(0).to_numpy())
    start, n_words = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        text_idx,
        words.offsets[text_idx] + start,
        words.offsets[text_idx] + start + n_words,
    )


def _merge_overlapping_spans(
    text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(start)
    text_idx = text_idx[order]
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (start[1:] > max_end[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_boundary[:-1]], start[is_boundary[:-1]], max_end[is_boundary[1:]]


def _build_span_fields(
    words: Words, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "start": (start - words.offsets[text_idx]).astype(np.int32),
        "n_words": (end - start).astype(np.int32),
    }


def _hash_spans(
    words: Words, start: np.ndarray, end: np.ndarray
) -> dict[str, np.ndarray]:
    buffer, byte_offsets = words.single_spaced()
    digests = b"".join(
        [
            xxh3_128_digest(buffer[a:b])
            for a, b in zip(byte_offsets[start].tolist(), byte_offsets[end].tolist())
        ]
    )
    return dict(
        zip(_DIGEST_COLUMNS, np.frombuffer(digests, "<i8").reshape(-1, 2).T.copy())
    )
