"""Pack documents into training sequences of several context sizes, and schedule them into load-balanced steps.

The method follows Yao et al., "Hierarchical balance packing" (2025). Documents are tokenised and packed within
their input partition, in pools of bounded size, so neither text nor token ids are shuffled. Steps are scheduled
across the whole corpus, using one narrow row per sequence.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, posexplode

from munipanel.executors import ship_library
from munipanel.llm.arrays import (
    expand_group_indices,
    build_list_array,
    sizes_to_offsets,
    build_struct_array,
)
from munipanel.llm.tables import read_table, sanitize_text
from munipanel.llm.tasks import batch_by_size
from munipanel.llm.tokenizing import (
    EncodedDocuments,
    serialize_token_ids,
    iter_encoded_batches,
    get_tokenizer_path,
)
from munipanel.operators.ranking import with_running_totals
from munipanel.scratch import stage_to_parquet

_TOKENS_PER_BATCH = 1 << 20
_SEQUENCE_SCHEMA = (
    "sequence_id long, context_size int, n_tokens long, attention_cost long, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Context sizes in ascending order, the padding allowed at the largest size, and the tokens per packing pool."""

    context_sizes: tuple[int, ...] = (512, 1024, 2048)
    slack: int = 8
    pool_tokens: int = 4_000_000


class Piece(NamedTuple):
    """A slice of `length` tokens at offset `start` in the document with index `document`."""

    length: int
    document: int
    start: int


def plan_windows(
    doc_lengths: Sequence[int], tiers: PackingConfig = PackingConfig()
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths, yielding the context size and pieces of each window.

    Documents are split into maximum-size pieces plus a remainder, and each piece belongs to the smallest tier that
    fits it. Tiers are packed largest first: a tier's longest piece starts a window, which is then filled with the
    longest pieces that fit, mostly from smaller tiers. If none fits, the shortest is split to fill the remaining space,
    unless that is within the slack. Every window but the last is therefore full, or nearly full in the largest tier.
    """
    sizes = tiers.context_sizes
    max_size = tiers.context_sizes[-1]
    pending = sorted(
        Piece(min(max_size, length - start), doc_index, start)
        for doc_index, length in enumerate(doc_lengths)
        for start in range(0, length, max_size)
    )
    while pending:
        pieces = [pending.pop()]
        size = sizes[bisect_left(sizes, pieces[0].length)]
        remaining = size - pieces[0].length
        while pending and remaining > (tiers.slack if size == max_size else 0):
            n_fitting = bisect_right(pending, remaining, key=lambda piece: piece.length)
            next_piece = pending.pop(max(n_fitting - 1, 0))
            if next_piece.length > remaining:
                insort(
                    pending,
                    Piece(
                        next_piece.length - remaining,
                        next_piece.document,
                        next_piece.start + remaining,
                    ),
                )
                next_piece = next_piece._replace(length=remaining)
            pieces.append(next_piece)
            remaining -= next_piece.length
        yield size, pieces


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per packed sequence with its context size, pieces and unpadded `ids` (32-bit little-endian).

    A document is encoded as its token ids followed by `end_id`, and each token belongs to exactly one piece. Null or
    empty text yields only `end_id`. All rows are packed, even with null or duplicate ids; other columns are ignored.
    `attention_cost` is the sum of the squared piece lengths. Only documents in the same input partition can share a
    sequence, so repartition first to mix sources, and materialise the result if it will be read more than once.
    """
    ship_library(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        partial(_pack_batches, tokenizer=tokenizer, end_id=end_id, tiers=tiers),
        _SEQUENCE_SCHEMA,
    )


def schedule_steps(
    sequences: DataFrame, n_ranks: int = 8, rank_tokens: int = 8192
) -> DataFrame:
    """Assign each materialised sequence a `step` within its context size and a data-parallel `rank`.

    A step has a single context size and `rank_tokens` tokens of window capacity per rank. Sequences with similar
    attention cost share a step and are assigned to ranks in snake order to avoid stragglers. Only the last
    step of each size may be incomplete. Steps are numbered by descending cost; shuffle them for training.
    """
    sort_keys = [desc("attention_cost"), "sequence_id"]
    numbered = with_running_totals(
        sequences.withColumn("_one", lit(1)),
        sort_keys,
        {"_place": "_one"},
        ["context_size"],
    )
    sequences_per_rank = f"greatest({rank_tokens} div context_size, 1)"
    round_index = f"((_place - 1) div {n_ranks})"
    slot_index = f"((_place - 1) % {n_ranks})"
    schedule_cols = {
        "step": expr(f"{round_index} div {sequences_per_rank}"),
        "rank": expr(
            f"int(if({round_index} % 2 = 0, {slot_index}, {n_ranks - 1} - {slot_index}))"
        ),
    }
    return numbered.withColumns(schedule_cols).drop("_one", "_place")


def describe_packing(documents: DataFrame) -> DataFrame:
    """Pack and schedule documents using the word-level vocabulary, returning one row per piece with its checksum."""
    sequences = pack_documents(
        documents, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    checksums = expr(
        "transform(pieces, p -> crc32(substring(ids, int(4 * p.offset + 1), int(4 * p.length))))"
    )
    scheduled = schedule_steps(
        stage_to_parquet(sequences.withColumn("checksums", checksums).drop("ids"))
    )
    return scheduled.select(
        "*", posexplode("pieces").alias("number", "piece")
    ).selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "checksums[number] AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "context_size",
        "step",
        "rank",
    )


def build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence, offset and training step of every document piece."""
    return describe_packing(read_table(spark, data_dir, "documents"))


def _pack_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, tiers: PackingConfig
) -> Iterator[pa.RecordBatch]:
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    for pool in iter_encoded_batches(batches, tokenizer, end_id, tiers.pool_tokens):
        windows = plan_windows(np.diff(pool.offsets).tolist(), tiers)
        for window_batch in batch_by_size(
            windows, lambda window: window[0], _TOKENS_PER_BATCH
        ):
            yield _build_sequence_batch(
                pool,
                window_batch,
                np.fromiter(sequence_ids, np.int64, len(window_batch)),
            )


def _build_sequence_batch(
    pool: EncodedDocuments,
    windows: list[tuple[int, list[Piece]]],
    sequence_ids: np.ndarray,
) -> pa.RecordBatch:
    sizes, window_pieces = zip(*windows)
    n_pieces = np.array([len(pieces) for pieces in window_pieces])
    (sequence_indices, _), piece_offsets = expand_group_indices(
        n_pieces
    ), sizes_to_offsets(n_pieces)
    lengths, doc_indices, starts = np.array(
        [piece for pieces in window_pieces for piece in pieces]
    ).T.copy()
    source_offsets = pool.offsets[doc_indices] + starts
    target_offsets = sizes_to_offsets(lengths)
    pieces = build_struct_array(
        doc_id=pool.doc_ids.take(doc_indices),
        start=starts,
        length=lengths,
        doc_tokens=np.diff(pool.offsets)[doc_indices],
        offset=target_offsets[:-1] - target_offsets[piece_offsets[sequence_indices]],
    )
    token_ids = np.concatenate(
        [
            pool.ids[span]
            for span in map(
                slice, source_offsets.tolist(), (source_offsets + lengths).tolist()
            )
        ]
    )
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "context_size": np.array(sizes, np.int32),
            "n_tokens": np.diff(target_offsets[piece_offsets]),
            "attention_cost": np.add.reduceat(lengths**2, piece_offsets[:-1]),
            "pieces": build_list_array(sequence_indices, len(windows), pieces),
            "ids": serialize_token_ids(token_ids, target_offsets[piece_offsets]),
        }
    )
