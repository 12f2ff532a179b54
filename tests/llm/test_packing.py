"""Test that sequence packing is lossless, fills context windows and balances steps across ranks."""

import random
from collections import Counter, defaultdict

import numpy as np

from munipanel.llm.packing import (
    Piece,
    PackingConfig,
    pack_documents,
    build_packed_sequences,
    plan_windows,
    schedule_steps,
)
from munipanel.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    checksum,
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import get_physical_plan, sample_dir

VOCABULARY = "word_bpe_49k.json"


def test_short_documents_fill_long_windows_before_their_own_tier():
    assert list(
        plan_windows([28, 4, 7, 1, 3, 2], PackingConfig((4, 8, 16), slack=0))
    ) == [
        (16, [Piece(16, 0, 0)]),
        (16, [Piece(12, 0, 16), Piece(4, 1, 0)]),
        (8, [Piece(7, 2, 0), Piece(1, 3, 0)]),
        (4, [Piece(3, 4, 0), Piece(1, 5, 0)]),
        (4, [Piece(1, 5, 1)]),
    ]


def test_all_windows_except_last_are_full_within_slack():
    for lengths in (
        [1025] * 99,
        [3] * 2000,
        random.Random(0).choices(range(1, 5000), k=500),
    ):
        windows = list(plan_windows(lengths))
        gaps = [
            (size, size - sum(piece.length for piece in pieces))
            for size, pieces in windows
        ]
        assert all(0 <= gap <= (8 if size == 2048 else 0) for size, gap in gaps[:-1])
        assert sum(size - gap for size, gap in gaps) == sum(lengths)


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    rows = make_edge_case_rows()
    packed_df = pack_documents(
        documents(spark, rows),
        get_tokenizer_path(VOCABULARY),
        1,
        PackingConfig((16, 64), 0, 500),
    )
    assert "Exchange" not in get_physical_plan(packed_df)
    actual = Counter()
    for sequence in packed_df.collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= sequence.context_size
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            actual.update(
                (doc_id, doc_tokens, *token)
                for token in enumerate(ids[offset : offset + length], start)
            )
    encoded = zip(
        rows, get_reference_token_ids(VOCABULARY, [content for _, content in rows])
    )
    assert actual == Counter(
        (row[0], len(ids) + 1, *token)
        for row, ids in encoded
        for token in enumerate([*ids, 1])
    )
    assert pack_documents(
        documents(spark, []), get_tokenizer_path(VOCABULARY), 1
    ).isEmpty()


def test_sample_pieces_cover_documents_and_sequences_contiguously(spark):
    rows = read_sample_rows("documents", "sf0.001")
    tokens = {
        row["doc_id"]: [*ids, 1]
        for row, ids in zip(
            rows, get_reference_token_ids(VOCABULARY, [row["text"] for row in rows])
        )
    }
    pieces = build_packed_sequences(spark, sample_dir("sf0.001")).collect()
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens[piece.doc_id]),
        )
        assert piece.ids_crc32 == checksum(
            tokens[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert {piece.context_size for piece in pieces} == {512, 1024, 2048}
    assert max(seq_lengths.values()) == 2048
    assert sum(
        2048 - n for n in seq_lengths.values() if n.bit_count() > 1
    ) < 0.02 * sum(seq_lengths.values())


def test_balances_tokens_and_attention_cost_across_ranks(spark):
    packed_df = spark.range(200).selectExpr(
        "id AS sequence_id", "if(id < 70, 8, 4) context_size", "id attention_cost"
    )
    steps = schedule_steps(packed_df, n_ranks=4, rank_tokens=16).toPandas()
    for size, tier in steps.groupby("context_size"):
        loads = (
            tier[tier.step < tier.step.max()]
            .groupby(["step", "rank"])
            .attention_cost.agg(["size", "sum"])
        )
        assert len(loads) == 4 * tier.step.max()
        assert set(loads["size"]) == {16 // size}
        assert set(loads["sum"].groupby("step").nunique()) == {1}
