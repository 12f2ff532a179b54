"""Test the wavelet matrix against a NumPy array, and check that the stored corpus round-trips exactly."""

from itertools import accumulate

import numpy as np
import pytest

from munipanel.llm.token_shards import Shard, TokenCorpus, store_token_ids
from munipanel.llm.tokenizing import get_tokenizer_path
from munipanel.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    checksum,
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_rows, sample_dir

VOCABULARY = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    ("n_tokens", "n_symbols"),
    [(1, 1), (700, 1), (512, 2), (1025, 5), (20_000, 200_000)],
)
def test_access_count_and_occurrences_match_numpy(n_tokens, n_symbols):
    rng = np.random.default_rng(n_tokens)
    tokens = (rng.zipf(1.2, n_tokens) % n_symbols).astype(np.uint32)
    matrix = WaveletMatrix.of(tokens)
    positions = rng.permutation(n_tokens)
    assert np.array_equal(matrix.decode(), tokens)
    assert np.array_equal(matrix.access(positions), tokens[positions])
    for token in [*tokens[:30], n_symbols]:
        for start, stop in ((0, n_tokens), sorted(rng.integers(0, n_tokens + 1, 2))):
            expected = start + np.flatnonzero(tokens[start:stop] == token)
            assert matrix.count(token, start, stop) == len(expected)
            assert np.array_equal(matrix.occurrences(token, start, stop), expected)


def test_bit_plane_size_is_close_to_entropy():
    tokens = (np.random.default_rng(0).zipf(1.3, 200_000) % 50_000).astype(np.uint32)
    probabilities = np.unique(tokens, return_counts=True)[1] / len(tokens)
    bits_per_token = sum(
        8 * plane.words.nbytes for plane in WaveletMatrix.of(tokens).planes
    ) / len(tokens)
    assert bits_per_token < -np.sum(probabilities * np.log2(probabilities)) + 0.15


def test_edge_case_documents_round_trip_and_are_searchable(spark, tmp_path):
    rows = make_edge_case_rows()
    corpus_dir = str(tmp_path / "a corpus")
    tokenizer_path = get_tokenizer_path(VOCABULARY)
    TokenCorpus.write(
        documents(spark, rows), corpus_dir, tokenizer_path, end_id=2, shard_tokens=200
    )
    (tmp_path / "a corpus" / "shards" / "left-by-a-lost-task.wavelet").write_bytes(
        b"made-up debris"
    )
    corpus = TokenCorpus(spark, corpus_dir)
    assert corpus.manifest.count() > 2

    stored = corpus.documents().orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    expected = [
        (row[0], [*ids, 2])
        for row, ids in zip(
            rows, get_reference_token_ids(VOCABULARY, [row[1] for row in rows])
        )
    ]
    assert sorted(zip((row.doc_id for row in stored), token_ids), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in stored] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in stored] == [0, *accumulate(map(len, token_ids))][:-1]

    tokens = sum(token_ids, [])
    assert_rows(corpus.tokens(900, 4000), list(enumerate(tokens))[900:4000])
    assert_rows(
        corpus.counts([2, tokens[5], 60_000]),
        [(n, tokens.count(n)) for n in (2, tokens[5], 60_000)],
    )
    assert_rows(
        corpus.occurrences(2),
        [
            (row.doc_id, row.n_tokens - 1, row.start + row.n_tokens - 1)
            for row in stored
        ],
    )

    with pytest.raises(FileExistsError):
        TokenCorpus.write(documents(spark, rows), corpus_dir, tokenizer_path, end_id=2)
    (tmp_path / "cut").write_bytes(
        (tmp_path / "a corpus" / corpus.manifest.first().file).read_bytes()[:-8]
    )
    with pytest.raises(ValueError, match="bytes instead of"):
        Shard.read((tmp_path / "cut").as_uri())


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    corpus = TokenCorpus.write(
        documents(spark, []), str(tmp_path), get_tokenizer_path(VOCABULARY), end_id=2
    )
    assert corpus.documents().collect() == []


def test_token_offsets_are_contiguous_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = sorted(
        read_sample_rows("documents", "sf0.001"), key=lambda row: row["doc_id"]
    )
    token_ids = [
        [*ids, 2]
        for ids in get_reference_token_ids(VOCABULARY, [row["text"] for row in rows])
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), checksum(ids))
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert_rows(store_token_ids(spark, sample_dir("sf0.001")), expected)
