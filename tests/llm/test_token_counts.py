"""Test token counts against the tokenizer libraries, and check that cached texts are not re-encoded."""

from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor

from munipanel.llm.token_counts import TokenCountCache, count_document_tokens
from munipanel.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_rows, get_data_file_sizes, sample_dir

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def get_reference_counts(rows):
    model = SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCEPIECE_MODEL))
    return [
        (doc_id, len((content or "").encode()), len(model.encode(content or "")))
        for doc_id, content in rows
    ]


def test_only_distinct_new_texts_are_encoded_and_cached(spark, tmp_path):
    rows = make_edge_case_rows()
    new_rows = [(90, "a new text"), (91, "a new text")]
    cache = TokenCountCache(
        spark, str(tmp_path), get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert cache.count_tokens(documents(spark, [])).collect() == []
    assert_rows(
        cache.count_tokens(documents(spark, rows)),
        [(*row, False) for row in get_reference_counts(rows)],
    )

    reopened_cache = TokenCountCache(
        spark, str(tmp_path), get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    expected = [(*row, True) for row in get_reference_counts(rows)] + [
        (*row, False) for row in get_reference_counts(new_rows)
    ]
    assert_rows(
        reopened_cache.count_tokens(documents(spark, rows + new_rows)), expected
    )
    assert reopened_cache.entries().count() == len(
        {content or "" for _, content in rows + new_rows}
    )

    file_sizes = get_data_file_sizes(str(tmp_path))
    trimmed_counts_df = reopened_cache.count_tokens(
        documents(spark, [(90, " a new text  ")]), normalise=trim
    )
    assert_rows(trimmed_counts_df, [(*get_reference_counts(new_rows)[0], True)])
    assert get_data_file_sizes(str(tmp_path)) == file_sizes

    byte_bpe_cache = TokenCountCache(
        spark, str(tmp_path), get_tokenizer_path("byte_bpe_50k.json")
    )
    lengths = map(
        len,
        get_reference_token_ids("byte_bpe_50k.json", [content for _, content in rows]),
    )
    counts_df = byte_bpe_cache.count_tokens(documents(spark, rows)).drop("n_bytes")
    assert_rows(
        counts_df,
        [(doc_id, length, False) for (doc_id, _), length in zip(rows, lengths)],
    )


def test_sample_counts_match_sentencepiece(spark):
    expected = get_reference_counts(
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.001")
    )
    assert any(n_tokens > 4096 for *_, n_tokens in expected)
    assert_rows(
        count_document_tokens(spark, sample_dir("sf0.001")),
        [(*row, row[2] > 4096) for row in expected],
    )
