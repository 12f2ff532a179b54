"""Test the lexicon against reference document frequencies, and fingerprint robustness to text edits."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_intersect, lit, size, xxhash64

from munipanel.llm.fingerprints import (
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
    match_keys,
)
from munipanel.operators import joins
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_words,
    text,
)
from tests.support import assert_rows, get_physical_plan, table

CORPUS = [["the", f"once{n}", *generate_words(n, 150)] for n in range(200)]
IDF_RANGE = (math.log(2.1), math.log(150))
DOC_FREQUENCIES = Counter(word for words in CORPUS for word in set(words))
LEXICON = {
    word
    for word, n in DOC_FREQUENCIES.items()
    if IDF_RANGE[0] <= math.log(len(CORPUS) / n) <= IDF_RANGE[1]
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate(map(" ".join, CORPUS))), IDF_RANGE)


@pytest.fixture(scope="module")
def marked_lexicon(spark):
    return build_lexicon(
        documents(spark, enumerate(map(" ".join, CORPUS))),
        IDF_RANGE,
        mark_stop_terms=True,
    )


def count_aggregation_input_rows(df):
    """Run the query and return the input row count of its first aggregation. Requires AQE to be disabled."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Filter":
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value()


def compare_fingerprints(spark, lexicon, variants, corpus=CORPUS):
    """Return the shared match key count and the similarity between each corpus text and its variant."""
    left_df, right_df = (
        fingerprint_texts(documents(spark, enumerate(map(" ".join, texts))), lexicon)
        for texts in (corpus, variants)
    )
    a, b = left_df.fingerprint, right_df.fingerprint
    pairs_df = left_df.join(right_df, "doc_id").orderBy("doc_id")
    return np.array(
        pairs_df.select(
            size(array_intersect(match_keys(a), match_keys(b))),
            fingerprint_similarity(a, b),
        ).collect()
    ).T


def test_lexicon_contains_terms_within_idf_range(spark, lexicon):
    assert not {"the", "once0"} & LEXICON
    assert_rows(
        lexicon,
        table(spark, "word string", zip(LEXICON)).select(xxhash64("word")).collect(),
    )


def test_fingerprint_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, lexicon
):
    variants = [
        ["unheard,", *(word.upper() + "!" for word in reversed(words[2:] * 2))]
        for words in CORPUS
    ]
    n_keys, similarity = compare_fingerprints(spark, lexicon, variants)
    assert set(n_keys) == {5}
    assert set(similarity) == {1}


def test_random_subset_keys_usually_match_after_removing_a_lexicon_term(spark, lexicon):
    removed_terms = [
        next(word for word in words if word in LEXICON) for words in CORPUS
    ]
    n_keys, similarity = compare_fingerprints(
        spark,
        lexicon,
        [set(words) - {word} for words, word in zip(CORPUS, removed_terms)],
    )
    assert n_keys.max() < 5
    assert np.mean(n_keys > 0) == pytest.approx(1 - 0.75**4, abs=0.1)
    assert similarity.mean() > 0.95 and similarity.max() < 1


def test_similarity_approximates_jaccard_index(spark, lexicon):
    half_overlaps = [
        words[:77] + other[77:] for words, other in zip(CORPUS[:100], CORPUS[100:])
    ]
    n_keys, similarity = compare_fingerprints(
        spark, lexicon, half_overlaps + CORPUS[:100]
    )
    assert set(n_keys) == {0}
    assert similarity[:100].mean() == pytest.approx(1 / 3, abs=0.08)
    assert similarity[100:].mean() < 0.05


@pytest.mark.parametrize("n_edits", [0, 8])
def test_detects_near_duplicates_making_up_a_third_of_the_corpus(spark, n_edits):
    original = ["the", *generate_words(500, 150)]
    duplicates = [
        original[: n + 1]
        + generate_words(600 + n, n_edits)
        + original[n + 1 + n_edits :]
        for n in range(100)
    ]
    skewed_lexicon = build_lexicon(
        documents(spark, enumerate(map(" ".join, CORPUS + duplicates)))
    )
    uppercased = [word.upper() for word in original[1:]]
    edited = [[*original[:n], "unheard", *original[n + 1 :]] for n in range(1, 101)]
    half_overlaps = [
        random.Random(n).sample(original, 76) + CORPUS[n][77:] for n in range(50)
    ]
    n_keys, similarity = compare_fingerprints(
        spark,
        skewed_lexicon,
        [uppercased, *edited, *half_overlaps, *CORPUS[:50]],
        [original] * 201,
    )
    assert (n_keys[0], similarity[0]) == (5, 1)
    assert np.mean(n_keys[1:101] > 0) == pytest.approx(1 - 0.75**4, abs=0.1)
    assert similarity[1:101].mean() > 0.95
    assert similarity[101:151].mean() == pytest.approx(1 / 3, abs=0.1)
    assert set(n_keys[101:]) == {0} and similarity[151:].mean() < 0.05


def test_out_of_vocabulary_texts_fall_back_to_all_terms(spark, lexicon):
    oov_texts = [[f"rare{n}x{position}" for position in range(60)] for n in range(50)]
    variants = (
        [[word.upper() for word in words] for words in oov_texts]
        + [words[1:] for words in oov_texts]
        + oov_texts[::-1]
    )
    n_keys, similarity = compare_fingerprints(spark, lexicon, variants, oov_texts * 3)
    assert set(n_keys[:50]) == {5} and set(similarity[:50]) == {1}
    assert np.mean(n_keys[50:100] > 0) > 0.5 and similarity[50:100].mean() > 0.9
    assert set(n_keys[100:]) == {0} and similarity[100:].mean() < 0.05


def test_handles_edge_case_rows_without_python_udfs(spark, lexicon):
    rows = make_edge_case_rows() + [
        (60, text(1, 30_000)),
        (61, "unheard"),
        (62, "unseen"),
        (63, "the " * 50_000 + text(6, 300)),
    ]
    result_df = fingerprint_texts(
        documents(spark, rows).withColumn("fingerprint", lit(0)), lexicon
    )
    assert result_df.columns == ["doc_id", *CONFLICTING_COLUMNS, "fingerprint"]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    output_rows = result_df.collect()
    fingerprints = {row.doc_id: row.fingerprint for row in output_rows}
    assert Counter(row.doc_id for row in output_rows) == Counter(
        doc_id for doc_id, _ in set(rows)
    )
    assert (fingerprints[0], fingerprints[50], fingerprints[-3]) == (
        fingerprints[1],
        fingerprints[60],
        fingerprints[63],
    )
    assert fingerprints[61] != fingerprints[62]

    empty_df = documents(spark, [])
    assert fingerprint_texts(empty_df, build_lexicon(empty_df)).collect() == []


def test_lexicon_terms_are_filtered_before_aggregation(spark, lexicon, setting):
    setting("spark.sql.adaptive.enabled", "false")
    texts = [" ".join(word for word in words if word in LEXICON) for words in CORPUS]
    assert count_aggregation_input_rows(
        fingerprint_texts(documents(spark, enumerate(texts)), lexicon)
    ) == len(texts)


def test_marked_stop_terms_are_filtered_before_aggregation(
    spark, marked_lexicon, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    result_df = fingerprint_texts(
        documents(spark, [(1, f"{min(LEXICON)} the unheard unseen")]), marked_lexicon
    )
    assert count_aggregation_input_rows(result_df) == 3


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 1000])
def test_marking_stop_terms_preserves_fingerprints(
    spark, lexicon, marked_lexicon, monkeypatch, broadcast_bytes
):
    assert_rows(marked_lexicon.where("NOT is_stop").select("term"), lexicon.collect())
    short_rows = [
        (70 + n, " ".join(["unheard", *sorted(LEXICON)[:n], "the"])) for n in range(8)
    ]
    duplicate_id_rows = [
        (None, None),
        (None, None),
        (None, "the"),
        (80, ""),
        (80, text(2, 40)),
        (80, text(2, 40)),
    ]
    docs_df = documents(spark, make_edge_case_rows() + short_rows + duplicate_id_rows)
    expected = (
        fingerprint_texts(docs_df, lexicon).select("doc_id", "fingerprint").collect()
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert_rows(
        fingerprint_texts(docs_df, marked_lexicon).select("doc_id", "fingerprint"),
        expected,
    )
