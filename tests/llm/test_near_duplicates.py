"""Test BagMinHash signatures against exact weighted Jaccard similarity, and clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from munipanel.llm import joins
from munipanel.llm.bagminhash import Bags, compute_signatures
from munipanel.llm.near_duplicates import cluster_duplicates, drop_near_duplicates
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_words,
    read_sample_rows,
    text,
)
from tests.support import assert_rows


def count_shingles(content):
    words = [word.decode() for word in (content or "").lower().encode().split()]
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_clusters(rows):
    bags = [count_shingles(content) for _, content in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if overlap and 9 * overlap >= 4 * (bags[a].total() + bags[b].total()):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), members in zip(rows, clusters):
        min_doc_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, min_doc_id, len(members), doc_id != min_doc_id


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ((1, 1, 1, 0), (0, 1, 1, 1)),
        ((3,), (4,)),
        ((1, 900, 37), (5, 600, 37)),
        ((2, 0), (0, 2)),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    def make_bags(weights):
        texts = [
            "".join(f"w{trial}x{n} " * weight for n, weight in enumerate(weights))
            for trial in range(400)
        ]
        return Bags.of(pa.array(texts), 1)

    exact = sum(map(min, first, second)) / sum(map(max, first, second))
    assert make_bags(first).similarity(make_bags(second)) == pytest.approx(exact)
    estimates = (
        compute_signatures(make_bags(first), 64)
        == compute_signatures(make_bags(second), 64)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(exact, abs=0.01)
    assert estimates.var() == pytest.approx(exact * (1 - exact) / 64, rel=0.25)


def test_signature_is_independent_of_batch():
    texts = ["", "one", "a b c d e " * 99, text(1, 9000)]
    unbatched = [
        compute_signatures(Bags.of(pa.array([content]), 5), 125)[0] for content in texts
    ]
    assert np.array_equal(
        compute_signatures(Bags.of(pa.array(texts), 5), 125), unbatched
    )


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_DIGESTS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    rng = random.Random(0)
    chain = [generate_words(10, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], rng, 3))
    variants = [
        apply_random_edits(generate_words(11, 200), rng, rng.randint(1, 6))
        for _ in range(60)
    ]
    boilerplate = [
        generate_words(12, 80) + generate_words(100 + n, n) for n in range(0, 60, 2)
    ]
    repeated = [generate_words(13, 10) * n_repeats for n_repeats in (10, 11, 30)]
    texts = [
        " ".join(words)
        for words in chain
        + variants
        + boilerplate
        + repeated
        + [generate_words(14, 20)] * 50
    ]
    texts += [
        text(14, 20).upper(),
        text(5, 60),
        *(row["text"] for row in read_sample_rows("documents", "sf0.001")),
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, start=100))
    assert_rows(cluster_duplicates(documents(spark, rows)), brute_force_clusters(rows))


def test_keeps_exactly_one_row_per_cluster(spark):
    originals = [
        (1, text(1, 99)),
        (2, None),
        (4, text(2, 9)),
        (4, text(3, 9)),
        (None, text(4, 9)),
    ]
    duplicates = [
        (1, text(1, 99)),
        (7, text(1, 98)),
        (None, text(1, 99)),
        (3, " "),
        (None, text(4, 9)),
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, duplicates + originals)),
        documents(spark, originals).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_duplicates(documents(spark, [])).collect() == []
