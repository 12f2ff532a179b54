"""Test retrieval against exhaustive BM25 and detection of injected leaks. The questions and answers are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from munipanel.llm.bm25 import BlockMaxIndex, CollectionStats, Postings
from munipanel.llm.decontamination import (
    split_question_answer,
    flag_benchmark_contamination,
    drop_contaminated,
    flag_contamination,
    build_leaks_column,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_words,
    read_sample_rows,
    text,
)
from tests.support import assert_rows, get_physical_plan, sample_dir, table

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_entries", [1, 4, 64])
def test_block_max_search_matches_exhaustive_bm25(block_entries):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(5, 40)) % 300 for _ in range(90)]
    queries = [rng.zipf(1.3, 100) % 400 for _ in range(150)]
    term_freqs = np.array([np.bincount(entry, minlength=400) for entry in entries])
    lengths = term_freqs.sum(axis=1)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    idf = np.log(1 + (90 - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf
        * term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * lengths / lengths.mean())[:, None])
    )
    expected_scores = np.array(
        [weights[:, np.unique(query)].sum(axis=1) for query in queries]
    )
    thresholds = 0.55 * weights.sum(axis=1)

    stats = CollectionStats(
        90, lengths.mean(), np.arange(400, dtype=np.uint64), doc_freqs
    )
    postings = Postings.of(np.concatenate(entries).astype(np.uint64), lengths, stats)
    index = BlockMaxIndex(postings, thresholds, block_entries)
    term_ids = index.term_numbers(np.concatenate(queries).astype(np.uint64))
    query_ids, entry_ids, scores = index.search(
        np.repeat(np.arange(150), 100)[term_ids >= 0], term_ids[term_ids >= 0]
    )
    assert 100 < len(query_ids) < expected_scores.size / 2
    assert sorted(zip(query_ids, entry_ids)) == sorted(
        zip(*np.nonzero(expected_scores >= thresholds))
    )
    assert scores == pytest.approx(expected_scores[query_ids, entry_ids], rel=1e-3)


def test_flags_leaks_at_any_position_without_false_positives(spark):
    question = text(10, 20)
    answer = text(11, 10)
    essay = text(12, 400)
    items = [
        (1, question, answer),
        (1, question, answer),
        (None, essay, None),
        (3, None, None),
        (4, "x", ""),
    ]
    edited_words = generate_words(10, 20)
    edited_words[9] = "changed"
    contaminated = {
        100: (
            f"{text(20, 20_000)} {question.upper()}? Answer: {answer}",
            (1, 1.0, 1.0),
        ),
        101: (f"{text(21, 120)} {question} {text(22, 50)}", (1, 1.0, 0.0)),
        102: (",\n".join([*edited_words, answer]), (1, 0.95, 1.0)),
        103: (f"{text(23, 33)} {essay}", (None, 1.0, 0.0)),
    }
    clean = [
        *make_edge_case_rows(),
        (104, " ".join(reversed(generate_words(10, 20) + generate_words(11, 10)))),
        (105, answer),
    ]
    docs_df = documents(
        spark,
        clean + [(doc_id, content) for doc_id, (content, _) in contaminated.items()],
    )
    flagged_df = flag_contamination(docs_df, table(spark, ITEMS_SCHEMA, items))
    assert "Exchange" not in get_physical_plan(flagged_df)
    expected = [
        (doc_id, True, 1, *leak_fields)
        for doc_id, (_, leak_fields) in contaminated.items()
    ]
    assert_rows(
        flagged_df.drop("score"),
        expected + [(doc_id, False, 0, None, None, None) for doc_id, _ in clean],
    )
    assert_rows(
        drop_contaminated(docs_df, table(spark, ITEMS_SCHEMA, items)),
        documents(spark, clean).collect(),
    )


def ngrams(terms, size):
    return [
        tuple(terms[start : start + size]) for start in range(len(terms) - size + 1)
    ]


def has_leaked(question, answer, document):
    """Apply the contamination rule in plain Python, without retrieval, as a reference implementation."""

    def count_matched_terms(terms):
        size = min(5, len(terms))
        doc_ngrams = set(ngrams(document, size))
        return len(
            {
                start + n
                for start, ngram in enumerate(ngrams(terms, size))
                if ngram in doc_ngrams
                for n in range(size)
            }
        )

    item_terms = question + answer
    question_overlap = count_matched_terms(question)
    overlap = question_overlap + count_matched_terms(answer)
    meets_threshold = max(
        question_overlap / max(len(question), 1), overlap / len(item_terms)
    ) >= 0.6 and overlap >= min(8, len(item_terms))
    return meets_threshold or not set(ngrams(item_terms, 13)).isdisjoint(
        ngrams(document, 13)
    )


@pytest.mark.parametrize("shard_bytes", [4000, 1 << 20])
def test_retrieval_finds_all_truncated_and_fragmented_leaks(spark, shard_bytes):
    rng = random.Random(0)

    def sample_words(count):
        return [f"w{int(3000 ** rng.random())}" for _ in range(count)]

    item_lengths = [
        (20, 10),
        (20, 40),
        (9, 30),
        (3, 3),
        (4, 12),
        (12, 1),
        (0, 15),
        (70, 20),
        (150, 75),
    ] * 4
    items = [
        (sample_words(question_len), sample_words(answer_len))
        for question_len, answer_len in item_lengths
    ]
    texts = []
    for question, answer in items:
        item_terms = question + answer
        fragmented = [
            term
            for start in range(0, len(question), 5)
            for term in question[start : start + 5] + ["x"] * 130
        ]
        truncated = [
            item_terms[: len(item_terms) // 2],
            question[: -(len(question) // 3)],
            item_terms[len(item_terms) // 3 :],
        ]
        for variant in (*truncated, fragmented, question + sample_words(140) + answer):
            texts.append(sample_words(rng.randrange(70)) + variant + sample_words(20))
    expected = {
        (n, m)
        for n, terms in enumerate(texts)
        for m, item in enumerate(items)
        if has_leaked(*item, terms)
    }

    benchmark_df = table(
        spark, ITEMS_SCHEMA, [(n, *map(" ".join, item)) for n, item in enumerate(items)]
    )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    leak_rows = docs_df.select(
        "doc_id", build_leaks_column(benchmark_df, shard_bytes=shard_bytes)
    ).collect()
    actual = {(doc_id, leak.item_id) for doc_id, leaks in leak_rows for leak in leaks}
    assert len(actual) == len(expected) > 100
    assert actual == expected


def test_flags_single_13_gram_match_at_any_item_offset(spark):
    item_terms = [f"term{n}" for n in range(400)]
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(1, " ".join(item_terms[:267]), " ".join(item_terms[267:]))],
    )
    rows = [
        (size, f"{text(1, 60)} {' '.join(ngram)} {text(2, 9)}")
        for size in (12, 13)
        for ngram in ngrams(item_terms, size)
    ]
    contaminated_df = flag_contamination(documents(spark, rows), benchmark_df).filter(
        "contaminated"
    )
    assert Counter(row.doc_id for row in contaminated_df.collect()) == {13: 388}


def test_searches_every_benchmark_shard(spark):
    benchmark_df = table(
        spark, ITEMS_SCHEMA, [(n, text(n, 20), text(-n - 100, 5)) for n in range(12)]
    )
    docs_df = documents(spark, [(0, " ".join(text(n, 20) for n in range(12)))])
    (leaks,) = docs_df.select(
        build_leaks_column(benchmark_df, shard_bytes=1000)
    ).first()
    assert sorted(leak.item_id for leak in leaks) == list(range(12))


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_scores_use_global_statistics_regardless_of_sharding(spark, shard_bytes):
    items = [
        generate_words(0, n % 7) + generate_words(100 + n, 10 + n) for n in range(40)
    ]
    items.append(items[5])
    doc_freqs = Counter(term for terms in items for term in set(terms))
    mean_length = sum(map(len, items)) / len(items)

    def compute_bm25(terms):
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) / mean_length)
        idf = {
            term: np.log(
                1 + (len(items) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in terms
        }
        return sum(
            idf[term] * n * 2.2 / (n + length_norm)
            for term, n in Counter(terms).items()
        )

    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(n, " ".join(terms), None) for n, terms in enumerate(items)],
    )
    docs_df = documents(
        spark, [(-1, "z" * (1 << 20)), *((n, " ".join(items[n])) for n in range(40))]
    )
    leaks_by_doc = dict(
        docs_df.select(
            "doc_id", build_leaks_column(benchmark_df, shard_bytes=shard_bytes)
        ).collect()
    )
    assert leaks_by_doc.pop(-1) == [] and len(leaks_by_doc) == 40
    for n, leaks in leaks_by_doc.items():
        assert [leak.item_id for leak in leaks] == ([5, 40] if n == 5 else [n])
        assert leaks[0].score == pytest.approx(compute_bm25(items[n]), rel=1e-4)


def test_empty_tables(spark):
    assert flag_contamination(
        documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, text(1, 9), "")])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, None)]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


def test_splits_item_text_into_question_and_answer(spark):
    items_df = table(
        spark,
        "item_id long, text string",
        [(1, "Who?\nWhy? So."), (2, "a b  c d e f g"), (3, None)],
    )
    assert_rows(
        split_question_answer(items_df),
        [(1, "Who?\nWhy?", " So."), (2, "a b c d e", "f g"), (3, "", "")],
    )


def test_flags_only_sample_documents_containing_a_benchmark_item(spark):
    items = [item["text"].lower() for item in read_sample_rows("benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"].lower() for item in items))
        for row in read_sample_rows("documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        flag_benchmark_contamination(spark, sample_dir("sf0.01")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
