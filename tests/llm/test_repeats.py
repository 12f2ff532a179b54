"""Test passage deduplication against a brute-force comparison of all sliding windows."""

import math
import random
import re

import numpy as np
import pytest

from munipanel.definitions import load_sql_definition
from munipanel.llm import joins, repeats
from munipanel.llm.arrays import mix64, find_run_offsets
from munipanel.llm.recompression import find_window_anchors
from tests.llm.corpus import documents, make_edge_case_rows, text
from tests.support import assert_matches_sql, sample_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    tokenized = [
        (math.inf if doc_id is None else doc_id, WORD.findall(content or ""))
        for doc_id, content in rows
    ]
    min_rank = {}
    for rank, words in sorted(tokenized):
        for start in range(len(words) - window + 1):
            min_rank.setdefault(tuple(words[start : start + window]), rank)
    for (doc_id, _), (rank, words) in zip(rows, tokenized):
        starts = (
            n
            for n in range(len(words) - window + 1)
            if min_rank[tuple(words[n : n + window])] < rank
        )
        removed = {pos for start in starts for pos in range(start, start + window)}
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def assert_equals_brute_force(result_rows, input_rows, window):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, WORD.findall(row.text or ""))
        for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(brute_force(input_rows, window), key=str)


@pytest.mark.parametrize("alphabet", [1, 2, 3, 20, 10_000])
@pytest.mark.parametrize("window", [7, 50])
def test_identical_windows_share_anchor_regardless_of_context(alphabet, window):
    rng = random.Random(alphabet)
    words = []
    for _ in range(300):
        start = rng.randrange(len(words) + 1)
        words += rng.choices(range(alphabet), k=rng.randrange(1, 12)) * rng.choice(
            [1, 1, 1, 2, 9]
        )
        words += words[start : start + rng.randrange(120)]
    anchors = find_window_anchors(mix64(np.array(words, np.uint64) + 1), window)
    seen = {}
    for start in range(len(words) - window + 1):
        assert (
            seen.setdefault(tuple(words[start : start + window]), anchors[start])
            == anchors[start]
        )
    assert len(seen) < 0.9 * len(words)


def test_many_consecutive_windows_share_an_anchor():
    assert (
        len(
            find_run_offsets(
                find_window_anchors(mix64(np.arange(1, 50_000, dtype=np.uint64)), 50)
            )
        )
        < 50_000 / 15
    )


def test_removes_only_later_duplicates_of_long_passages(spark):
    passage = text(10, 50)
    short_passage = text(11, 49)
    rows = [
        *make_edge_case_rows(),
        (100, f"{text(12, 80)} {passage} a {short_passage} b {passage}"),
        (
            101,
            "Keep\tthis:\n" + passage.replace(" ", " \n") + f"\n\nand  {short_passage}",
        ),
        (102, text(1, 30_000)),
        (103, "la " * 70),
        (104, "si " + "la " * 500 + "do"),
        (None, f"{text(2, 70)} {text(5, 60)}"),
    ]
    docs_df = documents(spark, rows)
    result_df = repeats.remove_repeats(docs_df.withColumn("n_words", docs_df.row))
    assert result_df.columns == [*docs_df.columns, "n_words", "n_removed", "removed"]
    result_rows = result_df.collect()
    assert_equals_brute_force(result_rows, rows, 50)
    by_id = {row.doc_id: row for row in result_rows}
    assert (by_id[101].text, by_id[101].removed) == (
        f"Keep\tthis:\nand  {short_passage}",
        [(2, 50)],
    )
    assert all(
        (row.doc_id, row.text) in rows and row.spans == "extra"
        for row in result_rows
        if not row.n_removed
    )


def test_removes_overlapping_repeats_with_large_table_plan(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(repeats, "BROADCAST_DOCUMENTS", 0)
    rng = random.Random(3)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(80)
    ]
    rows += [rows[0], (None, rows[1][1]), (-1, rows[2][1] + " b a")] * 15
    assert_equals_brute_force(
        repeats.remove_repeats(documents(spark, rows), window=14).collect(), rows, 14
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).collect() == []


def test_sample_matches_sql_definition(spark):
    data_dir = sample_dir("sf0.001")
    assert_matches_sql(
        repeats.repeated_passages(spark, data_dir),
        load_sql_definition("repeated_passages"),
        data_dir,
    )
