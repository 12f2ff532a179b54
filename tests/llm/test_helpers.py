"""Test word splitting, tokenization, skewed joins and connected components against plain Python references."""

import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from munipanel.llm import joins
from munipanel.llm.components import find_connected_components
from munipanel.llm.tasks import iter_slices
from munipanel.llm.tokenizing import Encoder, get_tokenizer_path
from munipanel.llm.words import split_terms, split_words
from munipanel.scratch import stage_to_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, get_reference_token_ids
from tests.support import assert_rows, get_physical_plan, table


def decode_words(words):
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab\0ñ😀 \t\n\x1f\u00a0", max_size=40), min_size=1))
def test_words_are_split_on_ascii_whitespace_and_hashed_by_bytes(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert decode_words(words) == sum(expected, [])
    assert (
        len(set(decode_words(words)))
        == len(set(words.hashes()))
        == len(set(zip(decode_words(words), words.hashes())))
    )


def test_split_terms_lowercases_and_strips_punctuation():
    assert decode_words(split_terms(pa.array(["¿QUÉ “año”—2024?"]))) == [
        "qué",
        "año",
        "2024",
    ]


def test_slices_respect_max_bytes_without_splitting_texts():
    slices = iter_slices(pa.array(["aa", "bb", "c" * 9, "", "d"]), max_bytes=4)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5)]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    rng = random.Random(0)
    characters = (
        "aZé1Σ😀.,'!   \n\t\r\x1c\x85\u00a0\u0301\u1680\u2003\u2028\u205f\u3000"
    )
    fragments = [*characters, "'s", "the", "<|endoftext|>"]
    encoder = Encoder(get_tokenizer_path(vocabulary), remembered_words=500)
    assert encoder.by_word
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
        ] + EDGE_CASE_TEXTS[1:]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == get_reference_token_ids(vocabulary, texts)
    assert [
        array.tolist() for array in encoder.encode(pa.array(["", ""]), end_id=7)
    ] == [[7, 7], [0, 1, 2]]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = Encoder(str(tmp_path / "prefixed.json"))
    assert not encoder.by_word
    assert (
        encoder.encode(pa.array(["one,\ntwo"]))[0].tolist()
        == tokenizer.encode("one,\ntwo").ids
    )


def test_hot_keys_bypass_shuffle_without_dropping_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id < 2400, id % 3, id div 2) AS key"
    )
    result_df = joins.with_group_aggregates(
        skewed_df, ["key"], {"first": F.min("id")}, "n_rows > 1"
    )
    assert "LeftAnti" in get_physical_plan(result_df)
    assert_rows(
        result_df.select("id", "first"),
        [(n, n % 3 if n < 2400 else n - n % 2) for n in range(3000)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions_and_preserves_rows(
    spark, setting, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "string(id) AS value")
    joined_df = joins.SaltedKeys(skewed_df, ["key"]).join(
        skewed_df, lookup_df, xxhash64("id"), how
    )
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    rows_per_partition = Counter(
        row.task
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 0
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_connected_components_are_merged_across_partitions(spark):
    path_nodes = random.Random(1).sample(range(12), 12)
    edges = [
        *pairwise(path_nodes),
        *((100, leaf) for leaf in range(90, 100)),
        (200, 201),
        (201, 200),
        (7, 7),
    ]
    random.Random(2).shuffle(edges)
    components_df = find_connected_components(
        stage_to_parquet(table(spark, "node long, other long", edges)),
        links_per_task=10,
    )
    assert_rows(
        components_df,
        [
            *((n, 0) for n in range(1, 12)),
            *((n, 90) for n in range(91, 101)),
            (201, 200),
        ],
    )
