"""Detect training documents that contain benchmark items.

Spark computes term statistics over the whole benchmark. Tasks use them to index the items in size-bounded shards,
which are written to shared storage. Each document then becomes a BM25 query against each shard, built from all of
its passages that appear verbatim in that shard. Retrieved candidates are verified by the document's n-gram overlap
with the item's question and answer. The corpus is scanned once and never shuffled.
"""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from munipanel.executors import create_file, open_file
from munipanel.llm.arrays import (
    expand_group_indices,
    build_list_array,
    sizes_to_offsets,
    build_struct_array,
)
from munipanel.llm.bm25 import BlockMaxIndex, CollectionStats, Postings
from munipanel.llm.tables import MAX_DOC_ID, read_table, sanitize_text
from munipanel.llm.tasks import iter_slices, make_text_udf
from munipanel.llm.words import Words, hash_ngrams, split_terms
from munipanel.scratch import new_scratch_path, stage_to_parquet
from munipanel.sources.storage import Storage

SHARD_BYTES = 1 << 20

_MAX_CACHED_SHARDS = 16
_ENTRIES_TYPE = "array<struct<length long, terms array<long>>>"
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection. Terms are case-insensitive sequences of letters and digits.

    Items are indexed in entries of at most `entry_terms` terms. An entry's retrieval threshold is the lowest BM25
    score a leak could give it, so retrieval has no false negatives. The reported score is the maximum over the item's
    entries and the document's windows. Windows are twice `entry_terms` long and overlap by half, so a copy of an
    entry always fits within one.

    The overlap of a question or answer is the fraction of its terms covered by n-grams of size `gram` that also
    appear in the document; a shorter question or answer must match in full. A retrieved item has leaked if its
    question, or the item as a whole, reaches `min_overlap`, and at least `min_terms` of its terms (or all) are shared.
    It has also leaked if the document contains `long_run` of its terms consecutively, regardless of overlap.
    """

    entry_terms: int = 64
    gram: int = 5
    min_overlap: float = 0.6
    min_terms: int = 8
    long_run: int = 13

    def entries(
        self, item_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split items evenly into entries, and return each entry's item index, position in the item and length."""
        n_entries = -(-item_lengths // self.entry_terms)
        item_idx, position = expand_group_indices(n_entries)
        return (
            item_idx,
            position,
            (item_lengths[item_idx] + position) // n_entries[item_idx],
        )


class ItemShard:
    """A shard of benchmark items, holding their term hashes and a BM25 index of their entries."""

    def __init__(self, items: pa.RecordBatch, stats: CollectionStats, rule: LeakRule):
        terms = split_terms(items["text"])
        self._item_ids = items["item_id"].to_pylist()
        self._question_terms = split_terms(items["question"]).counts
        self._hashes = terms.hashes()
        self._offsets = terms.offsets
        self._rule = rule
        self._item, _, lengths = rule.entries(terms.counts)
        self._entry_offsets = sizes_to_offsets(lengths)
        postings = Postings.of(self._hashes, lengths, stats)
        self._weights = postings.weight[postings.at_place]
        self._runs = self._list_runs()
        self._index = BlockMaxIndex(postings, self._bars(postings))

    def leaks(self, terms: Words, hashes: np.ndarray) -> Iterator[tuple[int, dict]]:
        """Yield the document index and leak metrics for each item that has leaked into one of the documents."""
        for doc_idx, item_idx in self._retrieve(terms, hashes):
            doc_terms = hashes[terms.offsets[doc_idx] : terms.offsets[doc_idx + 1]]
            item_terms = self._hashes[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ]
            question_len = self._question_terms[item_idx]
            question_matches = _count_shared_terms(
                item_terms[:question_len], doc_terms, self._rule.gram
            )
            answer_matches = _count_shared_terms(
                item_terms[question_len:], doc_terms, self._rule.gram
            )
            question_overlap = question_matches / max(question_len, 1)
            n_shared = question_matches + answer_matches
            overlap = max(question_overlap, n_shared / len(item_terms))
            meets_threshold = overlap >= self._rule.min_overlap and n_shared >= min(
                self._rule.min_terms, len(item_terms)
            )
            if meets_threshold or (
                len(item_terms) >= self._rule.long_run
                and _count_shared_terms(item_terms, doc_terms, self._rule.long_run)
            ):
                yield doc_idx, {
                    "item_id": self._item_ids[item_idx],
                    "score": self._score(item_idx, doc_terms),
                    "question_overlap": question_overlap,
                    "answer_overlap": answer_matches
                    / max(len(item_terms) - question_len, 1),
                }

    def _list_runs(self) -> dict[int, np.ndarray]:
        """Return the hashes of all n-grams that verification can match, keyed by n-gram size."""
        max_size = min(self._rule.gram, self._rule.long_run)
        starts = np.concatenate(
            [self._offsets[:-1], self._offsets[:-1] + self._question_terms]
        )
        sizes = np.concatenate(
            [self._question_terms, np.diff(self._offsets) - self._question_terms]
        )
        ngrams = {
            size: hash_ngrams(self._hashes, size)[starts[sizes == size]]
            for size in range(1, max_size)
        }
        ngrams[max_size] = hash_ngrams(self._hashes, max_size)
        return {
            size: np.unique(hashes) for size, hashes in ngrams.items() if len(hashes)
        }

    def _bars(self, postings: Postings) -> np.ndarray:
        """Compute per-entry score thresholds such that any leaked item meets the threshold of one of its entries.

        A match that covers `min_overlap` of a question or item covers at least that fraction of its terms in some
        entry, in the worst case the lowest-weighted ones. A `long_run` match counts toward the entry containing its
        midpoint. The weight of a term repeated within an entry is split across its occurrences.
        """
        entry_idx = postings.entry[postings.at_place]
        weights = self._weights / np.bincount(postings.at_place)[postings.at_place]
        item_idx, position = expand_group_indices(np.diff(self._offsets))
        sort_order = np.lexsort((weights, entry_idx))
        thresholds = np.full(len(self._item), np.inf)
        for indices in (
            sort_order,
            sort_order[(position < self._question_terms[item_idx])[sort_order]],
        ):
            sizes = np.bincount(entry_idx[indices], minlength=len(thresholds))
            group_idx, rank = expand_group_indices(sizes)
            is_required = (rank == 0) | (
                rank / sizes[group_idx] < self._rule.min_overlap
            )
            np.minimum(
                thresholds,
                np.bincount(group_idx, weights[indices] * is_required, len(thresholds)),
                out=thresholds,
                where=sizes > 0,
            )

        starts = np.flatnonzero(
            position + self._rule.long_run <= np.diff(self._offsets)[item_idx]
        )
        middle_entry = entry_idx[starts + self._rule.long_run // 2]
        scores = np.zeros(len(starts))
        for offset in range(self._rule.long_run):
            scores += weights[starts + offset] * (
                entry_idx[starts + offset] == middle_entry
            )
        np.minimum.at(thresholds, middle_entry, scores)
        return thresholds

    def _retrieve(self, terms: Words, hashes: np.ndarray) -> list[tuple[int, int]]:
        """Return candidate (document index, item index) pairs.

        Verification only counts terms in shared n-grams, however far apart they are, so those terms form the query.
        """
        in_query = np.zeros(len(hashes), bool)
        for size, ngrams in self._runs.items():
            is_shared = pc.is_in(
                pa.array(hash_ngrams(hashes, size)), pa.array(ngrams)
            ).to_numpy(zero_copy_only=False)
            for offset in range(size):
                in_query[offset : offset + len(is_shared)] |= is_shared
        term_ids = self._index.term_numbers(hashes[in_query])
        doc_idx, entry_idx, _ = self._index.search(
            terms.owners[in_query][term_ids >= 0], term_ids[term_ids >= 0]
        )
        return sorted(set(zip(doc_idx.tolist(), self._item[entry_idx].tolist())))

    def _score(self, item_idx: int, doc_terms: np.ndarray) -> float:
        """Return the maximum BM25 score over the item's entries and the document's windows."""
        max_score = 0.0
        for entry_idx in range(*np.searchsorted(self._item, [item_idx, item_idx + 1])):
            span = slice(*self._entry_offsets[entry_idx : entry_idx + 2])
            terms, first_idx = np.unique(self._hashes[span], return_index=True)
            term_ids = np.searchsorted(terms, doc_terms)
            match_positions = np.flatnonzero(
                terms.take(term_ids, mode="clip") == doc_terms
            )
            has_term = np.zeros(
                (len(doc_terms) // self._rule.entry_terms + 2, len(terms)), bool
            )
            has_term[
                match_positions // self._rule.entry_terms, term_ids[match_positions]
            ] = True
            max_score = max(
                max_score,
                float(
                    ((has_term[:-1] | has_term[1:]) * self._weights[span][first_idx])
                    .sum(axis=1)
                    .max()
                ),
            )
        return max_score


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`.

    The question ends at the last question mark. An item without one is treated as a completion task, with the
    last third of its words as the answer.
    """
    parsed = items.select("item_id", sanitize_text().alias("text")).select(
        "*",
        regexp_extract("text", r"(?s)^.*\?", 0).alias("asked"),
        regexp_extract_all("text", lit(r"\S+"), 0).alias("words"),
    )
    prompt_len = "size(words) - int(size(words) / 3)"
    return parsed.selectExpr(
        "item_id",
        f"if(asked = '', array_join(slice(words, 1, {prompt_len}), ' '), asked) AS question",
        f"if(asked = '', array_join(slice(words, {prompt_len} + 1, size(words)), ' '), substr(text, length(asked) + 1))"
        " AS answer",
    )


def build_leaks_column(
    items: DataFrame, rule: LeakRule = LeakRule(), shard_bytes: int = SHARD_BYTES
) -> Column:
    """Index items (`item_id`, `question`, `answer`) and return a column listing those found in a row's `text`.

    Each element holds the item id, BM25 score and overlaps, sorted by descending score and then by id. Null texts,
    questions and answers are treated as empty, and an empty part has an overlap of 0. Items with fewer than
    `rule.gram` terms are too short to indicate a leak and are ignored. Duplicate items count once, and a null
    `item_id` is reported as null. Shards are capped at about `shard_bytes` of items. IDF is computed over all items,
    so shard size does not affect the result.
    """
    shard_paths = _index_items(items, rule, shard_bytes)

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks(texts: pa.Array) -> pa.Array:
        return _find_leaks(texts, shard_paths)

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when the result is filtered.
    return find_leaks.asNondeterministic()(sanitize_text())


def flag_contamination(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return a contamination flag, leaked item count and best-match metrics for each input row.

    Each row is evaluated on its full text alone, so null and duplicate ids pass through. Null and empty texts are
    clean, as is every row if there are no items. Clean rows have null metrics.
    """
    with_leaks = documents.select(
        "doc_id", build_leaks_column(items, rule).alias("leaks")
    )
    best_matches = with_leaks.selectExpr(
        "doc_id", "size(leaks) AS n_items", "get(leaks, 0) AS best"
    )
    return best_matches.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "best.*"
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, keeping all columns."""
    return documents.where(F.size(build_leaks_column(items, rule)) == 0)


def flag_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with a flag for whether it contains a benchmark item."""
    items = split_question_answer(read_table(spark, data_dir, "benchmark"))
    return flag_contamination(read_table(spark, data_dir, "documents"), items)


def _index_items(items: DataFrame, rule: LeakRule, shard_bytes: int) -> list[str]:
    """Hash items into roughly shard-sized buckets, index each with global term statistics, and return shard paths."""
    spark = items.sparkSession
    sanitized = items.select(
        col("item_id").cast("long"),
        sanitize_text("question").alias("question"),
        concat_ws(" ", sanitize_text("question"), sanitize_text("answer")).alias(
            "text"
        ),
    )
    entries_udf = make_text_udf(
        spark, partial(_build_index_entries, rule=rule), _ENTRIES_TYPE
    )
    length = expr("aggregate(entries.length, 0L, (total, length) -> total + length)")
    staged = stage_to_parquet(
        sanitized.distinct()
        .withColumn("entries", entries_udf("text"))
        .where(length >= rule.gram)
    )
    n_bytes, n_entries, n_terms = staged.agg(
        *map(F.sum, (octet_length("text"), F.size("entries"), length))
    ).first()
    if not n_entries:
        return []

    bucket = pmod(
        xxhash64("item_id", "question", "text"), lit(n_bytes // shard_bytes + 1)
    )
    entries = staged.select(
        bucket.alias("group"), explode("entries.terms").alias("terms")
    )
    postings = entries.select("group", explode(array_distinct("terms")).alias("term"))
    counts = postings.groupBy("group", "term").count()
    # Window skew is bounded: even the most frequent term has only one row per bucket here.
    doc_freqs = counts.select(
        "group",
        "term",
        F.sum("count").over(Window.partitionBy("term")).alias("holders"),
    )
    write_shards = partial(
        _write_shards,
        collection_of=partial(CollectionStats, n_entries, n_terms / n_entries),
        folder=Storage(spark).uri(new_scratch_path(spark)),
        rule=rule,
        max_bytes=shard_bytes,
    )
    cogrouped = (
        staged.select(bucket.alias("group"), *sanitized.columns)
        .groupBy("group")
        .cogroup(doc_freqs.groupBy("group"))
    )
    return [
        row.file
        for row in cogrouped.applyInArrow(write_shards, "file string").collect()
    ]


def _build_index_entries(texts: pa.Array, rule: LeakRule) -> pa.Array:
    terms = split_terms(texts)
    item_idx, _, lengths = rule.entries(terms.counts)
    hashes = build_list_array(
        expand_group_indices(lengths)[0], len(lengths), terms.hashes().view(np.int64)
    )
    return build_list_array(
        item_idx, len(texts), build_struct_array(length=lengths, terms=hashes)
    )


def _write_shards(
    items: pa.Table,
    counts: pa.Table,
    collection_of: Callable[[np.ndarray, np.ndarray], CollectionStats],
    folder: str,
    rule: LeakRule,
    max_bytes: int,
) -> pa.Table:
    terms = counts["term"].to_numpy().view(np.uint64)
    sort_order = np.argsort(terms)
    stats = collection_of(terms[sort_order], counts["holders"].to_numpy()[sort_order])
    (batch,), shard_paths = items.combine_chunks().to_batches(), []
    for row_slice in iter_slices(batch["text"], max_bytes):
        shard_paths.append(f"{folder}/{uuid.uuid4().hex}.index")
        with create_file(shard_paths[-1]) as stream:
            stream.write(pickle.dumps(ItemShard(batch[row_slice], stats, rule)))
    return pa.table({"file": shard_paths})


@lru_cache(maxsize=_MAX_CACHED_SHARDS)
def _read_shard(path: str) -> ItemShard:
    with open_file(path) as stream:
        return pickle.loads(stream.read())


def _find_leaks(texts: pa.Array, shard_paths: Sequence[str]) -> pa.Array:
    """Find the leaks in each text, searching shards in cache-sized groups so that none is read twice per batch."""
    leaks_by_doc = [[] for _ in range(len(texts))]
    for start in range(0, len(shard_paths), _MAX_CACHED_SHARDS):
        for row_slice in iter_slices(texts):
            terms = split_terms(texts[row_slice])
            hashes = terms.hashes()
            for path in shard_paths[start : start + _MAX_CACHED_SHARDS]:
                for doc_idx, leak in _read_shard(path).leaks(terms, hashes):
                    leaks_by_doc[row_slice.start + doc_idx].append(leak)
    return pa.array(
        [sorted(leaks, key=_leak_sort_key) for leaks in leaks_by_doc], _LEAKS_TYPE
    )


def _leak_sort_key(leak: dict) -> tuple:
    item_id = MAX_DOC_ID if leak["item_id"] is None else leak["item_id"]
    return -leak["score"], item_id, -leak["question_overlap"], -leak["answer_overlap"]


def _count_shared_terms(
    item_terms: np.ndarray, doc_terms: np.ndarray, ngram_size: int
) -> int:
    """Count the terms of a question or answer that are covered by an n-gram shared with the document."""
    size = min(ngram_size, len(item_terms))
    if not 0 < size <= len(doc_terms):
        return 0
    item_ngrams = hash_ngrams(item_terms, size)
    doc_ngrams = np.sort(hash_ngrams(doc_terms, size))
    is_shared = (
        doc_ngrams.take(np.searchsorted(doc_ngrams, item_ngrams), mode="clip")
        == item_ngrams
    )
    return np.count_nonzero(np.convolve(is_shared, np.ones(size, bool)))
