"""BM25 inverted index that uses block-max WAND to retrieve all entries meeting a fixed score threshold.

The search follows Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011), with the
aligned blocks of Dimopoulos et al., "Optimizing top-k document retrieval strategies for block-max indexes" (2013).
Each step is vectorized across all queries in a batch, so it takes only a few array operations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from munipanel.llm.arrays import (
    expand_group_indices,
    sizes_to_offsets,
    find_run_offsets,
    count_unique_values,
)
from munipanel.llm.tasks import batch_by_size

BM25_K1 = 1.2
BM25_B = 0.75
ENTRIES_PER_BLOCK = 4
# Weights are quantized to integer multiples of 1 / SCALED_THRESHOLD, so sums are exact in any order.
SCALED_THRESHOLD = 1 << 20

_LOW_32_MASK = (1 << 32) - 1
_BLOCKS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class CollectionStats:
    """Statistics for the full collection, of which an index may cover a subset.

    `holders` is the document frequency of each term in `terms`, which is sorted ascending.
    """

    n_entries: int
    mean_length: float
    terms: np.ndarray
    holders: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term. All terms must be in `self.terms`."""
        doc_freq = self.holders[np.searchsorted(self.terms, terms)]
        return np.log1p((self.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))


@dataclass(frozen=True)
class Postings:
    """BM25 weights for each distinct (term, entry) pair, sorted by term and then by entry.

    `at_place` maps each input token, in its original order, to its posting index.
    """

    vocabulary: np.ndarray
    term: np.ndarray
    entry: np.ndarray
    weight: np.ndarray
    at_place: np.ndarray

    @classmethod
    def of(
        cls, term_hashes: np.ndarray, lengths: np.ndarray, stats: CollectionStats
    ) -> "Postings":
        """Build postings from the entries' concatenated term hashes and lengths. Entries must be non-empty."""
        vocabulary, terms = np.unique(term_hashes, return_inverse=True)
        entries, _ = expand_group_indices(lengths)
        keys, posting_idx, term_freq = np.unique(
            terms << 32 | entries, return_inverse=True, return_counts=True
        )
        term_ids = keys >> 32
        entry_ids = keys & _LOW_32_MASK
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * lengths[entry_ids] / stats.mean_length
        )
        weights = (
            stats.rarity(vocabulary)[term_ids]
            * term_freq
            * (BM25_K1 + 1)
            / (term_freq + length_norm)
        )
        return cls(vocabulary, term_ids, entry_ids, weights, posting_idx)


class BlockMaxIndex:
    """Posting lists split into blocks aligned on the same entry ranges, with a maximum weight per block.

    `bars` holds each entry's retrieval score threshold. Weights are normalized by that threshold, scaled and
    rounded up, so `SCALED_THRESHOLD` applies to all entries.
    """

    def __init__(
        self,
        postings: Postings,
        thresholds: np.ndarray,
        block_size: int = ENTRIES_PER_BLOCK,
    ):
        self.vocabulary = postings.vocabulary
        self.bars = thresholds
        self._entry = postings.entry
        self._weight = np.ceil(
            SCALED_THRESHOLD * postings.weight / thresholds[postings.entry]
        )

        self._n_ranges = -(-len(thresholds) // block_size)
        self._block_start = find_run_offsets(
            postings.term << 32 | postings.entry // block_size
        )
        self._block, _ = expand_group_indices(np.diff(self._block_start))
        self._block_range = postings.entry[self._block_start[:-1]] // block_size
        self._block_max = np.maximum.reduceat(self._weight, self._block_start[:-1])
        self._first_block = find_run_offsets(postings.term[self._block_start[:-1]])
        self._key = self._block << 32 | self._entry

        # A cursor stores its posting's rank in entry order, so sorting cursors orders them by entry.
        self._posting = np.argsort(self._entry, kind="stable")
        self._rank = np.argsort(self._posting)
        self._first_rank = sizes_to_offsets(np.bincount(self._entry))

    def term_numbers(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return each term's vocabulary index, or -1 for out-of-vocabulary terms."""
        return (
            pc.index_in(pa.array(term_hashes), pa.array(self.vocabulary))
            .fill_null(-1)
            .to_numpy()
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query IDs, entry IDs and BM25 scores for entries that meet their threshold.

        Duplicate query terms count once.
        """
        hits = [np.empty((3, 0), np.int64)]
        for cursor_batch in batch_by_size(
            self._live_cursors(query_ids, term_ids), len, _BLOCKS_PER_BATCH
        ):
            cursors = np.sort(np.concatenate(cursor_batch))
            while len(cursors):
                cursors, step_hits = self._step(cursors)
                hits.append(step_hits)
        search_ids, entry_ids, scaled_scores = np.concatenate(hits, axis=1)
        return (
            search_ids // self._n_ranges,
            entry_ids,
            scaled_scores / SCALED_THRESHOLD * self.bars[entry_ids],
        )

    def _live_cursors(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield cursors for each (query, entry range) search, pruning those whose block maxima sum below the threshold."""
        pairs, _ = count_unique_values(query_ids << 32 | term_ids)
        query_ids = pairs >> 32
        first_block = self._first_block[pairs & _LOW_32_MASK]
        n_blocks = self._first_block[(pairs & _LOW_32_MASK) + 1] - first_block
        block_offsets = sizes_to_offsets(n_blocks)
        query_offsets = find_run_offsets(query_ids)
        for start, stop in pairwise(
            query_offsets[
                find_run_offsets(block_offsets[query_offsets[:-1]] // _BLOCKS_PER_BATCH)
            ]
        ):
            batch = slice(start, stop)
            block_ids = np.repeat(
                first_block[batch] - block_offsets[batch], n_blocks[batch]
            ) + np.arange(block_offsets[start], block_offsets[stop])
            search_ids = (
                np.repeat(
                    (query_ids[batch] - query_ids[start]) * self._n_ranges,
                    n_blocks[batch],
                )
                + self._block_range[block_ids]
            )
            active = np.flatnonzero(
                (
                    np.bincount(search_ids, self._block_max[block_ids])
                    >= SCALED_THRESHOLD
                )[search_ids]
            )
            yield (
                search_ids[active] + query_ids[start] * self._n_ranges
            ) << 32 | self._rank[self._block_start[block_ids[active]]]

    def _step(self, cursors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score each search's pivot and advance the cursors past it.

        The pivot is the first entry at which the cumulative block maxima reach the threshold.
        """
        posting_idx = self._posting[cursors & _LOW_32_MASK]
        search_offsets = find_run_offsets(cursors >> 32)
        block_max_cumsum = sizes_to_offsets(self._block_max[self._block[posting_idx]])
        pivot_cursor = (
            np.searchsorted(
                block_max_cumsum,
                block_max_cumsum[search_offsets[:-1]] + SCALED_THRESHOLD,
            )
            - 1
        )
        has_pivot = pivot_cursor < search_offsets[1:]
        first_cursor = search_offsets[:-1][has_pivot]
        search_ids = cursors[first_cursor] >> 32
        pivot = self._entry[posting_idx[pivot_cursor[has_pivot]]]

        group_idx, position = expand_group_indices(
            np.searchsorted(cursors, search_ids << 32 | self._first_rank[pivot + 1])
            - first_cursor
        )
        advance_idx = first_cursor[group_idx] + position
        block_ids = self._block[posting_idx[advance_idx]]
        pivot_key = block_ids << 32 | pivot[group_idx]
        next_posting = np.searchsorted(self._key, pivot_key, "right")
        scores = np.bincount(
            group_idx,
            self._weight[next_posting - 1] * (self._key[next_posting - 1] == pivot_key),
            len(search_ids),
        )

        cursors[advance_idx] = search_ids[group_idx] << 32 | self._rank.take(
            next_posting, mode="clip"
        )
        is_active = np.repeat(has_pivot, np.diff(search_offsets))
        is_active[advance_idx] = next_posting < self._block_start[block_ids + 1]
        return (
            np.sort(cursors[is_active]),
            np.stack([search_ids, pivot, scores.astype(np.int64)])[
                :, scores >= SCALED_THRESHOLD
            ],
        )
