"""Recompression of word sequences, after Jeż, "Recompression: a simple and powerful technique" (2016).

Each level first replaces every run of a repeated symbol with a new symbol, then partitions the symbols into left
and right sets and replaces every left-right pair. A symbol's name is a hash of its children, and one bit of that
hash determines its side. All tasks therefore assign the same names without sharing a dictionary, and identical
passages are parsed identically except near their boundaries.

To bound this boundary effect, each symbol tracks its context: the range of words that determined its creation. A
symbol is interior to a window if its context lies inside the window, in which case every identical window also
contains the symbol.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from munipanel.llm.arrays import combine_hashes, find_run_offsets

LEVELS = 9
# A symbol spanning this many words rarely recurs by chance, so longer symbols rank no higher as anchors.
MAX_ANCHOR_RANK_WORDS = 8

_NO_SYMBOL = np.uint64(0xF << 60)


class Symbols(NamedTuple):
    """Symbols stored as parallel arrays. Symbol `i` covers words `start[i]:end[i]` and has context `low[i]:high[i]`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))


def recompress(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the symbols created by each compression step over a sequence of word hashes."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    for level in range(LEVELS):
        symbols, merged_idx = _compress_runs(symbols, word_hashes)
        yield symbols.take(merged_idx)
        symbols, merged_idx = _compress_pairs(symbols, level)
        yield symbols.take(merged_idx)


def find_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the top-ranked interior symbol of the window starting at each word. Identical windows share an anchor.

    Symbols are ranked by longest span, capped at `MAX_ANCHOR_RANK_WORDS`, then by shortest context. A shorter
    context stays interior for longer, so many consecutive windows share an anchor. The context words are hashed
    into the anchor so that a short common phrase is not mistaken for a repeat. A window with no interior symbol,
    such as one inside a long run, falls back to its first word.
    """
    if len(word_hashes) < window:
        return word_hashes | _NO_SYMBOL
    symbols = Symbols(*map(np.concatenate, zip(*recompress(word_hashes))))
    first = np.maximum(symbols.high - window, 0)
    last = np.minimum(symbols.low, len(word_hashes) - window)
    interior = np.flatnonzero(first <= last)
    symbols = symbols.take(interior)
    first = first[interior]
    last = last[interior]
    length_penalty = np.maximum(
        MAX_ANCHOR_RANK_WORDS - (symbols.end - symbols.start), 0
    ).astype(np.uint64)
    context_len = np.minimum(symbols.high - symbols.low, 63).astype(np.uint64)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes)])
    rank_keys = (
        length_penalty << 60
        | context_len << 54
        | combine_hashes(
            symbols.name, prefix_sums[symbols.high] - prefix_sums[symbols.low]
        )
        >> 10
    )
    return np.minimum(
        _min_over_covering_ranges(first, last, rank_keys, len(word_hashes)),
        word_hashes | _NO_SYMBOL,
    )


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    bounds = find_run_offsets(symbols.name)
    first, last = bounds[:-1], bounds[1:] - 1
    name = symbols.name[first]
    start = symbols.start[first]
    end = symbols.end[last]
    merged_idx = np.flatnonzero(last > first)
    name[merged_idx] = combine_hashes(
        name[merged_idx], last[merged_idx] - first[merged_idx]
    )
    # One adjacent word usually proves that a run ends. Otherwise the context must include the whole adjacent symbol.
    may_extend_left = word_hashes.take(start - 1, mode="clip") == word_hashes.take(
        end - 1
    )
    may_extend_right = word_hashes.take(end, mode="clip") == word_hashes.take(start)
    low, high = _merge_contexts(
        symbols, first - may_extend_left, last + may_extend_right
    )
    return (
        Symbols(
            name, start, end, np.minimum(low, start - 1), np.maximum(high, end + 1)
        ),
        merged_idx,
    )


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    is_left = symbols.name & np.uint64(1 << level) == 0
    is_boundary = np.ones(len(is_left) + 1, bool)
    is_boundary[1:-1] = is_left[1:] | ~is_left[:-1]
    bounds = np.flatnonzero(is_boundary)
    first, last = bounds[:-1], bounds[1:] - 1
    name = symbols.name[first]
    merged_idx = np.flatnonzero(last > first)
    name[merged_idx] = combine_hashes(name[merged_idx], symbols.name[last[merged_idx]])
    # An unpaired symbol depends on the neighbour it could have paired with, so its context includes that neighbour.
    low, high = _merge_contexts(symbols, first - ~is_left[first], last + is_left[last])
    return Symbols(name, symbols.start[first], symbols.end[last], low, high), merged_idx


def _merge_contexts(
    symbols: Symbols, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined context of symbols `first` through `last`. Relies on `low` and `high` both being sorted."""
    return symbols.low.take(first, mode="clip"), symbols.high.take(last, mode="clip")


def _min_over_covering_ranges(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the minimum value among the ranges that cover it.

    Works like a sparse table in reverse: each range is split into two overlapping blocks of power-of-two length,
    and each block propagates its value down to its two halves.
    """
    minima = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    log2_lengths = np.frexp(last - first + 1)[1] - 1
    for exponent in range(log2_lengths.max(initial=0), -1, -1):
        block_size = 1 << exponent
        range_idx = np.flatnonzero(log2_lengths == exponent)
        minima[block_size:] = np.minimum(minima[block_size:], minima[:-block_size])
        np.minimum.at(minima, first[range_idx], values[range_idx])
        np.minimum.at(minima, last[range_idx] - block_size + 1, values[range_idx])
    return minima
