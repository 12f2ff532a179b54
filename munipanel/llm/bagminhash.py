"""Bags of word shingles and their BagMinHash signatures, based on Ertl, "BagMinHash" (2018).

Each unit of an element's weight has a rate-one Poisson process, seeded by the element, whose points are assigned
to random signature components. Each component stores its minimum arrival time. Two bags match on a component
exactly when the earliest point of their union belongs to a shared unit, so the collision probability equals
their weighted Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from munipanel.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    expand_group_indices,
    mix64,
    sizes_to_offsets,
    count_unique_values,
)
from munipanel.llm.tasks import MAX_SLICE_ROWS
from munipanel.llm.words import hash_ngrams, split_words

_OWNER_BITS = (MAX_SLICE_ROWS - 1).bit_length()
_POINTS_PER_DRAW = 4096


@dataclass(frozen=True)
class Bags:
    """Shingle counts for up to `MAX_SLICE_ROWS` texts. Each key packs a text index and a shingle hash."""

    n_texts: int
    key: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Bags":
        """Build a bag of lowercased word shingles per text. Texts shorter than one shingle are zero-padded."""
        words = split_words(pc.utf8_lower(texts))
        padded_lengths = np.maximum(words.counts, shingle_words)
        offsets = sizes_to_offsets(padded_lengths)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        text_idx, position = expand_group_indices(words.counts)
        padded_hashes[offsets[text_idx] + position] = words.hashes()
        text_idx, position = expand_group_indices(padded_lengths - shingle_words + 1)
        shingles = hash_ngrams(padded_hashes, shingle_words)[
            offsets[text_idx] + position
        ]
        return cls(
            len(texts),
            *count_unique_values(
                text_idx.astype(np.uint64) << (64 - _OWNER_BITS)
                | shingles >> _OWNER_BITS
            )
        )

    @property
    def owner(self) -> np.ndarray:
        return (self.key >> (64 - _OWNER_BITS)).astype(np.int64)

    @property
    def element(self) -> np.ndarray:
        return self.key << _OWNER_BITS

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.bincount(self.owner, self.weight, self.n_texts)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each unit of weight. The resulting sets preserve the bags' overlap."""
        element_idx, occurrence_idx = expand_group_indices(self.weight)
        return self.owner[element_idx], combine_hashes(
            self.element[element_idx], occurrence_idx
        )

    def similarity(self, other: "Bags") -> np.ndarray:
        """Return the weighted Jaccard similarity between each bag and the bag at the same index in `other`."""
        match_idx = np.minimum(np.searchsorted(other.key, self.key), len(other.key) - 1)
        shared_weight = np.minimum(self.weight, other.weight[match_idx]) * (
            other.key[match_idx] == self.key
        )
        intersection = np.bincount(self.owner, shared_weight, self.n_texts)
        return intersection / (self.sizes + other.sizes - intersection)


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute a signature of `size` 32-bit components for each bag.

    Weight units are grouped into ranges: 1, 2, 3-4, 5-8 and so on. Each range uses one Poisson process whose
    points are assigned to units by random bisection, so the cost is logarithmic in the weight. Processes advance
    up to an increasing time limit, and each stops once it passes the largest component of its signature.
    """
    element_idx, level = expand_group_indices(np.frexp(bags.weight - 1)[1] + 1)
    range_start = (1 << level) >> 1
    text_idx = bags.owner[element_idx]
    range_width = (1 << level) - range_start
    remaining_weight = bags.weight[element_idx] - range_start
    rng_state = combine_hashes(bags.element[element_idx], level)
    next_arrival = _sample_exponential(rng_state) / range_width

    min_times = np.full((bags.n_texts, size), np.inf)
    time_limit = size * np.log(size + 1) / bags.sizes
    active = np.arange(len(next_arrival))
    while len(active):
        pending = active[next_arrival[active] <= time_limit[text_idx[active]]]
        while len(pending):
            # When few processes are pending (e.g. for a very short text), sample many points per process at once.
            steps = np.arange(
                min(-(-_POINTS_PER_DRAW // len(pending)), size) + 1, dtype=np.uint64
            )
            batch_states = rng_state[pending] + steps[:, None] * GOLDEN_GAMMA
            arrival_times = np.cumsum(
                np.vstack(
                    [
                        next_arrival[pending],
                        _sample_exponential(batch_states[1:]) / range_width[pending],
                    ]
                ),
                axis=0,
            )
            random_bits = (mix64(~batch_states[:-1]) >> 1).view(np.int64)
            component = (random_bits >> 32) * size >> 31
            unit = random_bits & (range_width[pending] - 1)
            accepted_times = np.where(
                unit < remaining_weight[pending], arrival_times[:-1], np.inf
            )
            np.minimum.at(
                min_times.ravel(),
                (text_idx[pending] * size + component).ravel(),
                accepted_times.ravel(),
            )
            rng_state[pending], next_arrival[pending] = (
                batch_states[-1],
                arrival_times[-1],
            )
            pending = pending[arrival_times[-1] <= time_limit[text_idx[pending]]]
        active = active[next_arrival[active] < min_times.max(axis=1)[text_idx[active]]]
        time_limit *= 1.3
    # Cast to float32 to hide CPU-dependent rounding differences in the last digit of the logarithm.
    return min_times.astype(np.float32).view(np.uint32)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into equal-width LSH bands and hash each band to a 64-bit key."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.tile(
        mix64(np.arange(1, n_bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    for row in range(bands.shape[2]):
        keys = combine_hashes(keys, bands[:, :, row])
    return keys.view(np.int64)


def _sample_exponential(rng_state: np.ndarray) -> np.ndarray:
    return -np.log(((mix64(rng_state) >> 12).view(np.int64) + 0.5) * 2.0**-52)
