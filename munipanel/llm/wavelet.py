"""A compressed wavelet matrix, based on Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).

Every token has a Huffman code. Plane 0 stores the first bit of each token's code. The tokens are then stably
partitioned, zeros first, plane 1 stores their second bits, and so on. Codes are assigned so that tokens whose code
has ended always sort last and can be truncated, which keeps the total size close to the entropy of the tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from munipanel.llm.arrays import sizes_to_offsets

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed into 64-bit words, with the cumulative popcount before each block of `BLOCK_BITS`."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        words = np.zeros((len(bits) // BLOCK_BITS + 1) * BLOCK_WORDS, "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        return cls(
            words,
            sizes_to_offsets(np.bitwise_count(words))[:-1:BLOCK_WORDS].astype("<u4"),
        )

    def bits(self, count: int) -> np.ndarray:
        """Unpack the first `count` bits."""
        return np.unpackbits(
            self.words.view(np.uint8), count=count, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64)
        ]
        ones = np.bitwise_count(self.words.reshape(-1, BLOCK_WORDS)[block] & masks)
        return self.ones_before[block] + ones.sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = (
            self.ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self.ones_before)) - self.ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.words.reshape(-1, BLOCK_WORDS)[block]
        words = words if bit else ~words
        counts = np.bitwise_count(words)
        remaining = ranks - block_ranks[block]
        skipped = counts.cumsum(axis=1, dtype=np.int16) <= remaining[:, None]
        word = skipped.sum(axis=1)
        remaining = remaining - (counts * skipped).sum(axis=1, dtype=np.int64)
        bits = np.unpackbits(
            words[np.arange(len(word)), word].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return (
            BLOCK_BITS * block
            + 64 * word
            + (bits.cumsum(axis=1, dtype=np.int8) <= remaining[:, None]).sum(axis=1)
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """A compressed, non-empty sequence of fewer than 2**32 tokens.

    `symbols` holds the distinct tokens in code order, `counts` their frequencies, and `endings` the number of
    codes that end in each plane.
    """

    symbols: np.ndarray
    counts: np.ndarray
    endings: np.ndarray
    planes: Sequence[BitPlane]

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        frequency = np.bincount(tokens)
        symbols = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
        counts = frequency[symbols]
        length_counts = _count_huffman_code_lengths(counts)
        code_table = np.zeros(
            len(frequency), np.min_scalar_type((1 << len(length_counts)) - 1)
        )
        code_table[symbols] = _assign_codes(length_counts)
        codes, planes = code_table.take(tokens), []
        for level, size in enumerate(_compute_plane_sizes(counts, length_counts)):
            codes = codes[:size]
            bits = codes & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(symbols, counts, length_counts, planes)

    def __len__(self) -> int:
        return int(self._sizes[0])

    def decode(self) -> np.ndarray:
        """Decode the full token sequence by inverting the stable partitions, starting from the last plane."""
        symbols = self.symbols.astype(np.min_scalar_type(self.symbols.max()))
        tokens = symbols[:0]
        level_offsets = sizes_to_offsets(self.endings)
        for level in reversed(range(len(self.planes))):
            leaf_slice = slice(level_offsets[level], level_offsets[level + 1])
            partitioned = np.concatenate(
                [tokens, np.repeat(symbols[leaf_slice], self.counts[leaf_slice])]
            )
            bits = self.planes[level].bits(len(partitioned))
            tokens = np.empty_like(partitioned)
            tokens[np.flatnonzero(~bits)] = partitioned[: self._zeros[level]]
            tokens[np.flatnonzero(bits)] = partitioned[self._zeros[level] :]
        return tokens.astype("<u4")

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position, using one rank query per code bit."""
        tokens = np.empty(len(positions), np.int64)
        level_offsets = sizes_to_offsets(self.endings)
        pending = np.arange(len(positions))
        node = np.zeros(len(positions), np.int64)
        n_nodes = 1
        for level, plane in enumerate(self.planes):
            bits = plane.get(positions)
            positions = self._descend(level, positions, bits)
            node = node + bits * n_nodes
            n_nodes = 2 * n_nodes - int(self.endings[level])
            is_leaf = node >= n_nodes
            tokens[pending[is_leaf]] = self.symbols[
                level_offsets[level] + node[is_leaf] - n_nodes
            ]
            pending = pending[~is_leaf]
            node = node[~is_leaf]
            positions = positions[~is_leaf]
        return tokens

    def count(self, token: int, start: int, stop: int) -> int:
        """Count the occurrences of a token in `start:stop`, using two rank queries per code bit."""
        return len(self._gathered(self._code(token), start, stop))

    def occurrences(self, token: int, start: int, stop: int) -> np.ndarray:
        """Return the positions of a token in `start:stop`, using one select query per code bit."""
        code = self._code(token)
        leaf_range = self._gathered(code, start, stop)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for level, bit in reversed(list(enumerate(code))):
            positions = self.planes[level].select(
                bit, positions - bit * self._zeros[level]
            )
        return positions

    @cached_property
    def _sizes(self) -> np.ndarray:
        return _compute_plane_sizes(self.counts, self.endings)

    @cached_property
    def _zeros(self) -> list[int]:
        return [
            int(size - plane.rank(np.array([size]))[0])
            for plane, size in zip(self.planes, self._sizes)
        ]

    @cached_property
    def _codes(self) -> np.ndarray:
        return _assign_codes(self.endings)

    def _code(self, token: int) -> list[bool]:
        """Return the bits of a token's Huffman code, or an empty list if the token does not occur."""
        (matches,) = np.nonzero(self.symbols == token)
        if not len(matches):
            return []
        length = np.searchsorted(sizes_to_offsets(self.endings), matches[0], "right")
        return [bool(self._codes[matches[0]] >> level & 1) for level in range(length)]

    def _gathered(self, code: list[bool], start: int, stop: int) -> range:
        """Map the occurrences of `code` in `start:stop` to their contiguous range at the leaf level."""
        bounds = np.array([start, stop])
        for level, bit in enumerate(code):
            bounds = self._descend(level, bounds, bit)
        return range(*bounds) if code else range(0)

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | bool
    ) -> np.ndarray:
        ones = self.planes[level].rank(positions)
        return np.where(bits, self._zeros[level] + ones, positions - ones)


def _count_huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Count the Huffman codes of each length, starting at 1, for `counts` sorted in descending order.

    Merged nodes are created in weight order, so no heap is needed.
    """
    n_symbols = len(counts)
    weights = counts[::-1].tolist()
    parent = [0] * (2 * n_symbols - 1)
    next_leaf, next_merged = 0, n_symbols
    for node in range(n_symbols, len(parent)):
        weight = 0
        for _ in range(2):
            if next_leaf < n_symbols and (
                next_merged == node or weights[next_leaf] <= weights[next_merged]
            ):
                child, next_leaf = next_leaf, next_leaf + 1
            else:
                child, next_merged = next_merged, next_merged + 1
            parent[child] = node
            weight += weights[child]
        weights.append(weight)
    depth = [0] * len(parent)
    for node in reversed(range(len(parent) - 1)):
        depth[node] = depth[parent[node]] + 1
    return np.bincount(np.maximum(depth[:n_symbols], 1))[1:]


def _assign_codes(length_counts: np.ndarray) -> np.ndarray:
    """Assign codes, least significant bit first. In each plane, the last nodes in matrix order become leaves."""
    nodes, codes = np.zeros(1, np.int64), []
    for level, n_leaves in enumerate(length_counts.tolist()):
        nodes, leaves = np.split(
            np.concatenate([nodes, nodes | 1 << level]), [2 * len(nodes) - n_leaves]
        )
        codes.append(leaves)
    return np.concatenate(codes)


def _compute_plane_sizes(counts: np.ndarray, length_counts: np.ndarray) -> np.ndarray:
    cumulative_counts = sizes_to_offsets(counts)
    return (
        cumulative_counts[-1] - cumulative_counts[sizes_to_offsets(length_counts)[:-1]]
    )
