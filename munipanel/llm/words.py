"""Vectorized word splitting and hashing. Words are offsets into one byte array to avoid per-word Python objects."""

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
)

SPACE = 0x20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_UNICODE_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `bounds[t]` and at word `offsets[t]`.
    Each text in `data` is followed by one space.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or of its first `max_bytes` bytes, in 8-byte chunks."""
        lengths = (
            self.ends - self.starts
            if max_bytes is None
            else np.minimum(self.ends - self.starts, max_bytes)
        )
        windows = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        hashes = combine_hashes(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = expand_group_indices((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        offset = 8 * (chunk_idx + 1)
        chunks = (
            windows[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, combine_hashes(mix64(chunks), offset))
        return hashes

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by one space, and their start offsets, ending with the total length."""
        data = self.data.copy()
        keep_mask = ~is_white_space(data)
        data[self.ends] = SPACE
        keep_mask[self.ends] = True
        return data[keep_mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and start offsets of `texts`, ending with the total length. Texts must be non-null."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the UTF-8 bytes between consecutive offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == SPACE) | (data - np.uint8(0x09) < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, text_offsets = _to_space_terminated_bytes(texts)
    return _runs(data, text_offsets, ~is_white_space(data))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms."""
    data, text_offsets = _to_space_terminated_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        )
    )
    return _runs(
        data,
        text_offsets,
        (data >= 0x80) | is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10),
    )


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of `size` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for shift in range(1, size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[shift : shift + count]
    return mix64(ngram_hashes)


def _to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return texts_to_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))


def _runs(data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
