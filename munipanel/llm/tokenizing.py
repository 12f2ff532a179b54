"""Tokenize text with a `tokenizers` file, caching the token IDs of each distinct word per worker."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from munipanel.llm.arrays import sizes_to_offsets
from munipanel.llm.tasks import batch_by_size, iter_slices
from munipanel.llm.words import (
    SPACE,
    bytes_to_texts,
    is_ascii_letter,
    is_white_space,
    texts_to_bytes,
)

ENCODE_BATCH_BYTES = 4 << 20
MAX_CACHED_WORDS = 1_200_000

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_TOKENIZER_BATCH_BYTES = 1 << 16
# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
# Tokenizer pipeline steps that never cross a word boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder` (default `$TOKENIZER_DIR`). All executors need access to it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder that matches `tokenizers` output, without special tokens, truncation or padding.

    A small set of words makes up most of a corpus. If the tokenizer config guarantees that no token crosses a
    word boundary, texts are split into words and only cache misses are tokenized. Otherwise, texts are
    tokenized whole.
    """

    def __init__(self, path: str, remembered_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _encodes_words_independently(
            json.loads(self._tokenizer.to_str())
        )
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the start offset of each text, ending with the total length."""
        if self.by_word:
            data, text_offsets = texts_to_bytes(texts)
            boundaries = _find_word_boundaries(data, text_offsets)
            encoded = self._recall(bytes_to_texts(data, boundaries))
            starts = np.searchsorted(boundaries, text_offsets)
        else:
            encoded = self._ask_library(texts)
            starts = np.arange(len(texts) + 1)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[starts].astype(np.int64)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > self._remembered_words:
            # Frequent words are cached early, so keep the older half and evict the rest.
            self._words, self._ids = (
                cached[: self._remembered_words // 2]
                for cached in (self._words, self._ids)
            )
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = dict_encoded.dictionary.take(misses)
        self._ids, self._words = (
            pa.concat_arrays([self._ids, self._ask_library(new_words)]),
            pa.concat_arrays([self._words, new_words]),
        )
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for row_slice in iter_slices(texts, _TOKENIZER_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


class EncodedDocuments(NamedTuple):
    """A batch of tokenized documents. Document `d` has the token IDs `ids[offsets[d]:offsets[d + 1]]`."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def iter_encoded_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, n_tokens: int
) -> Iterator[EncodedDocuments]:
    """Tokenize a partition's documents (`doc_id`, `text`) in order, yielding batches of about `n_tokens` tokens."""
    encoder = load_encoder(tokenizer)
    chunks = (
        EncodedDocuments(
            batch["doc_id"][row_slice],
            *encoder.encode(batch["text"][row_slice], end_id),
        )
        for batch in batches
        for row_slice in iter_slices(
            batch["text"], min(ENCODE_BATCH_BYTES, 4 * n_tokens)
        )
    )
    for chunk_group in batch_by_size(chunks, lambda chunk: len(chunk.ids), n_tokens):
        pa.default_memory_pool().release_unused()
        doc_ids, ids, offsets = zip(*chunk_group)
        lengths = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
        yield EncodedDocuments(
            pa.concat_arrays(doc_ids), np.concatenate(ids), sizes_to_offsets(lengths)
        )


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the token IDs between consecutive offsets as binary values of little-endian uint32."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def load_encoder(path: str) -> Encoder:
    """Return this worker's encoder for a tokenizer file, cached across tasks until the file changes."""
    return _load_cached_encoder(path, os.stat(path).st_mtime_ns)


@lru_cache(maxsize=1)
def _load_cached_encoder(path: str, _mtime_ns: int) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, starts of whitespace runs, and periods or commas after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    is_space_start = is_white_space(current) & (previous > SPACE)
    after_multibyte = np.flatnonzero(is_space_start & (previous >= 0x80))
    is_space_start[after_multibyte] = ~_IS_UNICODE_SPACE_BYTE[data[after_multibyte - 1]]
    is_boundary[1:-1] = is_space_start | (
        ((current == ord(".")) | (current == ord(","))) & is_ascii_letter(previous)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and any(
            splitter.items() <= first.items()
            for first in pre_tokenizers[:1]
            for splitter in _WORD_SPLITTERS
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \t\n\v\f\r.,")
            for token in config["added_tokens"]
        )
    )


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])
