"""Store a tokenised corpus as wavelet matrix shards, each of which serves as both data and index.

A corpus folder contains `shards/` and a Parquet `manifest/` that lists the shards and their offsets in the corpus.
Each task attempt writes to unique file names, and a file only belongs to the corpus once the manifest lists it, so
failed or retried tasks are safe.

A shard file consists of `MAGIC`, the section count and each section's byte length as 64-bit integers, and then the
sections, each padded to a multiple of eight bytes: the header sections in `_HEADER_DTYPES`, followed by the words
and rank directory of each bit plane. All integers are little-endian.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    crc32,
    lit,
    spark_partition_id,
    xxhash64,
)

from munipanel.executors import create_file, open_file, ship_library
from munipanel.llm.arrays import sizes_to_offsets
from munipanel.llm.tables import read_table, sanitize_text
from munipanel.llm.tokenizing import (
    serialize_token_ids,
    iter_encoded_batches,
    get_tokenizer_path,
)
from munipanel.llm.wavelet import BitPlane, WaveletMatrix
from munipanel.operators.ranking import with_running_totals
from munipanel.scratch import new_scratch_path, stage_to_parquet
from munipanel.sources.storage import Storage

MAGIC = b"WAVELET1"
TOKENS_PER_SHARD = 2_000_000

# Document ids, their null mask, document offsets, and the matrix's symbols, counts and endings.
_HEADER_DTYPES = ("<i8", "?", "<u4", "<u4", "<u4", "<u4")
_PLANE_DTYPES = ("<u8", "<u4")
_MANIFEST_SCHEMA = "shard long, file string, n_documents long, n_tokens long, n_bytes long, first_doc_id long, last_doc_id long"
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class Shard:
    """A contiguous range of documents. The tokens of document `d` are at `offsets[d]:offsets[d + 1]` in the matrix."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def write(self, path: str) -> int:
        """Write the shard to `path` and return the file size in bytes."""
        doc_ids, matrix = self.doc_ids, self.tokens
        arrays = [
            doc_ids.fill_null(0),
            doc_ids.is_null(),
            self.offsets,
            matrix.symbols,
            matrix.counts,
            matrix.endings,
        ]
        arrays += [
            array
            for plane in matrix.planes
            for array in (plane.words, plane.ones_before)
        ]
        dtypes = chain(_HEADER_DTYPES, cycle(_PLANE_DTYPES))
        sections = [
            np.asarray(array).astype(dtype).tobytes()
            for array, dtype in zip(arrays, dtypes)
        ]
        with create_file(path) as stream:
            stream.write(
                MAGIC + np.array([len(sections), *map(len, sections)], "<i8").tobytes()
            )
            for section in sections:
                stream.write(section + bytes(-len(section) % 8))
            return stream.tell()

    @classmethod
    def read(cls, path: str) -> "Shard":
        """Read a shard from `path`. Bit planes are used directly from the file buffer, without unpacking."""
        with open_file(path) as stream:
            content = stream.read_buffer()
        if content[: len(MAGIC)].to_pybytes() != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        sizes = np.frombuffer(
            content, "<i8", np.frombuffer(content, "<i8", 1, 8)[0], 16
        )
        starts = 16 + sizes.nbytes + sizes_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(content):
            raise ValueError(f"{path} has {len(content)} bytes instead of {starts[-1]}")
        doc_ids, null_mask, offsets, symbols, counts, endings, *planes = (
            np.frombuffer(content[start : start + size], dtype)
            for start, size, dtype in zip(
                starts.tolist(),
                sizes.tolist(),
                chain(_HEADER_DTYPES, cycle(_PLANE_DTYPES)),
            )
        )
        matrix = WaveletMatrix(
            symbols, counts, endings, list(map(BitPlane, planes[::2], planes[1::2]))
        )
        return cls(pa.array(doc_ids, mask=null_mask), offsets.astype(np.int64), matrix)


class TokenCorpus:
    """A corpus stored as shards. A `position` is a global token offset, with documents in ascending `doc_id` order."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_library(spark)
        self._spark = spark
        self._folder = Storage(spark).uri(folder)
        self.manifest = spark.read.parquet(f"{self._folder}/manifest")

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer: str,
        end_id: int,
        shard_tokens: int = TOKENS_PER_SHARD,
    ) -> "TokenCorpus":
        """Encode each text, append `end_id`, and write the ids to shards of about `shard_tokens` tokens.

        A document is never split across shards, regardless of length. A null or empty text encodes to just
        `end_id`. Rows with duplicate ids are all stored, ordered by text hash, and rows with a null id come last.
        Other columns are ignored, and empty input produces a corpus with no shards. Raises `FileExistsError` if
        `folder` already contains a corpus.
        """
        spark = documents.sparkSession
        ship_library(spark)
        storage = Storage(spark)
        if storage.exists(f"{folder}/manifest"):
            raise FileExistsError(f"{folder} already holds a corpus")
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        # The order of duplicate rows does not matter, so the source partition id can spread them across range partitions.
        tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        sort_keys = [asc_nulls_last("doc_id"), *tiebreakers]
        partitioned = texts.withColumns(tiebreakers).repartitionByRange(*sort_keys)
        folder = storage.uri(folder)
        write_partition = partial(
            _write_shards,
            folder=folder,
            tokenizer=tokenizer,
            end_id=end_id,
            size=shard_tokens,
        )
        shard_metadata = stage_to_parquet(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_partition, _MANIFEST_SCHEMA
            )
        )
        manifest = with_running_totals(shard_metadata, ["shard"], {"stop": "n_tokens"})
        manifest.withColumn("start", col("stop") - col("n_tokens")).write.parquet(
            f"{folder}/manifest"
        )
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's start position, token count, and token `ids` packed as 32-bit integers."""
        return self._ask(
            self.manifest,
            _read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the token at each position in `start:stop`. Only shards that overlap the range are read."""
        overlapping_shards = self.manifest.filter(
            (col("start") < stop) & (col("stop") > start)
        )
        return self._ask(
            overlapping_shards,
            partial(_read_tokens, start=start, stop=stop),
            "position long, token_id long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the occurrences of each token in `token_ids` without decoding any shard."""
        count_in_shard = partial(_count_tokens, token_ids=sorted(set(token_ids)))
        shard_counts = self._ask(self.manifest, count_in_shard, "token_id long, n long")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the document id, offset within the document, and corpus position of every occurrence of a token."""
        find_in_shard = partial(_find_token, token_id=token_id)
        return self._ask(
            self.manifest, find_in_shard, "doc_id long, offset long, position long"
        )

    def _ask(
        self, shards: DataFrame, answer: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        n_tasks = max(
            shards.count() // _SHARDS_PER_TASK,
            self._spark.sparkContext.defaultParallelism,
        )
        files = shards.select(
            concat(lit(f"{self._folder}/"), "file").alias("file"), "start"
        ).repartition(n_tasks)
        return files.mapInArrow(partial(_query_shards, answer=answer), schema)


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as byte-level token ids, then read back each document's position, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = get_tokenizer_path("byte_bpe_50k.json")
    corpus = TokenCorpus.write(documents, new_scratch_path(spark), tokenizer, end_id=2)
    return corpus.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: str,
    end_id: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    for shard_idx, encoded in enumerate(
        iter_encoded_batches(batches, tokenizer, end_id, size)
    ):
        relative_path = (
            f"shards/{partition_id:06d}-{shard_idx:04d}-{attempt_id}.wavelet"
        )
        n_bytes = Shard(
            encoded.doc_ids, encoded.offsets, WaveletMatrix.of(encoded.ids)
        ).write(f"{folder}/{relative_path}")
        doc_id_range = pc.min_max(encoded.doc_ids)
        yield pa.record_batch(
            {
                "shard": [partition_id << 32 | shard_idx],
                "file": [relative_path],
                "n_documents": [len(encoded.doc_ids)],
                "n_tokens": [len(encoded.ids)],
                "n_bytes": [n_bytes],
                "first_doc_id": pa.repeat(doc_id_range["min"], 1),
                "last_doc_id": pa.repeat(doc_id_range["max"], 1),
            }
        )


def _query_shards(
    batches: Iterator[pa.RecordBatch], answer: Callable[[Shard, int], dict]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield pa.record_batch(answer(Shard.read(shard["file"]), shard["start"]))


def _read_documents(shard: Shard, shard_start: int) -> dict:
    return {
        "doc_id": shard.doc_ids,
        "start": shard_start + shard.offsets[:-1],
        "n_tokens": np.diff(shard.offsets),
        "ids": serialize_token_ids(shard.tokens.decode(), shard.offsets),
    }


def _read_tokens(shard: Shard, shard_start: int, start: int, stop: int) -> dict:
    local_positions = np.arange(
        max(start - shard_start, 0), min(stop - shard_start, len(shard.tokens))
    )
    return {
        "position": shard_start + local_positions,
        "token_id": shard.tokens.access(local_positions),
    }


def _count_tokens(shard: Shard, _shard_start: int, token_ids: Sequence[int]) -> dict:
    counts = [
        shard.tokens.count(token_id, 0, len(shard.tokens)) for token_id in token_ids
    ]
    return {"token_id": np.array(token_ids, np.int64), "n": np.array(counts, np.int64)}


def _find_token(shard: Shard, shard_start: int, token_id: int) -> dict:
    local_positions = shard.tokens.occurrences(token_id, 0, len(shard.tokens))
    doc_idx = np.searchsorted(shard.offsets, local_positions, "right") - 1
    offset = local_positions - shard.offsets[doc_idx]
    return {
        "doc_id": shard.doc_ids.take(doc_idx),
        "offset": offset,
        "position": shard_start + local_positions,
    }
