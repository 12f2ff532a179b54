"""Token counts, computed once per text and tokenizer and cached across runs."""

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache, partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length
from sentencepiece import SentencePieceProcessor

from munipanel.llm.joins import join_distinct_texts, join_summary
from munipanel.llm.tables import read_table, text_digest, sanitize_text
from munipanel.llm.tasks import make_text_udf
from munipanel.llm.tokenizing import load_encoder, get_tokenizer_path
from munipanel.scratch import new_scratch_path, stage_to_parquet
from munipanel.sources.storage import Storage

CONTEXT_LIMIT = 4096

_CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """A persistent cache of token counts under `folder`, with one Parquet table per tokenizer version.

    The version is a digest of the tokenizer file and the release of the library that loads it: `sentencepiece` for
    a `.model` file, otherwise `tokenizers`. The cache is append-only, and any duplicate entries are identical.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: str):
        library = "sentencepiece" if tokenizer.endswith(".model") else "tokenizers"
        version_bytes = (
            f"{library} {version(library)}\n".encode() + Path(tokenizer).read_bytes()
        )
        self._spark, self._tokenizer = spark, tokenizer
        self._table = (
            f"{folder}/tokenizer={hashlib.sha256(version_bytes).hexdigest()[:32]}"
        )

    def entries(self) -> DataFrame:
        """Return the `digest` and `n_tokens` of every text cached for this tokenizer version."""
        if not Storage(self._spark).exists(self._table):
            return self._spark.range(0).selectExpr(
                "binary('') AS digest", "id AS n_tokens"
            )
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(self._table)

    def count_tokens(
        self, documents: DataFrame, normalise: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return `doc_id`, `n_bytes`, `n_tokens` and a `was_cached` flag for each input row.

        Digests, byte lengths and token counts use the normalised text: null becomes empty, invalid UTF-8 is
        repaired, and then `normalise` is applied. By default nothing else changes, because tokenizers are sensitive
        to case and whitespace. Counts cover the full text and exclude special tokens. Only distinct texts missing
        from the cache are encoded, and their counts are appended to it. Null and duplicate ids pass through; other
        columns are ignored.
        """
        text = normalise(sanitize_text()) if normalise else sanitize_text()
        n_bytes = octet_length(text).cast("long")
        doc_digests = stage_to_parquet(
            documents.select(
                "doc_id", n_bytes.alias("n_bytes"), text_digest(text).alias("digest")
            )
        )
        cached_counts = (
            self.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        cache_lookup = stage_to_parquet(
            doc_digests.groupBy("digest")
            .agg(count("*").alias("n_rows"))
            .join(cached_counts, "digest", "left")
        )
        counts = cache_lookup.filter("n_tokens IS NOT NULL").withColumn(
            "was_cached", lit(True)
        )

        misses = cache_lookup.filter("n_tokens IS NULL")
        if not misses.isEmpty():
            count_udf = make_text_udf(
                self._spark, partial(_count_tokens, tokenizer=self._tokenizer), "long"
            )
            new_counts = stage_to_parquet(
                join_distinct_texts(documents, text, misses)
                .withColumn("n_tokens", count_udf("text"))
                .drop("text")
            )
            new_counts.select("digest", "n_tokens").write.mode("append").parquet(
                self._table
            )
            counts = counts.unionByName(new_counts.withColumn("was_cached", lit(False)))
        return join_summary(doc_digests, counts, ["digest"]).select(
            "doc_id", "n_bytes", "n_tokens", "was_cached"
        )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `CONTEXT_LIMIT` tokens."""
    cache = TokenCountCache(
        spark, new_scratch_path(spark), get_tokenizer_path("piece_bpe_32k.model")
    )
    counts = cache.count_tokens(read_table(spark, data_dir, "documents"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def _count_tokens(texts: pa.Array, tokenizer: str) -> pa.Array:
    if not tokenizer.endswith(".model"):
        return pa.array(np.diff(load_encoder(tokenizer).encode(texts)[1]))
    model = _load_sentencepiece_model(tokenizer, os.stat(tokenizer).st_mtime_ns)
    return pa.array([len(model.encode(text)) for text in texts.to_pylist()], pa.int64())


@lru_cache(maxsize=1)
def _load_sentencepiece_model(path: str, _mtime_ns: int) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)
