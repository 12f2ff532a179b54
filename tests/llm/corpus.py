"""Small test corpora for the text operators. All words and texts are synthetic."""

import random
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from munipanel.llm.tokenizing import get_tokenizer_path
from tests.support import sample_dir, table

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "spans",
    "seniority",
    "text_hash",
    "term",
    "node",
    "place",
    "n_tokens",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünïcode 😀 e\u0301 ΟΔΟΣ. 中文，句子。",
    "it's  two\u00a0 \nspaces,\u3000 and.<|endoftext|>, </s>\r\n\0 1,234.5 ",
    "y" * 3000,
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate a random word sequence that is very unlikely to recur with a different seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(["ka", "lo", "mi", "ñu", "ste", "ra", "vo", "tion"], k=4))
        for _ in range(n_words)
    ]


def text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case and very long texts, a duplicate row, two texts sharing an ID, and a null ID."""
    extra_rows = [
        (50, text(1, 30_000)),
        (51, text(2, 70)),
        (51, text(2, 70)),
        (52, text(3, 9)),
        (52, text(4, 700)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (None, text(5, 60)),
        (-3, text(6, 300)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with `CONFLICTING_COLUMNS` added."""
    base_df = table(spark, "doc_id long, text string", rows).coalesce(2)
    return base_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_sample_rows(table_name: str, folder: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(folder)}/{table_name}.parquet").to_pylist()


def get_reference_token_ids(
    vocabulary: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token IDs that the `tokenizers` library produces for each full text."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(content or "", add_special_tokens=False).ids
        for content in texts
    ]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
