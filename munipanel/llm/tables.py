"""Input table reader and column expressions shared by the text jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, used as the key wherever texts are compared."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_order_key(column: str = "doc_id") -> Column:
    """Return the sort key that decides which document keeps duplicated content: ascending id, nulls last."""
    return coalesce(col(column).cast("long"), lit(MAX_DOC_ID))
