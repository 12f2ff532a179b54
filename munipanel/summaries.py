"""Helpers for converting small summaries between Spark DataFrames and Python objects."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SUMMARY_ROWS = 100_000


class TooManyRowsError(ValueError):
    """Raised when a result exceeds the row limit for collecting to the driver."""


def collect_summary(
    summary_df: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect an aggregated result, raising `TooManyRowsError` rather than truncating if it exceeds `max_rows`."""
    rows = summary_df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(
            f"expected at most {max_rows} rows of {summary_df.columns}"
        )
    return rows


def create_summary_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from records. Fields not in the schema are dropped, and missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
