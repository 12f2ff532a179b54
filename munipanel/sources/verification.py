"""Post-write validation of stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from munipanel.functions.aggregates import count_distinct_keys
from munipanel.functions.expressions import alias_columns
from munipanel.sources.lake import Lake, Table


class VerificationError(RuntimeError):
    """Raised when stored or prepared data violates a constraint that downstream jobs rely on."""


def publish(
    lake: Lake,
    table: Table,
    df: DataFrame,
    metrics: Mapping[str, Column] | None = None,
    *,
    compact: bool = False,
) -> DataFrame:
    """Write a table, verify it against the input row count, and return the stored table.

    By default the write does not shuffle. `compact` adds a rebalance shuffle to produce fewer, evenly sized files;
    unlike a plain repartition, it splits a skewed year across tasks. Rows are counted in the write stage
    itself, so task retries are not double-counted.
    """
    observation = Observation()
    if compact:
        df = df.hint("rebalance", *table.partition_by)
    stored_df = lake.write(table, df.observe(observation, count("*").alias("n_rows")))
    verify(lake, table, observation.get["n_rows"], metrics)
    return stored_df


def verify(
    lake: Lake,
    table: Table,
    expected_rows: int,
    metrics: Mapping[str, Column] | None = None,
) -> None:
    """Check row count and key uniqueness in a single scan, and report row counts and `metrics` per partition."""
    aggregations = {"n_rows": count("*"), **(metrics or {})}
    if table.key:
        aggregations["n_keys"] = count_distinct_keys(table.key)
    summary_df = (
        lake.read(table).groupBy(*table.partition_by).agg(*alias_columns(aggregations))
    )
    report_df = lake.report_table(table.full_name, summary_df)
    actual_rows, n_keys = (
        report_df.agg(F.sum("n_rows"), F.sum("n_keys" if table.key else "n_rows"))
        .fillna(0)
        .first()
    )
    if actual_rows != expected_rows:
        raise VerificationError(
            f"{table.full_name} holds {actual_rows} rows, but {expected_rows} were written"
        )
    if n_keys != actual_rows:
        raise VerificationError(
            f"{table.full_name} has more than one row for some {', '.join(table.key)}"
        )


def file_inventory(stored_df: DataFrame, group_by: Mapping[str, Column]) -> DataFrame:
    """Return the row count, file count and size in bytes of a file-backed table for each group of partitions."""
    files_df = stored_df.groupBy(
        *alias_columns(group_by), "_metadata.file_path", "_metadata.file_size"
    ).count()
    return files_df.groupBy(*group_by).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
    )
