"""Deduplication and duplicate counts for rows and keys.

These operators use aggregations rather than windows, so duplicates are combined map-side and a
row repeated billions of times is shuffled only once per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    xxhash64,
)

from munipanel.functions.aggregates import sum_if
from munipanel.functions.expressions import quoted
from munipanel.operators.joins import lookup_join
from munipanel.scratch import checkpointed


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in `n_copies`. Nulls compare equal."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("n_copies"))


def summarise_duplicate_counts(counts_df: DataFrame) -> DataFrame:
    """Summarise `deduplicate_with_counts` output in one row: total, distinct and surplus rows, and duplicate groups."""
    is_duplicate = col("n_copies") > 1
    n_rows = coalesce(F.sum("n_copies"), lit(0))
    return counts_df.agg(
        n_rows.alias("n_rows"),
        count("*").alias("n_distinct"),
        (n_rows - count("*")).alias("n_surplus"),
        count_if(is_duplicate).alias("n_groups"),
        sum_if(is_duplicate, "n_copies").alias("n_rows_in_groups"),
    )


def summarise_duplicates_by_hash(df: DataFrame) -> DataFrame:
    """Compute the same summary as `summarise_duplicate_counts`, optimised for a stored table of mostly unique rows.

    Rows are first counted by hash. Only rows with a duplicate hash are shuffled in full and compared on every
    column, so the counts remain exact.
    """
    hashed_df = df.withColumn("_mark", xxhash64(*map(quoted, df.columns)))
    duplicate_hashes_df = checkpointed(
        hashed_df.groupBy("_mark").agg(count("*").alias("_uses")).filter("_uses > 1")
    )
    candidates_df = (
        lookup_join(hashed_df, duplicate_hashes_df, ["_mark"])
        .filter("_uses > 1")
        .drop("_mark", "_uses")
    )
    n_rows = lit(df.count()).cast("bigint")
    totals = {"n_rows": n_rows, "n_distinct": n_rows - col("n_surplus")}
    return summarise_duplicate_counts(
        deduplicate_with_counts(candidates_df)
    ).withColumns(totals)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key: the one with the greatest `order_cols` values, compared left to right."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("latest")
    )
    return latest_df.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def deduplicate_consistent_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key whose rows are all identical. Keys with conflicting rows are dropped as unreliable."""
    values = struct(*(name for name in df.columns if name not in keys))
    min_max_df = df.groupBy(*keys).agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    return min_max_df.filter("least = greatest").select(*keys, "least.*")
