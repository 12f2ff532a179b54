"""Top-k selection, ranking and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from munipanel.functions.expressions import alias_columns
from munipanel.operators.filters import filter_not_null
from munipanel.operators.joins import lookup_join
from munipanel.scratch import checkpointed

Order = Sequence[Column | str]

_SLICE = "_slice"
_RANK_VALUE = "_merit"


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows, numbered as `place`. Only each task's local top `k` rows are shuffled."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first `k` rows per group, numbered as `place`. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_and_bottom_k(df: DataFrame, column: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the `k` highest and `k` lowest rows, with `side` set to `top` or `bottom`."""
    top = top_k(df, [desc_nulls_last(column), tiebreaker], k).select(
        lit("top").alias("side"), "*"
    )
    bottom = top_k(df, [asc_nulls_last(column), tiebreaker], k).select(
        lit("bottom").alias("side"), "*"
    )
    return top.unionByName(bottom)


def with_row_number(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number per group as `place`. Groups may be any size, but `order` must have no ties."""
    sliced = _with_slice_offsets(df, order, by, {"place": count("*")})
    row_number = col("place") + F.row_number().over(
        Window.partitionBy(_SLICE).orderBy(*order)
    )
    return sliced.withColumn("place", row_number.cast("int")).drop(_SLICE)


def with_rank(df: DataFrame, rank_value: Column, alias: str = "place") -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a higher `rank_value`, or null if it is missing.

    Ties share a rank. Ranks are computed on distinct values, so a heavily tied value does not skew a partition.
    """
    df = checkpointed(df.withColumn(_RANK_VALUE, rank_value))
    value_counts = filter_not_null(df, [_RANK_VALUE]).groupBy(_RANK_VALUE).count()
    cumulative_counts = with_running_totals(
        value_counts, [desc(_RANK_VALUE)], {"at_least_as_good": "count"}
    )
    ranks = cumulative_counts.select(
        _RANK_VALUE, expr("int(at_least_as_good - count + 1)").alias(alias)
    )
    return lookup_join(df, checkpointed(ranks), [_RANK_VALUE]).drop(_RANK_VALUE)


def with_running_totals(
    df: DataFrame, order: Order, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add running totals through the current row and its ties. `columns` maps output names to input columns."""
    sliced = _with_slice_offsets(
        df, order, by, {name: F.sum(column) for name, column in columns.items()}
    )
    running_window = Window.partitionBy(_SLICE).orderBy(*order)
    totals = {
        name: col(name) + F.sum(column).over(running_window)
        for name, column in columns.items()
    }
    return sliced.withColumns(totals).drop(_SLICE)


def _with_slice_offsets(
    df: DataFrame, order: Order, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Range-partition each group into slices, and add the sum of each aggregate over the preceding slices.

    A window over a whole group would run in one task. A window per slice plus these offsets gives the same
    result in parallel. Range boundaries are sampled, so the checkpoint is needed to keep the slices stable.
    """
    partitioned = df.repartitionByRange(*by, *order)
    sliced = checkpointed(
        partitioned.withColumn(
            _SLICE, struct(*by, spark_partition_id().alias("_number"))
        )
    )
    preceding_window = (
        Window.partitionBy(*(f"{_SLICE}.{key}" for key in by))
        .orderBy(f"{_SLICE}._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {
        name: coalesce(F.sum(name).over(preceding_window), lit(0))
        for name in aggregates
    }
    return sliced.join(
        sliced.groupBy(_SLICE).agg(*alias_columns(aggregates)).withColumns(offsets),
        _SLICE,
    )
