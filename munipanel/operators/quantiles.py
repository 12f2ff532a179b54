"""Quantiles and modes computed without a global sort or collecting all values on one node.

The q-quantile is the smallest value with at least a fraction q of the values at or below it, so an even count
gives the lower median. Nulls and NaN are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
)

from munipanel.functions.expressions import double_literal, quoted
from munipanel.operators.filters import filter_not_null

_BINS_PER_DOUBLING = 64
_BINS_PER_REFINEMENT = 4096
# Offset that makes log2(|x|) positive for every nonzero double.
_EXPONENT_SHIFT = 1100


class _ValueRange(NamedTuple):
    """An inclusive range of column values from `low` to `high`."""

    column: str
    low: float = -math.inf
    high: float = math.inf


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of several columns as doubles, omitting columns with no values.

    Each pass counts values in a bounded number of ordered bins and narrows to the bin containing the target
    rank, until that bin has a single value. Typical data of any size converges in two or three passes. Only bin
    counts are shuffled, but each pass rescans `df`, so it should be stored or checkpointed.
    """
    bins = _count_bins(df, map(_ValueRange, columns))
    totals = {
        bounds.column: sum(n for _, n in bin_counts)
        for bounds, bin_counts in bins.items()
    }
    pending = {
        (column, q): (
            _ValueRange(column),
            max(1, math.ceil(Fraction(q).limit_denominator() * total)),
        )
        for column, total in totals.items()
        for q in probabilities
    }
    quantiles = {}
    while pending:
        narrowed = {
            target: _find_rank_bin(bins[bounds], rank)
            for target, (bounds, rank) in pending.items()
        }
        quantiles.update(
            {
                target: bounds.low
                for target, (bounds, _) in narrowed.items()
                if bounds.low == bounds.high
            }
        )
        pending = {
            target: search
            for target, search in narrowed.items()
            if target not in quantiles
        }
        bins = _count_bins(df, (bounds for bounds, _ in pending.values()))
    return {
        column: [quantiles[column, q] for q in probabilities]
        for column in columns
        if column in totals
    }


def _find_rank_bin(
    bins: Sequence[tuple[_ValueRange, int]], rank: int
) -> tuple[_ValueRange, int]:
    """Return the bin containing `rank` and the rank within it. A first or last rank collapses the bin to one value."""
    for bounds, n in bins:
        if rank == 1:
            return bounds._replace(high=bounds.low), rank
        if rank == n:
            return bounds._replace(low=bounds.high), rank
        if rank < n:
            return bounds, rank
        rank -= n
    raise RuntimeError("the rows changed between two passes of a quantile search")


def _count_bins(
    df: DataFrame, ranges: Iterable[_ValueRange]
) -> dict[_ValueRange, list[tuple[_ValueRange, int]]]:
    """Return each range's non-empty bins in ascending order, with their counts. The number of bins is bounded."""
    ranges = sorted(set(ranges))
    if not ranges:
        return {}
    structs_sql = ", ".join(
        _bin_entry_sql(range_index, bounds) for range_index, bounds in enumerate(ranges)
    )
    counts = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .filter("bin IS NOT NULL")
        .groupBy("span", "bin")
        .agg(F.min("value"), F.max("value"), count("*"))
    )
    bins = defaultdict(list)
    for range_index, _, low, high, n in sorted(counts.collect()):
        bins[ranges[range_index]].append(
            (_ValueRange(ranges[range_index].column, low, high), n)
        )
    return bins


def _bin_entry_sql(range_index: int, bounds: _ValueRange) -> str:
    """Build the SQL struct that bins a value: logarithmic bins for an unbounded range, equal-width bins otherwise."""
    value = f"double({quoted(bounds.column)})"
    low = double_literal(bounds.low)
    high = double_literal(bounds.high)
    if math.isinf(bounds.high - bounds.low):
        position = f"signum({value}) * coalesce(log2(abs({value})) + {_EXPONENT_SHIFT}, 0) * {_BINS_PER_DOUBLING}"
    else:
        position = f"({value} - {low}) / ({high} - {low}) * {_BINS_PER_REFINEMENT}"
    bin_index = (
        f"CASE WHEN {value} >= {low} AND {value} <= {high} THEN rint({position}) END"
    )
    return f"named_struct('span', {range_index}, 'value', {value}, 'bin', {bin_index})"


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    rank_error: float = 0.01,
) -> DataFrame:
    """Return an `estimate` per group and percentile within `rank_error` of the true rank, using one-pass sketches."""
    # Merging sketches slightly increases their error bound, so use a higher accuracy than requested.
    accuracy = math.ceil(4 / rank_error)
    estimates = percentile_approx(
        col(column).cast("double"), [p / 100 for p in percentiles], accuracy
    )
    summary = (
        filter_not_null(df, [column])
        .groupBy(*keys)
        .agg(count("*").alias("n"), estimates.alias("estimate"))
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percent"), "estimate")
    return summary.select(*keys, "n", inline(pairs)).select(
        *keys, "percent", "n", "estimate"
    )


def group_median(
    df: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Compute the exact median per group of a low-cardinality column, such as a score.

    Rows are pre-aggregated by value, so each window partition has at most one row per distinct value.
    """
    counts = filter_not_null(df, [column]).groupBy(*keys, column).count()
    running_window = Window.partitionBy(*keys).orderBy(column)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_at_or_above_median = 2 * F.sum("count").over(running_window) >= F.sum(
        "count"
    ).over(group_window)
    upper_half = counts.withColumn("is_past_half", is_at_or_above_median).filter(
        "is_past_half"
    )
    return upper_half.groupBy(*keys).agg(F.min(column).alias(alias))


def group_mode(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    alias: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute the non-null mode per group, optionally weighted by `weight`. Ties resolve to the smallest value."""
    counts = (
        filter_not_null(df, [column])
        .groupBy(*keys, column)
        .agg(F.sum(weight or lit(1)).alias("count"))
    )
    return counts.groupBy(*keys).agg(
        min_by(column, struct(-col("count"), column)).alias(alias)
    )
