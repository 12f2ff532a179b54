"""Aggregate expressions. All support map-side partial aggregation, so a skewed key costs no more than its scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from munipanel.functions.expressions import quoted


def share(condition: Column) -> Column:
    """Return the fraction of rows matching the condition, treating a null condition as false."""
    return try_divide(count_if(condition), count("*"))


def sum_if(condition: Column, column: str) -> Column:
    """Return the sum over rows matching the condition, or 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def mean_if(condition: Column, column: str) -> Column:
    """Return the mean over rows matching the condition, or null if none match."""
    return avg(when(condition, col(column)))


def means(columns: Mapping[str, str]) -> list[Column]:
    """Build aliased mean expressions from a mapping of output names to input columns."""
    return [avg(column).alias(name) for name, column in columns.items()]


def count_distinct_keys(columns: Sequence[str]) -> Column:
    """Return the exact count of distinct key combinations, including those that contain nulls."""
    return count_distinct(struct(*columns))


def steady_mean(column: str) -> Column:
    """Return the mean, avoiding floating-point error when all values are equal."""
    col_sql = quoted(column)
    return F.expr(
        f"CASE WHEN {_is_non_constant_sql(col_sql)} THEN avg({col_sql}) ELSE double(min({col_sql})) END"
    )


def steady_variance(column: str, *, sample: bool = True) -> Column:
    """Return the variance, or exactly 0 if the column is constant or has fewer than two values."""
    col_sql = quoted(column)
    return F.expr(
        f"CASE WHEN {_is_non_constant_sql(col_sql)} THEN {'var_samp' if sample else 'var_pop'}({col_sql}) ELSE 0D END"
    )


def pearson_corr(
    x_column: str, y_column: str, *, nulls_as_zero: bool = False
) -> Column:
    """Return Pearson's r over non-null pairs, or null if there are fewer than two or either column is constant.

    The built-in `corr` raises on a constant column under ANSI mode. With `nulls_as_zero`, nulls are replaced
    with 0 and every row is included, matching `DataFrame.stat.corr`.
    """
    x_sql, y_sql = quoted(x_column), quoted(y_column)
    if nulls_as_zero:
        x = f"coalesce({x_sql}, 0)"
        y = f"coalesce({y_sql}, 0)"
    else:
        x = f"if({y_sql} IS NULL, NULL, {x_sql})"
        y = f"if({x_sql} IS NULL, NULL, {y_sql})"
    corr_sql = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(
        f"CASE WHEN {_is_non_constant_sql(x)} AND {_is_non_constant_sql(y)} THEN {corr_sql} END"
    )


def _is_non_constant_sql(expr: str) -> str:
    """Build a `min < max` predicate, since floating-point error can give a constant column a nonzero variance."""
    return f"min({expr}) < max({expr})"
