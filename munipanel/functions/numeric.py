"""Row-level arithmetic that is safe under ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from munipanel.functions.expressions import quoted

# Beyond this many decimal places, floating-point sums depend on row order.
STABLE_DECIMALS = 9


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up, even when floating-point summation turns an exact half into `x.xx4999999999`."""
    return F.round(F.round(value, STABLE_DECIMALS), decimals)


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return expr(
        f"CASE WHEN {quoted(denominator)} > 0 THEN {quoted(numerator)} / {quoted(denominator)} END"
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(part * 100.0, total)


def sum_index(columns: Sequence[str]) -> Column:
    """Sum the indicator columns. Return null if any is null, since a partial sum would understate the index."""
    return expr(" + ".join(map(quoted, columns)))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    col_sql = quoted(column)
    return expr(f"CASE WHEN abs({col_sql}) < double('inf') THEN {col_sql} END")


def bucketize(column: str, edges: Sequence[float], labels: Sequence) -> Column:
    """Map each value to its bucket label. Edges must be ascending, and each bucket includes its lower edge."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    value = col(quoted(column))
    bucket_expr = when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        bucket_expr = bucket_expr.when(value < edge, label)
    return bucket_expr.otherwise(labels[-1])
