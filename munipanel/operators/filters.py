"""Row filters and audit counts of the rows they remove."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sqrt,
)

from munipanel.functions.aggregates import steady_variance
from munipanel.functions.expressions import all_of, quoted
from munipanel.functions.numeric import percentage

Rules = Mapping[str, Column]


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows that are non-null in all the given columns. Unlike `dropna`, this supports predicate pushdown."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def filter_valid(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep rows that pass every rule. A rule that evaluates to null counts as a failure."""
    return df.filter(all_of(rules.values()))


def filter_rejected(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep exactly the rows that `filter_valid` removes."""
    return df.filter(~all_of(rules.values()).eqNullSafe(True))


def removed_counts(rules: Rules) -> list[Column]:
    """Return aggregates counting the rows each rule removes. Use with `DataFrame.observe` to avoid an extra scan."""
    counts = _cumulative_pass_counts(rules)
    return [
        (before - after).alias(name)
        for name, before, after in zip(rules, counts, counts[1:])
    ]


def audit_filters(df: DataFrame, rules: Rules) -> DataFrame:
    """Count rows before and after each rule in one pass. A removed row is attributed to the first rule it fails."""
    counts_df = df.agg(array(*_cumulative_pass_counts(rules)).alias("counts"))
    rows_in = expr("counts[position]")
    rows_out = expr("counts[position + 1]")
    return counts_df.select(
        "counts", posexplode(lit(list(rules))).alias("position", "rule")
    ).select(
        expr("position + 1 AS step"),
        "rule",
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        (rows_in - rows_out).alias("removed"),
        percentage(rows_in - rows_out, expr("counts[0]")).alias("pct_removed"),
    )


def _cumulative_pass_counts(rules: Rules) -> list[Column]:
    return [count("*"), *map(count_if, accumulate(rules.values(), and_))]


def filter_latest_period(df: DataFrame, period_col: str) -> DataFrame:
    """Keep rows from the latest period. The period is collected first to enable partition pruning."""
    latest = df.agg(F.max(period_col)).first()[0]
    return df.filter(col(period_col) == lit(latest))


def drop_high_outliers(
    df: DataFrame, column: str, n_stddevs: float = 3.0, *, keep_nulls: bool = True
) -> DataFrame:
    """Drop rows at least `n_stddevs` sample standard deviations above the mean. A constant column has no outliers."""
    mean, stddev = df.agg(avg(column), sqrt(steady_variance(column))).first()
    value = col(column)
    is_inlier = value < mean + n_stddevs * stddev if stddev else value.isNotNull()
    return df.filter(is_inlier | value.isNull() if keep_nulls else is_inlier)
