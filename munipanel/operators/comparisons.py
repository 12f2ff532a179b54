"""Comparisons between groups of rows.

Quantile-based operators scan their input more than once, so pass a stored or checkpointed DataFrame.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from munipanel.functions.aggregates import mean_if, means, pearson_corr
from munipanel.functions.numeric import bucketize
from munipanel.operators.columns import to_long
from munipanel.operators.filters import filter_not_null
from munipanel.operators.joins import fill_missing_keys
from munipanel.operators.quantiles import exact_quantiles

OVERALL = "ALL"


def with_quantile_bucket(
    df: DataFrame, column: str, n_buckets: int, bucket_col: str
) -> DataFrame:
    """Bucket a column by exact quantiles, adding the 1-based bucket number and its `lower_edge`.

    Equal values share a bucket, so duplicate edges leave buckets empty. Null values get a null bucket.
    """
    edges = exact_quantiles(
        df, [column], [i / n_buckets for i in range(1, n_buckets)]
    ).get(column, [])
    return df.withColumns(
        {
            bucket_col: bucketize(column, edges, range(1, len(edges) + 2)),
            "lower_edge": bucketize(column, edges, [None, *edges]).cast("double"),
        }
    )


def profile_by_quantile(
    df: DataFrame,
    column: str,
    n_buckets: int,
    bucket_col: str,
    outcomes: Mapping[str, str],
) -> DataFrame:
    """Compute the row count and mean outcomes for each non-empty quantile bucket of a column."""
    bucketed_df = with_quantile_bucket(
        filter_not_null(df, [column]), column, n_buckets, bucket_col
    )
    return bucketed_df.groupBy(bucket_col, "lower_edge").agg(
        count("*").alias("n"), *means(outcomes)
    )


def crosstab(
    df: DataFrame,
    by: str,
    pivot_col: str,
    pivot_values: Mapping[str, object],
    measure: str,
) -> DataFrame:
    """Per `by`, compute a measure's count `n_<label>` and mean `avg_<label>` for each labelled pivot value.

    Listing the values up front needs only one aggregation, whereas `pivot` needs two and leaves empty counts null.
    """
    conditions = {
        label: col(pivot_col) == value for label, value in pivot_values.items()
    }
    return df.groupBy(by).agg(
        *(
            count(when(condition, col(measure))).alias(f"n_{label}")
            for label, condition in conditions.items()
        ),
        *(
            mean_if(condition, measure).alias(f"avg_{label}")
            for label, condition in conditions.items()
        ),
    )


def stratified_correlation(
    df: DataFrame, x: str, y: str, stratum_col: str, strata: Sequence[str]
) -> DataFrame:
    """Compute the row count, correlation and `mean` of `y` per listed stratum and overall, in one aggregation."""
    summary_df = (
        filter_not_null(df, [x, y, stratum_col])
        .rollup(stratum_col)
        .agg(count("*").alias("n"), pearson_corr(x, y).alias("r"), avg(y).alias("mean"))
        .fillna(OVERALL, [stratum_col])
    )
    return fill_missing_keys(summary_df, stratum_col, [*strata, OVERALL], ["n"])


def compare_tails(
    df: DataFrame, column: str, low: float, high: float, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate the rows at or above the `high` quantile (`is_high`) and the others at or below the `low` quantile."""
    low_threshold, high_threshold = _quantile_thresholds(df, [column], [low, high])[
        column
    ]
    is_high = when(col(column) >= high_threshold, True).when(
        col(column) <= low_threshold, False
    )
    tails_df = filter_not_null(df.withColumn("is_high", is_high), ["is_high"])
    summary_df = tails_df.groupBy("is_high").agg(count("*").alias("n"), *agg_exprs)
    return summary_df.withColumn(
        "threshold", when(col("is_high"), high_threshold).otherwise(low_threshold)
    )


def compare_group_means(
    df: DataFrame, flag_col: str, measures: Sequence[str], variable_col: str
) -> DataFrame:
    """Compute each measure's count and mean for both values of a 0/1 flag, and the difference in means (`gap`)."""
    summary_df = crosstab(
        to_long(df, measures, variable_col, keep=[flag_col]),
        variable_col,
        flag_col,
        {"without": 0, "with": 1},
        "value",
    )
    filled_df = fill_missing_keys(
        summary_df, variable_col, measures, ["n_without", "n_with"]
    )
    return filled_df.withColumn("gap", col("avg_with") - col("avg_without"))


def flag_quadrant(
    df: DataFrame, high_in: str, low_in: str, low: float = 0.25, high: float = 0.75
) -> DataFrame:
    """Set `in_quadrant` for rows in the upper tail of `high_in` and lower tail of `low_in`, and add both thresholds."""
    thresholds = _quantile_thresholds(df, [high_in, low_in], [low, high])
    high_threshold = thresholds[high_in][1]
    low_threshold = thresholds[low_in][0]
    in_quadrant = (col(high_in) >= high_threshold) & (col(low_in) <= low_threshold)
    return df.withColumns(
        {
            "high_threshold": high_threshold,
            "low_threshold": low_threshold,
            "in_quadrant": in_quadrant.eqNullSafe(True),
        }
    )


def compare_subset(
    df: DataFrame,
    flag_col: str,
    group_col: str,
    labels: tuple[str, str],
    outcomes: Mapping[str, str],
) -> DataFrame:
    """Compute the count and mean outcomes of flagged rows and all other rows in one pass, without a set difference."""
    group = when(col(flag_col), labels[0]).otherwise(labels[1]).alias(group_col)
    return fill_missing_keys(
        df.groupBy(group).agg(count("*").alias("n"), *means(outcomes)),
        group_col,
        labels,
        ["n"],
    )


def _quantile_thresholds(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[Column]]:
    """Return each column's exact quantiles as literals, which are null for an all-null column."""
    quantiles = exact_quantiles(df, columns, probabilities)
    return {
        name: [
            lit(value).cast("double")
            for value in quantiles.get(name, [None] * len(probabilities))
        ]
        for name in columns
    }
