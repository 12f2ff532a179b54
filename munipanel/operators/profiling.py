"""Data profiling: null counts, parse failures and distributions. Each takes one scan, regardless of column count."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    trim,
    when,
)

from munipanel.functions.aggregates import sum_if
from munipanel.functions.expressions import quoted
from munipanel.functions.numeric import percentage
from munipanel.operators.joins import fill_missing_keys
from munipanel.operators.ranking import with_row_number
from munipanel.scratch import checkpointed
from munipanel.summaries import create_summary_df


def preview(df: DataFrame, n_rows: int = 3) -> DataFrame:
    """Return each column's name, type and first values, one row per column so that wide tables stay readable."""
    head = [
        [None if value is None else str(value) for value in row]
        for row in df.take(n_rows)
    ]
    columns = (
        {
            "column_name": name,
            "type": dtype,
            "first_values": [row[index] for row in head],
        }
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    return create_summary_df(
        df.sparkSession,
        columns,
        "column_name string, type string, first_values array<string>",
    )


def null_counts(columns: Sequence[str]) -> list[Column]:
    """Return a null-count aggregate for each column, aliased to the column name."""
    return [
        expr(f"count_if({name} IS NULL) AS {name}") for name in map(quoted, columns)
    ]


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the row count, null count, null percentage and an all-null flag for each column."""
    columns = list(columns or df.columns)
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in columns)
    counts = df.agg(
        count("*").alias("n_rows"), expr(f"array({non_null_counts_sql}) AS n_filled")
    )
    n_null = expr("n_rows - n_filled[position]")
    return counts.select(
        "*", posexplode(lit(columns)).alias("position", "column_name")
    ).select(
        "column_name",
        "n_rows",
        n_null.alias("n_null"),
        percentage(n_null, col("n_rows")).alias("pct_null"),
        expr("n_rows > 0 AND n_filled[position] = 0 AS all_null"),
    )


def audit_parsing(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count missing, parsed and rejected (silently nulled by the parser) values in each string column."""
    outcomes = []
    for name, parser in parsers.items():
        text = col(name)
        is_missing = text.isNull() | (trim(text) == "") | (text == "NULL")
        outcome = (
            when(is_missing, "missing")
            .when(parser(name).isNotNull(), "parsed")
            .otherwise("rejected")
        )
        outcomes.append(
            struct(
                lit(name).alias("column_name"),
                outcome.alias("outcome"),
                text.alias("text"),
            )
        )
    outcome_counts = (
        df.select(inline(array(*outcomes)))
        .groupBy(
            "column_name",
            "outcome",
            expr("if(outcome = 'rejected', text, NULL) AS reject"),
        )
        .count()
    )
    conditions = {
        f"n_{outcome}": col("outcome") == outcome
        for outcome in ("missing", "parsed", "rejected")
    }
    summary = outcome_counts.groupBy("column_name").agg(
        *(
            sum_if(condition, "count").alias(name)
            for name, condition in conditions.items()
        ),
        expr(
            "min_by(reject, (-count, reject)) FILTER (WHERE reject IS NOT NULL) AS top_reject"
        ),
    )
    return fill_missing_keys(summary, "column_name", list(parsers), list(conditions))


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return count, null count, mean, sample stddev, min and max per numeric column, as numbers rather than strings."""
    structs_sql = ", ".join(
        f"named_struct('n', count({column}), 'n_null', count(*) - count({column}), 'mean', avg({column}), "
        f"'sd', stddev_samp({column}), 'lowest', double(min({column})), 'highest', double(max({column})))"
        for column in map(quoted, columns)
    )
    stats_by_column = map_from_arrays(lit(list(columns)), expr(f"array({structs_sql})"))
    summary = df.groupBy(*by).agg(stats_by_column.alias("figures"))
    return summary.select(*by, explode("figures").alias("variable", "of")).select(
        *by, "variable", "of.*"
    )


def count_categories(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows as `n` per `column_name` and `category` of string columns, optionally weighted by `weight`."""
    unpivoted = df.unpivot(
        [weight] if weight else [], list(columns), "column_name", "category"
    )
    return unpivoted.groupBy("column_name", "category").agg(
        (F.sum(weight) if weight else count("*")).alias("n")
    )


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and rank of each category, including null, and flag the non-null mode."""
    counts = count_categories(df, columns)
    ranked = with_row_number(
        counts, [desc("n"), asc_nulls_last("category")], by=["column_name"]
    )
    totals = ranked.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        expr("min(place) FILTER (WHERE category IS NOT NULL) AS mode_place"),
    )
    # Safe to broadcast: the totals have one row per profiled column.
    return ranked.join(broadcast(totals), "column_name").selectExpr(
        "column_name",
        "category",
        "n",
        "n / n_rows AS share",
        "place",
        "place <=> mode_place AS is_mode",
    )


def histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Return counts in equal-width bins from min to max, including empty bins, along with the overall mean."""
    counts = checkpointed(
        df.groupBy(col(column).cast("double").alias("value"))
        .count()
        .filter("value IS NOT NULL")
    )
    low, high, mean = counts.selectExpr(
        "min(value)", "max(value)", "sum(value * count) / sum(count)"
    ).first()
    if low is None:
        low = high = 0.0
    value_range = (high - low) or 1.0
    bin_index = least(
        floor(n_bins * (col("value") - low) / value_range), lit(n_bins - 1)
    ).cast("int")
    bin_counts = counts.groupBy(bin_index.alias("bin")).agg(F.sum("count").alias("n"))
    all_bins = fill_missing_keys(bin_counts, "bin", range(n_bins), ["n"]).select(
        "bin",
        (low + col("bin") * value_range / n_bins).alias("lower_edge"),
        (low + (col("bin") + 1) * value_range / n_bins).alias("upper_edge"),
        "n",
        lit(mean).cast("double").alias("overall_mean"),
    )
    return all_bins.filter("overall_mean IS NOT NULL")
