"""Left joins that preserve row counts, and join match rate metrics."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from munipanel.functions.expressions import quoted
from munipanel.scratch import checkpointed

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEYS = 10_000

_WORD_BYTES = 8


def union_tables(tables: Mapping[str | int, DataFrame], name: str) -> DataFrame:
    """Union the tables by column name, prepending a column `name` that holds each table's key."""
    labelled_dfs = (df.select(lit(key).alias(name), "*") for key, df in tables.items())
    return reduce(lambda acc, df: acc.unionByName(df), labelled_dfs)


def fill_missing_keys(
    summary_df: DataFrame, key: str, values: Sequence, count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per listed value of `key`. Missing keys get 0 in `count_cols` and null in other columns."""
    keys_df = summary_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(values))).alias(key)
    )
    return keys_df.join(summary_df, key, "left").fillna(0, list(count_cols))


def left_join_sources(
    spine: DataFrame, sources: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left-join sources to a spine. Each source must be unique on its join keys.

    All inputs are aggregated to their keys, so there is no key skew, and Spark picks each join strategy from
    runtime statistics.
    """
    for source, keys in sources:
        spine = spine.join(source, list(keys), "left")
    return spine


def row_bytes(df: DataFrame) -> Column:
    """Return each row's in-memory size in bytes, computed from its values rather than from statistics."""
    return expr(f"bigint({_size_of(df.schema, '')})")


def _size_of(dtype: DataType, path: str) -> str:
    if isinstance(dtype, StructType):
        prefix = f"{path}." if path else ""
        return " + ".join(
            [
                str(_WORD_BYTES),
                *(
                    _size_of(field.dataType, prefix + quoted(field.name))
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, (StringType, BinaryType)):
        return f"{2 * _WORD_BYTES} + coalesce(octet_length({path}), 0)"
    if dtype.typeName() in ("array", "map"):
        return f"{2 * _WORD_BYTES} + {_WORD_BYTES} * coalesce(octet_length(to_json({path})), 0)"
    return str(_WORD_BYTES)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join a stored or checkpointed lookup, unique on `keys`, to facts whose join keys may be skewed.

    A lookup of at most `BROADCAST_BYTES` is broadcast in full. Otherwise only the rows for the `HOT_KEYS` most
    frequent keys are broadcast, up to the same size limit, so their facts avoid a shuffle and the remaining
    facts are shuffled evenly. Pass `lookup_bytes` if an upper bound is already known.
    """
    keys = list(keys)
    if lookup_bytes is None:
        lookup_bytes = lookup.agg(F.sum(row_bytes(lookup))).first()[0] or 0
    if lookup_bytes <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), keys, "left")

    # Route rows by key hash, which is also defined for null keys; the final joins still compare the actual keys.
    facts, lookup = (df.withColumn("_route", xxhash64(*keys)) for df in (facts, lookup))
    top_keys = checkpointed(
        facts.groupBy("_route").count().orderBy(desc("count"), "_route").limit(HOT_KEYS)
    )
    key_sizes = lookup.select("_route", row_bytes(lookup).alias("n_bytes")).join(
        broadcast(top_keys), "_route"
    )
    cumulative_bytes = F.sum("n_bytes").over(Window.orderBy(desc("count"), "_route"))
    overflow_keys = key_sizes.withColumn("n_bytes", cumulative_bytes).filter(
        col("n_bytes") > BROADCAST_BYTES
    )
    hot_keys = broadcast(
        checkpointed(
            top_keys.select("_route").join(overflow_keys, "_route", "left_anti")
        )
    )
    hot_facts, hot_lookup = (
        df.join(hot_keys, "_route", "left_semi").drop("_route")
        for df in (facts, lookup)
    )
    other_facts = facts.join(hot_keys, "_route", "left_anti").drop("_route")
    return hot_facts.join(broadcast(hot_lookup), keys, "left").unionByName(
        other_facts.join(lookup.drop("_route").hint("merge"), keys, "left")
    )


def compute_match_rates(
    spine: DataFrame, source: DataFrame, key: str, period_col: str
) -> DataFrame:
    """Compute the match rate and the counts of matched, unused and duplicate source keys per period.

    The spine must be unique on key and period. A source without the period column applies to every period.
    """
    period_keys = [period_col] if period_col in source.columns else []
    key_counts_df = source.groupBy(key, *period_keys).agg(
        count("*").alias("n_source_rows")
    )
    matches_df = (
        spine.join(key_counts_df, [key, *period_keys], "left")
        .groupBy(period_col)
        .agg(count("*").alias("n_panel"), count("n_source_rows").alias("n_matched"))
    )
    totals_df = key_counts_df.groupBy(*period_keys).agg(
        expr(
            "named_struct('n_keys', count(*), 'n_repeated', count_if(n_source_rows > 1)) AS offer"
        )
    )
    joined_df = (
        matches_df.join(totals_df, period_col, "left")
        if period_keys
        else matches_df.withColumn("offer", totals_df.scalar())
    )
    return joined_df.selectExpr(
        period_col,
        "n_panel",
        "n_matched",
        "n_matched / n_panel AS match_rate",
        "coalesce(offer.n_keys, 0) - n_matched AS n_unused",
        "coalesce(offer.n_repeated, 0) AS n_repeated",
    )
