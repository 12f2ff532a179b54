"""Join helpers for skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from munipanel.functions.expressions import alias_columns
from munipanel.llm.tables import text_digest
from munipanel.scratch import stage_to_parquet

HOT_KEYS = 10_000
HOT_KEY_ROWS = 500
BROADCAST_DIGESTS = 1_000_000


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column], having: str
) -> DataFrame:
    """Keep the rows of groups that satisfy `having`, adding each group's `n_rows` and numeric `aggregates`.

    A window would send each group to a single task, so this aggregates map-side and joins the result back.
    `df` is read more than once and should be materialized.
    """
    summary = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), *alias_columns(aggregates)
    )
    return join_summary(df, stage_to_parquet(summary.filter(having)), keys)


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join to a materialized, fixed-width summary that has one row per key and an `n_rows` column.

    At most `HOT_KEYS` summary rows are broadcast: all of them if they fit, otherwise those of the largest groups,
    whose rows then avoid the shuffle. The remaining rows are shuffled, and each of their keys has at most
    `HOT_KEY_ROWS` rows or 1 / `HOT_KEYS` of all rows, whichever is larger.
    """
    keys = list(keys)
    if summary.count() <= HOT_KEYS:
        return df.join(broadcast(summary), keys)
    hot_keys = broadcast(_get_hot_keys(summary, keys))
    return df.join(hot_keys, keys).unionByName(
        df.join(hot_keys, keys, "left_anti").join(summary, keys)
    )


class SaltedKeys:
    """Salted joins for lookup tables whose rows (e.g. full texts) are too wide to broadcast even for hot keys alone.

    A hot key's rows are spread over salt buckets of about `HOT_KEY_ROWS` rows, with no more buckets than shuffle
    partitions, and its lookup row is replicated to each bucket. Only the bucket counts are broadcast, for at most
    `HOT_KEYS` keys.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        """Find the hot keys in `keys_df`, which must have the same key frequencies as the rows to be joined."""
        self._keys = list(keys)
        n_partitions = int(
            keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_buckets = least(ceil(col("n_rows") / HOT_KEY_ROWS), lit(n_partitions))
        hot_keys = _get_hot_keys(
            keys_df.groupBy(*keys).agg(count("*").alias("n_rows")), keys
        )
        self._shares = stage_to_parquet(
            hot_keys.select(*keys, n_buckets.alias("n_shares"))
        )
        self._any_hot = not self._shares.isEmpty()

    def join(
        self, df: DataFrame, lookup: DataFrame, salt: Column, how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left join. `salt` selects a row's bucket and must be deterministic across task retries."""
        if not self._any_hot:
            return df.join(lookup, self._keys, how)
        bucket_counts = broadcast(self._shares)
        n_buckets = coalesce("n_shares", lit(1))
        salted = df.withColumn("share", salt).join(bucket_counts, self._keys, "left")
        salted = salted.withColumn("share", pmod("share", n_buckets)).drop("n_shares")
        replicated = lookup.join(bucket_counts, self._keys, "left")
        replicated = replicated.withColumn(
            "share", explode(sequence(lit(0), n_buckets - 1))
        ).drop("n_shares")
        return salted.join(replicated, [*self._keys, "share"], how).drop("share")


def join_distinct_texts(
    documents: DataFrame, text: Column, digests: DataFrame
) -> DataFrame:
    """Add `text` to each row of `digests`, a materialized table that is unique on `digest`.

    Texts are deduplicated map-side before the shuffle. If `digests` has at most `BROADCAST_DIGESTS` rows, a
    broadcast semi-join also filters out unmatched texts before the shuffle.
    """
    texts = documents.select(text.alias("text")).withColumn(
        "digest", text_digest(col("text"))
    )
    if digests.count() <= BROADCAST_DIGESTS:
        digest_hashes = broadcast(digests.select(xxhash64("digest").alias("mark")))
        texts = texts.join(
            digest_hashes, xxhash64("digest") == col("mark"), "left_semi"
        )
    return texts.dropDuplicates(["digest"]).join(digests, "digest")


def _get_hot_keys(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        summary.filter(col("n_rows") > HOT_KEY_ROWS)
        .orderBy(desc("n_rows"), *keys)
        .limit(HOT_KEYS)
    )
