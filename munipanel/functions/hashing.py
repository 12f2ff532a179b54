"""Deterministic hash-based splits, samples and row fingerprints.

`randomSplit` and `sample` depend on the file layout and can change when a task is retried. Hashing the key
is reproducible and assigns all rows with the same key to the same split.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, expr, lit, md5, substring, when

from munipanel.functions.expressions import quoted

TRAIN = "train"
TEST = "test"


def key_digest(keys: Sequence[str], seed: int | None = None) -> Column:
    """Return the MD5 of the seed and keys joined by `|`. Sorting by it gives a reproducible pseudorandom order."""
    prefix = [] if seed is None else [lit(str(seed))]
    return md5(
        concat_ws("|", *prefix, *(expr(f"string({quoted(key)})") for key in keys))
    )


def percent_bucket(keys: Sequence[str], seed: int | None = None) -> Column:
    """Hash the keys into uniformly distributed buckets from 0 to 99."""
    return conv(substring(key_digest(keys, seed), 1, 8), 16, 10).cast("bigint") % 100


def hash_split(
    keys: Sequence[str], train_percent: int, seed: int | None = None
) -> Column:
    """Assign about `train_percent` percent of keys to `train` and the rest to `test`."""
    return when(percent_bucket(keys, seed) < train_percent, TRAIN).otherwise(TEST)


def in_sample(keys: Sequence[str], percent: int, seed: int) -> Column:
    """Return true for about the given percentage of keys, independently of any split with a different seed."""
    return percent_bucket(keys, seed) < percent


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the columns, for use as a join key or streaming state key.

    Spark's hash functions skip nulls, so each value is hashed with a null marker; otherwise `(null, 'a')` and
    `('a', null)` would collide.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return expr(
        f"named_struct('high', xxhash64('high', {hash_args}), 'low', xxhash64('low', {hash_args}))"
    )
