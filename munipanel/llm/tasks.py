"""Running array code in Spark tasks, on slices of text of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from munipanel.executors import ship_library

Part = TypeVar("Part")

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 1 << 12


def iter_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of at most `SLICE_ROWS` texts and `max_bytes` bytes. A longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        fitting = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = int(np.clip(fitting, start + 1, start + MAX_SLICE_ROWS))
        yield slice(start, stop)
        start = stop


def batch_by_size(
    parts: Iterable[Part], size: Callable[[Part], int], enough: int
) -> Iterator[list[Part]]:
    """Consecutive parts in pools, each of which closes as soon as its sizes add up to `enough`."""
    pool, total = [], 0
    for part in parts:
        pool.append(part)
        total += size(part)
        if total >= enough:
            yield pool
            pool, total = [], 0
    if pool:
        yield pool


def make_text_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that calls `compute(texts, *other columns)` on one slice of rows at a time."""
    ship_library(spark)

    def over_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(*(column[rows] for column in columns))
                for rows in iter_slices(columns[0])
            ]
        )

    over_slices.__name__ = getattr(compute, "func", compute).__name__
    # The flag only keeps Spark from computing the function a second time for a filter on its result.
    return arrow_udf(over_slices, returns).asNondeterministic()
