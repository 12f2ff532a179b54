"""Train Spark ML's multilayer perceptron on examples pre-aggregated into class counts."""

import math
from bisect import insort
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    collect_list,
    explode,
    expr,
    get,
    lit,
    posexplode,
    struct,
    try_divide,
    xxhash64,
)

from munipanel.ml import FEATURES, LABEL, SEED
from munipanel.ml.classification import drop_training_summary
from munipanel.ml.numeric_features import repartition_deterministically
from munipanel.operators.ranking import with_row_number
from munipanel.scratch import checkpointed

CLASS_COUNTS = "class_counts"
BLOCK_SIZE = 128

_ROWS_PER_BUNDLE = 1000
# Each weighted block runs as one task, which holds one value per example and network unit in memory.
_MIN_BLOCKS = 48
_MAX_BLOCK_ELEMENTS = 2**23
_MIN_BLOCK_ROWS = 4000
# Stacked blocks share tasks, so they can be made small enough to fit in the CPU cache.
_SMALL_BLOCK_ROWS = 6000
_MAX_SMALL_BLOCKS = 2048
# Relative tolerance on the number of rows a block represents, which bounds the rounding error of every weight.
_WEIGHT_TOLERANCE = 0.001


class _ExampleRange(NamedTuple):
    """A range of `size` examples at offset `skipped` among those with count `n`, each with `left` unassigned rows."""

    left: int
    n: int
    skipped: int
    size: int


def parameter_count(layers: Sequence[int]) -> int:
    """Count the weights and biases of a network. `layers` includes the input and output layer sizes."""
    return sum((inputs + 1) * outputs for inputs, outputs in pairwise(layers))


def build_training_examples(
    counts_df: DataFrame, keys: Sequence[str], n_rows: int, n_units: int
) -> tuple[DataFrame, int]:
    """Return examples representing all `n_rows` rows in `class_counts`, and the block size to train with.

    `n_units` is the sum of the layer sizes. Inputs too small to fill weighted blocks are expanded to individual rows.
    """
    n_blocks = max(_MIN_BLOCKS, math.ceil(n_rows * n_units / _MAX_BLOCK_ELEMENTS))
    if n_rows < n_blocks * _MIN_BLOCK_ROWS:
        return expand_examples(counts_df, keys, n_rows), BLOCK_SIZE
    return _build_weighted_blocks(counts_df, n_blocks)


def build_stacked_examples(
    counts_df: DataFrame, keys: Sequence[str], n_rows: int, layers: Sequence[int]
) -> tuple[DataFrame, int]:
    """Like `build_training_examples`, but pack one weighted block per row, for networks up to the size of `layers`.

    With a block size of 1, the perceptron reads a longer vector as a pre-stacked block: all inputs, followed by
    all targets. Blocks then need no dedicated partition, and each feature vector uses its class proportions as a
    soft target instead of appearing once per label. Spark does not document this layout; a test checks it against
    training on individual rows.
    """
    n_small_blocks = min(n_rows // _SMALL_BLOCK_ROWS, _MAX_SMALL_BLOCKS)
    n_blocks = max(
        n_small_blocks, math.ceil(n_rows * sum(layers) / _MAX_BLOCK_ELEMENTS)
    )
    if n_blocks <= _MIN_BLOCKS or n_rows < n_blocks * _MIN_BLOCK_ROWS:
        return build_training_examples(counts_df, keys, n_rows, sum(layers))

    label_counts = [
        coalesce(F.sum(get(CLASS_COUNTS, label)), lit(0)) for label in range(layers[-1])
    ]
    target = array(*(try_divide(n, sum(label_counts)) for n in label_counts))
    totals_df = (
        counts_df.groupBy(FEATURES)
        .agg(sum(label_counts).alias("n"), target.alias("target"))
        .filter("n > 0")
    )
    assigned_df, block_sizes = _assign_blocks(totals_df, [FEATURES], n_blocks)
    n_cores = counts_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_blocks,
        n_cores
        * math.ceil(block_sizes.sum() * layers[0] / _MAX_BLOCK_ELEMENTS / n_cores),
    )
    partitioned_df = assigned_df.selectExpr(
        "int(block) AS block", FEATURES, "target", "copies"
    ).repartitionById(n_tasks, "block")
    example = struct(vector_to_array(FEATURES).alias("inputs"), "target")
    examples_df = partitioned_df.select(
        "block", explode(array_repeat(example, expr("int(copies)"))).alias("example")
    )
    blocks_df = examples_df.groupBy("block").agg(
        collect_list("example").alias("examples")
    )
    stacked = array_to_vector(
        expr("concat(flatten(examples.inputs), flatten(examples.target))")
    )
    # The label is a placeholder: the perceptron requires one but never reads past the block's last target.
    return (
        checkpointed(blocks_df.select(stacked.alias(FEATURES), lit(0).alias(LABEL))),
        1,
    )


def _build_weighted_blocks(
    counts_df: DataFrame, n_blocks: int
) -> tuple[DataFrame, int]:
    """Return `features` and `label` rows in `n_blocks` equally weighted partitions, and the largest block size.

    The perceptron's loss is the mean of the per-block means. A block in which every row occurs 7 times therefore
    contributes the same loss with one copy of each, provided that it has its own partition.
    """
    label_counts_df = counts_df.select(
        FEATURES, posexplode(CLASS_COUNTS).alias(LABEL, "n")
    ).filter("n > 0")
    totals_df = label_counts_df.groupBy(FEATURES, LABEL).agg(F.sum("n").alias("n"))
    assigned_df, block_sizes = _assign_blocks(totals_df, [LABEL, FEATURES], n_blocks)
    # The last blocks contain the most examples, so reverse the partition order to schedule them first.
    blocks_df = assigned_df.repartitionById(
        n_blocks, expr(f"int({n_blocks - 1} - block)")
    ).sortWithinPartitions("n", "place")
    checkpointed_df = checkpointed(blocks_df.select(FEATURES, LABEL, "copies"))
    repeated_label = expr(f"explode(array_repeat({LABEL}, int(copies)))")
    return checkpointed_df.select(FEATURES, repeated_label.alias(LABEL)), int(
        block_sizes.max()
    )


def _assign_blocks(
    totals_df: DataFrame, keys: Sequence[str], n_blocks: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the examples with their number of `copies` in each assigned `block`, and the block sizes.

    Examples must be unique on `keys`, with their count in `n`. Only the number of examples per count is collected
    to the driver, and N rows have fewer than `sqrt(2 * N)` distinct counts.
    """
    numbered_df = with_row_number(
        totals_df.withColumn("mixed", xxhash64(FEATURES)), ["mixed", *keys], by=["n"]
    )
    allocations = _plan_block_allocation(
        dict(numbered_df.groupBy("n").count().collect()), n_blocks
    )
    joined_df = numbered_df.join(
        broadcast(totals_df.sparkSession.createDataFrame(allocations)), "n"
    )
    block_sizes = np.bincount(
        allocations["block"], np.multiply(allocations["taken"], allocations["copies"])
    )
    return joined_df.filter("place > skipped AND place <= skipped + taken"), block_sizes


def _plan_block_allocation(
    examples_by_count: Mapping[int, int], n_blocks: int
) -> pa.Table:
    """Greedily allocate ranges of examples to blocks.

    Each output row gives a `block` its `copies` of `taken` examples with count `n`, starting at offset `skipped`.

    Each block uses the largest weight at which it can be filled, and takes the examples with the most unassigned
    rows. Weights therefore track the counts, and most examples are needed only once or twice. Rounding error
    carries over to the next block, and the last block takes the exact remainder, so every row is assigned.
    """
    n_rows = sum(n * size for n, size in examples_by_count.items())
    pending = sorted(
        _ExampleRange(n, n, 0, size) for n, size in examples_by_count.items()
    )
    allocations, n_assigned = [], 0
    for block in range(n_blocks):
        tolerance = (
            _WEIGHT_TOLERANCE / 2 * n_rows / n_blocks if block < n_blocks - 1 else 0
        )
        weight, capacity = _find_max_weight(
            pending, n_rows * (block + 1) // n_blocks - n_assigned, tolerance
        )
        n_assigned += weight * capacity
        while capacity:
            remaining, n, offset, size = pending.pop()
            copies = min(remaining // weight, capacity)
            taken = min(size, capacity // copies)
            capacity -= copies * taken
            allocations.append(
                {
                    "block": block,
                    "n": n,
                    "skipped": offset,
                    "taken": taken,
                    "copies": copies,
                }
            )
            for span in _ExampleRange(
                remaining - copies * weight, n, offset, taken
            ), _ExampleRange(remaining, n, offset + taken, size - taken):
                if span.left and span.size:
                    insort(pending, span)
    return pa.Table.from_pylist(allocations)


def _find_max_weight(
    pending: Sequence[_ExampleRange], n_rows: int, tolerance: float
) -> tuple[int, int]:
    """Return the largest weight at which pending examples total `n_rows` within `tolerance`, and the copies needed."""
    remaining = np.array([span.left for span in pending])
    sizes = np.array([span.size for span in pending])
    weights = np.arange(min(remaining.max(), n_rows), 0, -1)
    needed = np.rint(n_rows / weights).astype(int)
    is_close = np.abs(weights * needed - n_rows) <= tolerance
    return next(
        (int(weight), int(n))
        for weight, n in zip(weights[is_close], needed[is_close])
        if remaining // weight @ sizes >= n
    )


def expand_examples(
    counts_df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Expand `class_counts` into all `n_rows` rows of `features` and `label`, in an order determined by the keys.

    The perceptron does not support sample weights. Rows are shuffled in batches and exploded afterwards, so even
    a heavily skewed feature vector is distributed evenly.
    """
    label_counts_df = counts_df.select(
        *keys, FEATURES, posexplode(CLASS_COUNTS).alias(LABEL, "n")
    ).filter("n > 0")
    batches_df = label_counts_df.withColumn(
        "left", expr(f"explode(sequence(n, 1, -{_ROWS_PER_BUNDLE}))")
    )
    repeated_label = expr(
        f"explode(array_repeat({LABEL}, int(least(left, {_ROWS_PER_BUNDLE}))))"
    )
    return repartition_deterministically(
        batches_df, [*keys, LABEL, "left"], n_rows
    ).select(FEATURES, repeated_label.alias(LABEL))


def fit_network(
    train: DataFrame,
    layers: Sequence[int],
    max_iterations: int,
    block_size: int = BLOCK_SIZE,
) -> Transformer:
    """Fit a network with sigmoid hidden layers and a softmax output. Empty input gives uniform class probabilities."""
    if train.isEmpty():
        uniform = SQLTransformer(
            statement=f"SELECT *, 1D / {layers[-1]} AS even_share, 0D AS prediction FROM __THIS__"
        )
        return PipelineModel(
            [
                uniform,
                VectorAssembler(
                    inputCols=["even_share"] * layers[-1], outputCol="probability"
                ),
            ]
        )
    network = MultilayerPerceptronClassifier(
        layers=layers, maxIter=max_iterations, blockSize=block_size, seed=SEED
    )
    return drop_training_summary(train.sparkSession, network.fit(train))
