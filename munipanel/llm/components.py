"""Connected components, based on Kiveris et al., "Connected components in MapReduce and beyond" (2014)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from munipanel.executors import ship_library
from munipanel.llm.tasks import batch_by_size
from munipanel.operators.joins import lookup_join
from munipanel.scratch import stage_to_parquet

LINKS_PER_TASK = 1_000_000


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `links` is a materialized edge list (`node`, `other`). Each task first contracts its own edges into stars.
    Large-star and small-star steps then merge the stars across tasks, in a number of iterations that is
    logarithmic in the component size.
    """
    ship_library(links.sparkSession)
    coalesced = links.select("node", "other").coalesce(
        links.count() // links_per_task + 1
    )
    edges = stage_to_parquet(
        coalesced.mapInArrow(
            partial(_contract_local_edges, max_links=links_per_task),
            "node long, root long",
        )
    )
    while not _is_star_forest(edges):
        edges = stage_to_parquet(_small_star(stage_to_parquet(_large_star(edges))))
    return edges


def with_component_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`. An isolated node is its own root."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch], max_links: int
) -> Iterator[pa.RecordBatch]:
    for batch_group in batch_by_size(batches, len, max_links):
        edges = pa.Table.from_batches(batch_group)
        nodes, endpoints = np.unique(
            np.stack([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_child = parent < np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_child], "root": nodes[parent[is_child]]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, n_parents)")
    node_flags = endpoints.groupBy("node").agg(
        ((F.sum("n_parents") > 0) & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return stage_to_parquet(
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its smallest parent."""
    joined = lookup_join(edges, _get_min_parents(edges, "root"), ["root"])
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = lookup_join(edges, _get_min_parents(edges, "node"), ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
