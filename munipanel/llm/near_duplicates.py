"""Cluster near-duplicate documents by the weighted Jaccard similarity of their bags of word shingles.

1. Exact duplicates are collapsed into one node. Nodes are assigned to LSH buckets by their BagMinHash bands.
2. Each bucket member is verified against the bucket's most central member using the full texts. This connects
   a group of near duplicates of any size in a linear number of comparisons.
3. Buckets whose other members still span several clusters may contain more edges. An exact prefix filter on those
   members' shingles finds the candidate pairs that could reach the threshold, and these are verified too.

No bucket is capped or expanded into all its pairs, and any two similar texts that share a bucket end up in
the same cluster.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    first,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from munipanel.llm.arrays import build_list_array
from munipanel.llm.bagminhash import Bags, compute_band_keys, compute_signatures
from munipanel.llm.components import find_connected_components, with_component_root
from munipanel.llm.joins import (
    SaltedKeys,
    join_distinct_texts,
    join_summary,
    with_group_aggregates,
)
from munipanel.llm.tables import (
    read_table,
    document_order_key,
    text_digest,
    sanitize_text,
)
from munipanel.llm.tasks import iter_slices, make_text_udf
from munipanel.operators.joins import lookup_join
from munipanel.scratch import stage_to_parquet

_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityRule:
    """Texts are near duplicates if their bags of `shingle_words`-word shingles have similarity >= `threshold`.

    A pair with similarity `s` shares no bucket with probability `(1 - s ** band_rows) ** n_bands`: by default one
    in 20,000 at the threshold, and one in five billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_rows: int = 5


def cluster_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Assign each input row to a cluster, returning `doc_id`, `class_id`, `class_size` and `is_duplicate`.

    A cluster is a connected component of similar pairs. Its id is its minimum `doc_id`, and rows with any other
    id are duplicates. Texts with no words, including nulls, form one cluster, and a text shorter than a shingle
    only matches texts with the same words. Rows that share an id are each clustered by their own text; a cluster
    whose ids are all null has a null id. Other columns are ignored.
    """
    doc_digests, clusters = _cluster_texts(documents, rule)
    return lookup_join(doc_digests, clusters, ["digest"]).selectExpr(
        "doc_id",
        "if(class_size IS NULL, doc_id, class_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "class_size IS NOT NULL AND NOT doc_id <=> class_id AS is_duplicate",
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `cluster_duplicates` cluster, preserving all columns.

    Ties between different texts with that id are broken by minimum digest; duplicate rows are reduced to one.
    """
    doc_digests, clusters = _cluster_texts(documents, rule)
    key_cols = ["seniority", "digest"]
    clustered = lookup_join(
        doc_digests.withColumn("seniority", document_order_key()), clusters, ["digest"]
    )
    duplicate_keys = (
        clustered.filter("class_size > 0 AND NOT (leads AND doc_id <=> class_id)")
        .select(*key_cols)
        .distinct()
    )
    keyed = documents.select(
        struct("*"), document_order_key(), text_digest(sanitize_text())
    ).toDF("row", *key_cols)
    dedup_window = Window.partitionBy(*key_cols).orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduplicated = keyed.withColumn("place", row_number().over(dedup_window)).filter(
        "place = 1"
    )
    return deduplicated.join(duplicate_keys, key_cols, "left_anti").select("row.*")


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its cluster of exact and near duplicates."""
    return cluster_duplicates(read_table(spark, data_dir, "documents"))


def _cluster_texts(
    documents: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and `digest`, and multi-row clusters by digest (`leads` marks the representative)."""
    buckets_udf = make_text_udf(
        documents.sparkSession, partial(_compute_lsh_buckets, rule=rule), "array<long>"
    )
    hashed_docs = stage_to_parquet(
        documents.select(
            "doc_id",
            text_digest(sanitize_text()).alias("digest"),
            buckets_udf(sanitize_text()).alias("buckets"),
        )
    )
    digest_groups = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_copies"),
        first("buckets").alias("buckets"),
    )
    nodes = stage_to_parquet(
        digest_groups.withColumn("node", monotonically_increasing_id())
    )

    members = _get_bucket_members(nodes)
    candidate_nodes = stage_to_parquet(
        nodes.select("digest", "node").join(members, "node", "left_semi")
    )
    texts = stage_to_parquet(
        join_distinct_texts(documents, sanitize_text(), candidate_nodes).select(
            "node", "text"
        )
    )
    non_leaders = members.filter("node != leader")
    edges = _verify_candidate_pairs(
        non_leaders.selectExpr("node", "leader AS other"), texts, rule
    )
    roots = find_connected_components(edges)

    unresolved_nodes = (
        _filter_cross_cluster_keys(
            stage_to_parquet(with_component_root(non_leaders, roots)), "bucket"
        )
        .select("node", "root")
        .distinct()
    )
    extra_edges = _verify_candidate_pairs(
        _generate_candidate_pairs(texts.join(unresolved_nodes, "node"), rule),
        texts,
        rule,
    )
    if not extra_edges.isEmpty():
        roots = find_connected_components(edges.unionByName(extra_edges))

    aggregates = {
        "class_id": F.min("doc_id"),
        "class_size": F.sum("n_copies"),
        "first_node": min_by("node", struct(document_order_key(), "digest")),
    }
    clusters = with_group_aggregates(
        stage_to_parquet(with_component_root(nodes.drop("buckets"), roots)),
        ["root"],
        aggregates,
        "class_size > 1",
    )
    clusters = clusters.selectExpr(
        "digest", "class_id", "class_size", "node = first_node AS leads"
    )
    return hashed_docs.drop("buckets"), stage_to_parquet(clusters)


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket with its `leader`, the member with the largest total bucket size."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = with_group_aggregates(memberships, ["bucket"], {}, "n_rows > 1")
    scored = stage_to_parquet(
        shared_buckets.select(
            "bucket",
            "node",
            F.sum("n_rows").over(Window.partitionBy("node")).alias("company"),
        )
    )
    with_leader = with_group_aggregates(
        scored,
        ["bucket"],
        {"leader": max_by("node", struct("company", "node"))},
        "true",
    )
    return stage_to_parquet(with_leader.select("bucket", "node", "leader"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the pairs (`node`, `other`) that meet the threshold. Salted joins spread hot keys across tasks."""
    pairs = stage_to_parquet(pairs.distinct())
    if pairs.isEmpty():
        return pairs
    similarity_udf = make_text_udf(
        pairs.sparkSession,
        partial(_compute_bag_similarity, shingle_words=rule.shingle_words),
        "double",
    )
    with_node_text = SaltedKeys(pairs, ["node"]).join(pairs, texts, xxhash64("other"))
    with_both_texts = SaltedKeys(pairs, ["other"]).join(
        with_node_text, texts.toDF("other", "other_text"), xxhash64("node")
    )
    return stage_to_parquet(
        with_both_texts.filter(
            similarity_udf("text", "other_text") >= rule.threshold - _FLOAT_TOLERANCE
        ).select("node", "other")
    )


def _filter_cross_cluster_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one cluster."""
    return with_group_aggregates(
        df, [key_col], {"mixed": F.min("root") < F.max("root")}, "mixed"
    ).drop("mixed")


def _generate_candidate_pairs(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return all cross-cluster node pairs that pass the prefix and positional filters.

    A text's shingles are ordered by ascending frequency, excluding those found in no other cluster. A shingle's
    `reach` is the suffix length from that shingle on, an upper bound on the overlap if it is the first one shared.
    """
    shingle_udf = make_text_udf(
        nodes.sparkSession,
        partial(_extract_shingle_units, shingle_words=rule.shingle_words),
        "array<long>",
    )
    shingled = stage_to_parquet(
        nodes.select("node", "root", shingle_udf("text").alias("units"))
    )
    units = _filter_cross_cluster_keys(
        shingled.selectExpr(
            "node", "root", "size(units) AS size", "explode(units) AS unit"
        ),
        "unit",
    )
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("n_rows"), "unit")
    )
    threshold = rule.threshold - _FLOAT_TOLERANCE
    ranked = units.withColumn("reach", max_overlap).drop("n_rows")
    prefixes = stage_to_parquet(ranked.filter(col("reach") >= threshold * col("size")))

    overlap_ratio = threshold / (1 + threshold)
    cluster_stats = prefixes.groupBy("unit", "root").agg(
        count("*").alias("n_rows"), F.min("size").alias("size")
    )
    shingle_stats = cluster_stats.groupBy("unit").agg(
        count("*").alias("n_classes"),
        F.sum("n_rows").alias("n_rows"),
        F.min("size").alias("least_size"),
        max_by("root", "n_rows").alias("main_root"),
    )
    shared_prefixes = join_summary(
        prefixes, stage_to_parquet(shingle_stats.filter("n_classes > 1")), ["unit"]
    )
    candidates = stage_to_parquet(
        shared_prefixes.filter(
            col("reach") >= overlap_ratio * (col("size") + col("least_size"))
        )
    )
    index_prefixes = candidates.filter(col("reach") >= 2 * overlap_ratio * col("size"))
    # Split the join to avoid generating the many pairs within a shingle's dominant cluster.
    in_main = "root = main_root"
    not_in_main = "root != main_root"
    join_sides = (
        (index_prefixes, candidates.filter(not_in_main)),
        (index_prefixes.filter(not_in_main), candidates.filter(in_main)),
    )
    pair_filter = f"a.root != b.root AND a.size <= b.size AND least(a.reach, b.reach) >= {overlap_ratio}D * (a.size + b.size)"
    non_main_pairs, main_pairs = (
        a.alias("a")
        .join(b.alias("b"), "unit")
        .filter(pair_filter)
        .selectExpr("a.node AS node", "b.node AS other")
        for a, b in join_sides
    )
    return non_main_pairs.unionByName(main_pairs)


def _compute_lsh_buckets(texts: pa.Array, rule: SimilarityRule) -> pa.Array:
    keys = compute_band_keys(
        compute_signatures(
            Bags.of(texts, rule.shingle_words), rule.n_bands * rule.band_rows
        ),
        rule.n_bands,
    )
    return build_list_array(
        np.repeat(np.arange(len(texts)), rule.n_bands), len(texts), keys.ravel()
    )


def _compute_bag_similarity(
    texts: pa.Array, other_texts: pa.Array, shingle_words: int
) -> pa.Array:
    pairs = (
        (
            Bags.of(texts[row_slice], shingle_words),
            Bags.of(other_texts[row_slice], shingle_words),
        )
        for row_slice in iter_slices(other_texts)
    )
    return pa.array(
        np.concatenate([bags.similarity(other_bags) for bags, other_bags in pairs])
    )


def _extract_shingle_units(texts: pa.Array, shingle_words: int) -> pa.Array:
    row_indices, units = Bags.of(texts, shingle_words).units()
    return build_list_array(row_indices, len(texts), units.view(np.int64))
