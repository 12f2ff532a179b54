"""K-means, plus cohesion and separation metrics for any clustering. Distances are squared Euclidean."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, lit

from munipanel.functions.aggregates import steady_mean, steady_variance
from munipanel.functions.expressions import double_literal, quoted
from munipanel.ml import SEED
from munipanel.session import map_concurrently
from munipanel.summaries import collect_summary

CLUSTER = "cluster"
MAX_CLUSTERS = 1000

_METRIC_EXPRS = (
    "count(*) AS n",
    "sum(sq_distance) AS wcss",
    "avg(silhouette) AS silhouette",
)


def fit_kmeans(df: DataFrame, k: int, max_iterations: int) -> KMeansModel:
    """Fit k-means on `features`. The model writes its predictions to `cluster`."""
    return KMeans(k=k, maxIter=max_iterations, seed=SEED, predictionCol=CLUSTER).fit(df)


def sweep_k(
    df: DataFrame,
    feature_cols: Sequence[str],
    k_values: Sequence[int],
    max_iterations: int,
) -> list[dict]:
    """Fit k-means for each `k` concurrently. Each result has `k`, `model`, `n`, `wcss` and `silhouette`."""

    def run_trial(k: int) -> dict:
        model = fit_kmeans(df, k, max_iterations)
        return {
            "k": k,
            "model": model,
            **compute_overall_metrics(model.transform(df), CLUSTER, feature_cols),
        }

    return map_concurrently(df.sparkSession, run_trial, k_values)


def with_cluster_metrics(
    df: DataFrame, cluster_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Add each point's `sq_distance` to its cluster centroid, and its `silhouette` score.

    The mean squared distance from a point to a cluster equals its squared distance to the centroid plus the
    cluster's variance, so the exact silhouette needs no pairwise distances. Points in singleton clusters score 0,
    and the silhouette is null if there is only one cluster.
    """
    summary_df = df.groupBy(cluster_col).agg(
        count("*").alias("n"),
        array(*map(steady_mean, feature_cols)).alias("mean"),
        array(*(steady_variance(name, sample=False) for name in feature_cols)).alias(
            "variances"
        ),
    )
    clusters = sorted(collect_summary(summary_df, MAX_CLUSTERS))
    if not clusters:
        return df.withColumns(
            dict.fromkeys(["sq_distance", "silhouette"], lit(None).cast("double"))
        )

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        deltas = (
            f"({quoted(name)} - {double_literal(value)})"
            for name, value in zip(feature_cols, centroid)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    def select_by_cluster(exprs: Sequence[str]) -> str:
        return (
            "CASE _own "
            + " ".join(f"WHEN {i} THEN {expr}" for i, expr in enumerate(exprs))
            + " END"
        )

    distances = {
        f"_to_{i}": F.expr(squared_distance_sql(c.mean)) for i, c in enumerate(clusters)
    }
    mean_distances = [
        f"({name} + {double_literal(sum(c.variances))})"
        for name, c in zip(distances, clusters)
    ]
    intra_dist = select_by_cluster(
        [
            f"try_divide({d} * {c.n}, {c.n - 1})"
            for d, c in zip(mean_distances, clusters)
        ]
    )
    nearest_dist = f"least({', '.join(f'if(_own = {i}, NULL, {d})' for i, d in enumerate(mean_distances))})"
    silhouette = f"coalesce(try_divide({nearest_dist} - {intra_dist}, greatest({intra_dist}, {nearest_dist})), 0D)"
    cluster_idx = (
        array_position(lit([c[cluster_col] for c in clusters]), col(cluster_col)) - 1
    )
    return df.withColumns({"_own": cluster_idx, **distances}).selectExpr(
        *map(quoted, df.columns),
        f"{select_by_cluster(list(distances))} AS sq_distance",
        f"{silhouette if len(clusters) > 1 else 'double(NULL)'} AS silhouette",
    )


def compute_cluster_metrics(
    df: DataFrame, cluster_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute `n`, within-cluster sum of squares and mean silhouette per cluster and overall (null cluster)."""
    metrics_df = with_cluster_metrics(
        df.select(cluster_col, *feature_cols), cluster_col, feature_cols
    )
    return metrics_df.rollup(cluster_col).agg(*map(F.expr, _METRIC_EXPRS))


def compute_overall_metrics(
    df: DataFrame, cluster_col: str, feature_cols: Sequence[str]
) -> dict:
    """Compute `n`, `wcss` and `silhouette` over all points."""
    metrics_df = with_cluster_metrics(
        df.select(cluster_col, *feature_cols), cluster_col, feature_cols
    )
    return metrics_df.selectExpr(*_METRIC_EXPRS).first().asDict()
