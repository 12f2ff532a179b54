"""K-means clustering of the latest year's municipalities by connectivity, poverty, coverage and scores."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, lag, lit

from munipanel.functions.aggregates import means
from munipanel.ml.clustering import CLUSTER, fit_kmeans, sweep_k
from munipanel.ml.numeric_features import (
    Standardiser,
    scaled_name,
    repartition_deterministically,
)
from munipanel.ml.selection import find_trial, mark_best, strip_models
from munipanel.operators.ranking import top_k_per_group
from munipanel.plans.catalog import MUNICIPALITY, PANEL_KEY, YEAR
from munipanel.plans.gold.panel import (
    DEPRIVATION,
    INTERNET,
    SCORE,
    select_all_years,
    has_enough_students,
    select_latest_year,
    load_panel,
)
from munipanel.plans.municipal.features import fit_imputation
from munipanel.sources.lake import Lake, Table
from munipanel.summaries import create_summary_df

CLUSTER_FEATURES = (
    INTERNET,
    "accesos_per_capita_5_16",
    DEPRIVATION,
    "pct_grupo_a",
    SCORE,
    "cobertura_neta",
)
CLUSTER_COUNTS = range(2, 9)
SWEEP_ITERATIONS = 40
FINAL_ITERATIONS = 60

TYPOLOGY_MODEL = "typologies"
TYPOLOGIES = Table("gold", "typologies")


@dataclass(frozen=True)
class Snapshot:
    """Imputed and standardised features for the latest year's municipalities with enough students."""

    points: DataFrame
    standardiser: Standardiser
    preparation: PipelineModel

    @property
    def coordinates(self) -> list[str]:
        return [scaled_name(feature) for feature in self.standardiser.informative()]


@dataclass(frozen=True)
class Typology:
    """Municipalities assigned to `k` clusters. With too few distinct points, there is one cluster and no model."""

    assignment: DataFrame
    k: int
    trials: list[dict]
    standardiser: Standardiser
    pipeline: PipelineModel | None


def prepare_snapshot(panel: DataFrame) -> Snapshot:
    """Impute and standardise the latest year's features for clustering."""
    latest_df = select_latest_year(
        panel, "departamento", "n_estudiantes", *CLUSTER_FEATURES
    )
    imputed = fit_imputation(latest_df.filter(has_enough_students()), CLUSTER_FEATURES)
    standardiser = Standardiser.fit(imputed.rows, list(imputed.medians))
    preprocessor = standardiser.preparation(imputed.medians)
    features_df = repartition_deterministically(
        preprocessor.transform(imputed.rows), PANEL_KEY, imputed.n_rows
    )
    return Snapshot(features_df, standardiser, preprocessor)


def sweep_cluster_counts(snapshot: Snapshot) -> list[dict]:
    """Evaluate each candidate k below the number of distinct points, and mark the best by silhouette score."""
    n_distinct = snapshot.points.select(*snapshot.coordinates).distinct().count()
    k_values = [k for k in CLUSTER_COUNTS if k < n_distinct]
    return mark_best(
        sweep_k(snapshot.points, snapshot.coordinates, k_values, SWEEP_ITERATIONS),
        "silhouette",
        "chosen",
    )


def cluster_municipalities(panel: DataFrame) -> Typology:
    """Cluster the municipalities using the k with the best silhouette score."""
    snapshot = prepare_snapshot(panel)
    trials = sweep_cluster_counts(snapshot)
    best_trial = find_trial(trials, chosen=True)
    if best_trial is None:
        k = 1
        pipeline = None
        clustered_df = snapshot.points.withColumn(CLUSTER, lit(0))
    else:
        k, model = best_trial["k"], best_trial["model"]
        if model.summary.numIter >= SWEEP_ITERATIONS:
            model = fit_kmeans(snapshot.points, k, FINAL_ITERATIONS)
        pipeline = PipelineModel([*snapshot.preparation.stages, model])
        clustered_df = model.transform(snapshot.points)
    assignments_df = clustered_df.select(
        *PANEL_KEY, "departamento", "n_estudiantes", *CLUSTER_FEATURES, CLUSTER
    )
    return Typology(assignments_df, k, trials, snapshot.standardiser, pipeline)


def describe_typology(typology: Typology) -> DataFrame:
    """Return each cluster's size, feature means in original units, and standardised centroid (`centre`)."""
    profiles_df = typology.assignment.groupBy(CLUSTER).agg(
        count("*").alias("n_municipios"),
        *means({feature: feature for feature in CLUSTER_FEATURES}),
    )
    return profiles_df.withColumn(
        "centre", array(*map(typology.standardiser.scaled, CLUSTER_FEATURES))
    )


def largest_members(assignments_df: DataFrame, k: int = 8) -> DataFrame:
    """Return the top `k` municipalities in each cluster by student count."""
    largest_df = top_k_per_group(
        assignments_df, [CLUSTER], [desc("n_estudiantes"), MUNICIPALITY], k
    )
    return largest_df.select(
        CLUSTER,
        "place",
        MUNICIPALITY,
        "departamento",
        "n_estudiantes",
        SCORE,
        INTERNET,
        DEPRIVATION,
    )


def store_typologies(lake: Lake, panel: DataFrame) -> DataFrame:
    """Write the cluster assignments, the model, and a single-file export named by cluster count and year."""
    typology = cluster_municipalities(panel)
    stored_df = lake.write(TYPOLOGIES, typology.assignment)
    year = stored_df.agg(F.max(YEAR)).first()[0]
    # coalesce(1) is safe because there is at most one row per five-digit municipality code.
    lake.write(
        Table("exports", f"typologies_k{typology.k}_ano{year}"), stored_df.coalesce(1)
    )
    lake.report("typology_k_sweep", strip_models(typology.trials))
    lake.report("typology_profiles", describe_typology(typology))
    if typology.pipeline is not None:
        lake.save_model(TYPOLOGY_MODEL, typology.pipeline)
    return stored_df


def track_cluster_changes(lake: Lake, panel: DataFrame) -> DataFrame:
    """Apply the saved model to every eligible municipality and year without refitting, and flag cluster changes."""
    eligible_df = panel.filter(has_enough_students())
    if any(trial["chosen"] for trial in lake.read_report("typology_k_sweep")):
        clustered_df = lake.load_model(TYPOLOGY_MODEL).transform(eligible_df)
    else:
        clustered_df = eligible_df.withColumn(CLUSTER, lit(0))
    window = Window.partitionBy(MUNICIPALITY).orderBy(YEAR)
    lag_columns = (
        lag(column).over(window).alias(f"previous_{column}")
        for column in (YEAR, CLUSTER)
    )
    cluster_changed = col(CLUSTER) != col(f"previous_{CLUSTER}")
    return clustered_df.select(*PANEL_KEY, CLUSTER, *lag_columns).withColumn(
        "moved", cluster_changed
    )


def typology_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the latest year's clustering model, then track each municipality's cluster across years."""
    lake = Lake.scratch(spark)
    panel = select_all_years(
        load_panel(spark, data_dir), "departamento", "n_estudiantes", *CLUSTER_FEATURES
    )
    store_typologies(lake, panel)
    return track_cluster_changes(lake, panel)


def municipal_typologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the municipalities in `data_dir`, and save the assignments and the model."""
    return store_typologies(Lake.scratch(spark), load_panel(spark, data_dir))


def typology_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the within-cluster sum of squares (for the elbow method) and silhouette score for each k."""
    trials = sweep_cluster_counts(prepare_snapshot(load_panel(spark, data_dir)))
    sweep_df = create_summary_df(
        spark, trials, "k int, n bigint, wcss double, silhouette double, chosen boolean"
    )
    return sweep_df.withColumnRenamed("n", "n_rows")


def typology_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each municipality cluster."""
    return describe_typology(cluster_municipalities(load_panel(spark, data_dir)))


def typology_top_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight municipalities with the most students in each cluster, as examples."""
    return largest_members(
        cluster_municipalities(load_panel(spark, data_dir)).assignment
    )
