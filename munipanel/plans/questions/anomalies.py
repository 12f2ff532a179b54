"""Question 8: municipalities with high connectivity but low scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc

from munipanel.operators.comparisons import compare_subset, flag_quadrant
from munipanel.operators.ranking import top_k
from munipanel.plans.gold.panel import (
    DEPRIVATION,
    INTERNET,
    SCORE,
    has_enough_students,
    select_latest_year,
    load_panel,
)

CONTEXT_COLUMNS = (DEPRIVATION, "pct_grupo_a", "cobertura_neta", "desercion")
PROFILE_MEANS = {
    "avg_pct_internet": INTERNET,
    "avg_punt": SCORE,
    "avg_privacion": DEPRIVATION,
    "avg_pct_grupo_a": "pct_grupo_a",
    "avg_desercion": "desercion",
    "avg_cobertura": "cobertura_neta",
}


def find_anomalies(panel: DataFrame) -> DataFrame:
    """Return the latest year's municipalities in the top home internet quartile and the bottom score quartile."""
    anomalies_df = (
        _flag_anomalies(panel, *CONTEXT_COLUMNS)
        .filter("in_quadrant")
        .drop("in_quadrant")
    )
    return anomalies_df.withColumnsRenamed(
        {"high_threshold": "internet_threshold", "low_threshold": "score_threshold"}
    )


def profile_anomalies(panel: DataFrame) -> DataFrame:
    """Compare anomalies with that year's other municipalities on mean connectivity, scores, poverty and schooling."""
    return compare_subset(
        _flag_anomalies(panel, *CONTEXT_COLUMNS),
        "in_quadrant",
        "grupo",
        ("anomalous", "rest"),
        PROFILE_MEANS,
    )


def anomalies_by_department(panel: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` departments with the most anomalies."""
    counts_df = (
        _flag_anomalies(panel)
        .filter("in_quadrant")
        .groupBy("departamento")
        .agg(count("*").alias("n_anomalous"))
    )
    return top_k(counts_df, [desc("n_anomalous"), asc_nulls_last("departamento")], k)


def _flag_anomalies(panel: DataFrame, *context_columns: str) -> DataFrame:
    latest_df = select_latest_year(
        panel, "departamento", "n_estudiantes", SCORE, INTERNET, *context_columns
    )
    return flag_quadrant(
        latest_df.filter(has_enough_students()), high_in=INTERNET, low_in=SCORE
    )


def connected_low_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipalities with high connectivity but low scores."""
    return find_anomalies(load_panel(spark, data_dir))


def anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare high-connectivity, low-score municipalities with the rest."""
    return profile_anomalies(load_panel(spark, data_dir))


def anomaly_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments with the most high-connectivity, low-score municipalities."""
    return anomalies_by_department(load_panel(spark, data_dir))
