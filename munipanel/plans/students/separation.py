"""Metrics for how well subject scores separate the overall score bands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from munipanel.ml.clustering import compute_cluster_metrics
from munipanel.ml.metrics import compute_auc_metrics
from munipanel.operators.columns import to_long
from munipanel.operators.comparisons import OVERALL
from munipanel.operators.filters import filter_not_null
from munipanel.operators.joins import fill_missing_keys
from munipanel.plans.silver.exams import HIGH, load_exams
from munipanel.plans.students.features import BAND_COLUMN
from munipanel.sources.raw import SUBJECTS


def ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC and PR AUC of each subject score as a predictor of the high band."""
    exams = load_exams(spark, data_dir).withColumn("is_high", col(BAND_COLUMN) == HIGH)
    auc_df = compute_auc_metrics(
        to_long(exams, SUBJECTS, "subject", keep=["is_high"]),
        "is_high",
        "value",
        by=["subject"],
    )
    return fill_missing_keys(auc_df, "subject", SUBJECTS, ["n_pos", "n_neg"])


def silhouette_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohesion and separation metrics over the five subject scores, treating each band as a cluster."""
    exams = filter_not_null(load_exams(spark, data_dir), SUBJECTS).withColumnRenamed(
        BAND_COLUMN, "band"
    )
    return compute_cluster_metrics(exams, "band", SUBJECTS).fillna(OVERALL, ["band"])
