"""Staff models: attrition classification, salary regression and k-means segmentation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit

from munipanel.functions.aggregates import means
from munipanel.ml import LABEL, SPLIT
from munipanel.ml.classification import (
    class_probability,
    fit_logistic,
    fit_tree_classifier,
)
from munipanel.ml.clustering import CLUSTER, fit_kmeans, sweep_k, with_cluster_metrics
from munipanel.ml.regression import map_weights_to_features, fit_linear, predict
from munipanel.ml.selection import find_trial, strip_models
from munipanel.operators.joins import union_tables
from munipanel.plans.staff.features import (
    SCALED_FEATURE_COLUMNS,
    FEATURE_COLUMNS,
    PreparedStaff,
    load_staff,
    filter_training_rows,
)
from munipanel.session import map_concurrently
from munipanel.sources.lake import Lake
from munipanel.summaries import create_summary_df

CLASSIFIERS = {
    "tree": partial(fit_tree_classifier, max_depth=3),
    "logistic": partial(fit_logistic, max_iterations=20),
}
SALARY_FEATURES = tuple(name for name in FEATURE_COLUMNS if name != "salario")
SALARY_REG_PARAM = 0.1
SEGMENTS = 3
SEGMENT_COUNTS = range(2, 7)
SEGMENT_ITERATIONS = 20


def predict_attrition(staff: PreparedStaff) -> DataFrame:
    """Return the attrition probability and the prediction at a 0.5 threshold, per classifier and employee."""
    features_df = staff.with_features()

    def fit_and_score(name: str) -> DataFrame:
        if not staff.n_train:
            return features_df.select(
                "id", SPLIT, LABEL, lit(None).cast("double").alias("probability")
            )
        scored_df = CLASSIFIERS[name](filter_training_rows(features_df)).transform(
            features_df
        )
        return scored_df.select(
            "id", SPLIT, LABEL, class_probability(1).alias("probability")
        )

    scored_df = union_tables(
        dict(
            zip(
                CLASSIFIERS,
                map_concurrently(features_df.sparkSession, fit_and_score, CLASSIFIERS),
            )
        ),
        "model",
    )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def predict_salaries(lake: Lake, staff: PreparedStaff) -> DataFrame:
    """Predict salary from the other features with ridge regression, and report the coefficients."""
    features_df = staff.with_features(SALARY_FEATURES).withColumn(LABEL, col("salario"))
    model = None
    if staff.n_train:
        model = fit_linear(
            filter_training_rows(features_df), SALARY_REG_PARAM, elastic_net=0.0
        )
        coefficients = map_weights_to_features(
            model.coefficients.toArray(),
            staff.standardiser.informative(SALARY_FEATURES),
            SALARY_FEATURES,
        )
        lake.report(
            "salary_coefficients", [coefficients | {"intercept": model.intercept}]
        )
    return predict(features_df, model).select("id", SPLIT, "salario", "prediction")


def assign_segments(staff: PreparedStaff) -> DataFrame:
    """Assign each employee a `cluster`. With no training rows, all scaled features are 0, so there is one cluster."""
    features_df = staff.with_features()
    if not staff.n_train:
        return features_df.withColumn(CLUSTER, lit(0))
    return fit_kmeans(features_df, SEGMENTS, SEGMENT_ITERATIONS).transform(features_df)


def sweep_segment_counts(staff: PreparedStaff) -> list[dict]:
    """Return the WCSS (for the elbow method) and silhouette score for each candidate k."""
    k_values = SEGMENT_COUNTS if staff.n_train else []
    return sweep_k(
        staff.with_features(), SCALED_FEATURE_COLUMNS, k_values, SEGMENT_ITERATIONS
    )


def describe_segments(clustered_df: DataFrame) -> DataFrame:
    """Return each segment's size, feature means, attrition rate and scaled centroid."""
    return clustered_df.groupBy(CLUSTER).agg(
        count("*").alias("n"),
        *means(
            {f"avg_{name}": name for name in FEATURE_COLUMNS}
            | {"attrition_rate": LABEL}
        ),
        array(*map(avg, SCALED_FEATURE_COLUMNS)).alias("centre"),
    )


def segment_staff(lake: Lake, staff: PreparedStaff) -> DataFrame:
    """Return each employee's cluster and squared distance to its centroid. Report the k sweep and segment profiles."""
    trials = sweep_segment_counts(staff)
    default_trial = find_trial(trials, k=SEGMENTS)
    clustered_df = (
        default_trial["model"].transform(staff.with_features())
        if default_trial
        else assign_segments(staff)
    )
    lake.report("staff_segment_sweep", strip_models(trials))
    lake.report("staff_segments", describe_segments(clustered_df))
    return with_cluster_metrics(clustered_df, CLUSTER, SCALED_FEATURE_COLUMNS).select(
        "id", CLUSTER, "sq_distance"
    )


def attrition_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict attrition with a shallow decision tree and a logistic regression."""
    return predict_attrition(load_staff(spark, data_dir))


def salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict salaries from age, tenure, satisfaction and department."""
    return predict_salaries(Lake.scratch(spark), load_staff(spark, data_dir))


def employee_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into three segments without using the attrition label."""
    return segment_staff(Lake.scratch(spark), load_staff(spark, data_dir))


def employee_segment_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clustering metrics across candidate values of k."""
    trials = sweep_segment_counts(load_staff(spark, data_dir))
    return create_summary_df(
        spark, trials, "k int, n bigint, wcss double, silhouette double"
    )


def employee_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the features and attrition rate of each employee segment."""
    return describe_segments(assign_segments(load_staff(spark, data_dir)))
