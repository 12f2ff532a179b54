"""Training, evaluation and comparison of the four staff models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from munipanel.functions.hashing import TEST
from munipanel.ml import LABEL, SPLIT
from munipanel.ml.clustering import CLUSTER, compute_overall_metrics
from munipanel.ml.metrics import (
    classification_report,
    compute_auc_metrics,
    compute_regression_metrics,
)
from munipanel.operators.comparisons import OVERALL
from munipanel.plans.staff.features import (
    SCALED_FEATURE_COLUMNS,
    PreparedStaff,
    load_staff,
    prepare_staff,
)
from munipanel.plans.staff.models import (
    CLASSIFIERS,
    assign_segments,
    predict_attrition,
    predict_salaries,
)
from munipanel.session import run_concurrently
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import read_raw
from munipanel.summaries import collect_summary, create_summary_df

METRICS = {
    **dict.fromkeys(
        CLASSIFIERS, ("accuracy", "precision", "recall", "f1", "auc_roc", "auc_pr")
    ),
    "salary": ("mae", "mse", "rmse", "r2"),
    "segments": ("wcss", "silhouette"),
}
STAFF_MODELS = Table("gold", "staff_models")


def compare_staff_models(lake: Lake, employees: DataFrame) -> DataFrame:
    """Write one row per model and metric. Evaluate supervised models on the test set and clustering on all rows."""
    staff = prepare_staff(lake, employees)
    classifier_metrics, salary_metrics, segment_metrics = run_concurrently(
        lake.spark,
        lambda: _evaluate_classifiers(lake, staff),
        lambda: compute_regression_metrics(
            _filter_test_rows(predict_salaries(lake, staff)), "salario", "prediction"
        )
        .first()
        .asDict(),
        lambda: compute_overall_metrics(
            assign_segments(staff), CLUSTER, SCALED_FEATURE_COLUMNS
        ),
    )
    scores = {
        **classifier_metrics,
        "salary": salary_metrics,
        "segments": segment_metrics,
    }
    records = (
        {
            "model": model,
            "metric": metric,
            "n": scores[model].get("n", 0),
            "score": scores[model].get(metric),
        }
        for model, metrics in METRICS.items()
        for metric in metrics
    )
    schema = "model string, metric string, n bigint, score double"
    return lake.write(STAFF_MODELS, create_summary_df(lake.spark, records, schema))


def _filter_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(col(SPLIT) == TEST)


def _confusion_report(predictions: DataFrame) -> DataFrame:
    return classification_report(predictions, LABEL, "prediction", [0, 1], by=["model"])


def _evaluate_classifiers(lake: Lake, staff: PreparedStaff) -> Mapping[str, dict]:
    predictions = _filter_test_rows(predict_attrition(staff)).withColumn(
        "has_left", col(LABEL) == 1
    )
    scores = {name: {} for name in CLASSIFIERS}
    for row in lake.report("attrition_confusion", _confusion_report(predictions)):
        if row["class"] == OVERALL and row["n"]:
            scores[row["model"]].update(row, accuracy=row["recall"])
    for auc_row in collect_summary(
        compute_auc_metrics(predictions, "has_left", "probability", by=["model"])
    ):
        scores[auc_row.model].update(auc_row.asDict())
    return scores


def employee_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end staff model comparison on `data_dir`."""
    return compare_staff_models(
        Lake.scratch(spark), read_raw(spark, data_dir, "employees")
    )


def attrition_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set confusion matrix for each attrition classifier."""
    return _confusion_report(
        _filter_test_rows(predict_attrition(load_staff(spark, data_dir)))
    )
