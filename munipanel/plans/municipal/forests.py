"""Random forest regression models for a municipality's mean score."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from munipanel.ml.regression import fit_forest, evaluate_predictions
from munipanel.ml.selection import mark_best
from munipanel.plans.gold.panel import load_panel
from munipanel.plans.municipal.features import (
    ModelFrame,
    load_model_frame,
    prepare_panel,
)
from munipanel.plans.municipal.regression import (
    get_feature_importances,
    prediction_errors,
)
from munipanel.session import map_concurrently
from munipanel.sources.lake import Lake, Table
from munipanel.summaries import create_summary_df

DEFAULT_FOREST_PARAMS = {"num_trees": 80, "max_depth": 10}
FOREST_SIZES = (50, 100, 150)
FOREST_DEPTHS = (5, 10, 15)
# Limit concurrency because training deep forests is memory-intensive.
MAX_CONCURRENT_FITS = 3

FOREST_MODEL = "score_forest"
FOREST_PREDICTIONS = Table("predictions", "forest_fit")


def sweep_forests(frame: ModelFrame) -> list[dict]:
    """Run a grid search over the number of trees and maximum depth."""

    def fit_and_evaluate(params: dict) -> dict:
        if not frame.n_train:
            return params | frame.sizes
        predictions = fit_forest(frame.train, **params).transform(frame.rows)
        return (
            params
            | frame.sizes
            | evaluate_predictions(predictions, [col("prediction")])[0]
        )

    grid = [
        {"num_trees": n_trees, "max_depth": depth}
        for n_trees, depth in product(FOREST_SIZES, FOREST_DEPTHS)
    ]
    return mark_best(
        map_concurrently(
            frame.rows.sparkSession, fit_and_evaluate, grid, MAX_CONCURRENT_FITS
        ),
        "test_r2",
        "is_best",
    )


def train_score_forest(lake: Lake, panel: DataFrame) -> DataFrame:
    """Fit and save the default forest, report its metrics and feature importances, and write its predictions."""
    frame = prepare_panel(panel)
    model = fit_forest(frame.train, **DEFAULT_FOREST_PARAMS) if frame.n_train else None
    predictions = lake.write(FOREST_PREDICTIONS, prediction_errors(frame, model))
    lake.report(
        "score_forest_metrics", evaluate_predictions(predictions, [col("prediction")])
    )
    lake.report("score_forest_importances", get_feature_importances(frame, model))
    if model is not None:
        lake.save_model(FOREST_MODEL, frame.pipeline(model))
    return predictions


def forest_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default forest, save it for later scoring, and return its predictions and errors."""
    return train_score_forest(Lake.scratch(spark), load_panel(spark, data_dir))


def forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set metrics for each combination of tree count and maximum depth."""
    schema = "num_trees int, max_depth int, n_train bigint, n_test bigint, test_r2 double, test_rmse double, is_best boolean"
    return create_summary_df(
        spark, sweep_forests(load_model_frame(spark, data_dir)), schema
    )
