"""Regression models on standardised `features` and a `label`."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from munipanel.ml import LABEL, SEED, SPLIT
from munipanel.ml.metrics import compute_regression_metrics
from munipanel.summaries import collect_summary

LINEAR_ITERATIONS = 50
# With constant labels, floating-point error yields gains up to about this size, which would cause spurious splits.
MIN_INFO_GAIN = 1e-7


def fit_linear(
    train_df: DataFrame, reg_param: float, elastic_net: float
) -> LinearRegressionModel:
    """Fit an elastic net with an unpenalised intercept. Features are already scaled, so standardisation is off."""
    return LinearRegression(
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=LINEAR_ITERATIONS,
        standardization=False,
    ).fit(train_df)


def fit_tree(
    train_df: DataFrame, max_depth: int, min_leaf: int
) -> DecisionTreeRegressionModel:
    """Fit a regression tree that minimises squared error."""
    tree = DecisionTreeRegressor(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        minInfoGain=MIN_INFO_GAIN,
        seed=SEED,
    )
    return tree.fit(train_df)


def fit_forest(
    train_df: DataFrame, num_trees: int, max_depth: int
) -> RandomForestRegressionModel:
    """Fit a random forest regressor."""
    return RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=SEED).fit(
        train_df
    )


def predict(df: DataFrame, model: Transformer | None) -> DataFrame:
    """Add a `prediction` column. It is null if `model` is None, as when there were too few rows to fit one."""
    return (
        df.withColumn("prediction", lit(None).cast("double"))
        if model is None
        else model.transform(df)
    )


def predict_with_models(
    df: DataFrame, models: Sequence[Transformer]
) -> tuple[DataFrame, list[Column]]:
    """Add one prediction column per model, and return the DataFrame and the new columns."""
    names = [f"prediction_{i}" for i in range(len(models))]
    for name, model in zip(names, models):
        df = model.transform(df).withColumnRenamed("prediction", name)
    return df, list(map(col, names))


def evaluate_predictions(df: DataFrame, predictions: Sequence[Column]) -> list[dict]:
    """Compute per-split metrics, such as `test_r2` and `train_mae`, for every prediction column in one pass."""
    long_df = df.select(
        SPLIT, LABEL, posexplode(array(*predictions)).alias("number", "prediction")
    )
    metrics = [{} for _ in predictions]
    for row in collect_summary(
        compute_regression_metrics(long_df, LABEL, "prediction", by=["number", SPLIT])
    ):
        metrics[row.number].update(
            {f"{row[SPLIT]}_{metric}": row[metric] for metric in ("mae", "rmse", "r2")}
        )
    return metrics


def map_weights_to_features(
    weights: Sequence[float], input_cols: Sequence[str], features: Sequence[str]
) -> dict[str, float]:
    """Map feature names to a model's coefficients or importances. Features that were not model inputs get 0."""
    return dict.fromkeys(features, 0.0) | dict(zip(input_cols, map(float, weights)))
