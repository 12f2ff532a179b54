"""Binary classifiers on `features` and a 0/1 `label`."""

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession

from munipanel.ml import LABEL, SEED
from munipanel.scratch import new_scratch_path


def fit_tree_classifier(
    train: DataFrame, max_depth: int
) -> DecisionTreeClassificationModel:
    """Fit a decision tree. Predicted probabilities are the class proportions in each leaf."""
    # Declare both classes so the tree outputs two probabilities even if the training data has only one class.
    annotated_df = train.withMetadata(
        LABEL, {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    return DecisionTreeClassifier(maxDepth=max_depth, seed=SEED).fit(annotated_df)


def fit_logistic(
    train: DataFrame,
    max_iterations: int,
    reg_param: float = 0.0,
    weight: str | None = None,
) -> LogisticRegressionModel:
    """Fit a logistic regression with an intercept."""
    estimator = LogisticRegression(
        maxIter=max_iterations, regParam=reg_param, family="binomial"
    )
    return drop_training_summary(
        train.sparkSession,
        (estimator.setWeightCol(weight) if weight else estimator).fit(train),
    )


def drop_training_summary(spark: SparkSession, model: Model) -> Model:
    """Drop the model's training summary by saving and reloading the model.

    The summary references the session, which Spark 4.1 cannot serialize for tasks once it has observed metrics.
    """
    scratch_path = new_scratch_path(spark)
    model.save(scratch_path)
    return type(model).load(scratch_path)


def class_probability(label: int) -> Column:
    """Return the predicted probability of the given label."""
    return vector_to_array("probability")[label]
