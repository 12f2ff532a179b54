"""Predict each municipality's mean score for the next year from the current year's features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from munipanel.functions.hashing import TEST, TRAIN
from munipanel.ml import LABEL
from munipanel.ml.metrics import compute_regression_metrics
from munipanel.ml.numeric_features import (
    Standardiser,
    fit_medians,
    repartition_deterministically,
)
from munipanel.ml.regression import fit_tree, predict
from munipanel.operators.columns import cast_to_double
from munipanel.plans.catalog import MUNICIPALITY, PANEL_KEY, YEAR
from munipanel.plans.gold.panel import SCORE, has_enough_students, load_panel
from munipanel.plans.municipal.features import PREDICTORS
from munipanel.scratch import checkpointed
from munipanel.sources.lake import Lake, Table

INPUT_FEATURES = (SCORE, *PREDICTORS)
TREE_PARAMS = {"max_depth": 8, "min_leaf": 10}
PROJECTIONS = Table("predictions", "next_year")


def add_next_year_label(panel: DataFrame) -> DataFrame:
    """Filter to rows with enough students, add next year's score as the label, and assign each row a `role`.

    The latest year is used for projection and the previous year for backtesting, so the latest scores never leak
    into training.
    """
    df = checkpointed(
        cast_to_double(
            panel.filter(has_enough_students()).select(*PANEL_KEY, *INPUT_FEATURES),
            INPUT_FEATURES,
        )
    )
    latest_year = lit(df.agg(F.max(YEAR)).first()[0]).cast("int")
    next_year_window = Window.partitionBy(MUNICIPALITY).orderBy(YEAR).rangeBetween(1, 1)
    role = (
        when(col(YEAR) == latest_year, "projection")
        .when(col(LABEL).isNull(), "unpaired")
        .when(col(YEAR) == latest_year - 1, TEST)
        .otherwise(TRAIN)
    )
    return df.withColumn(LABEL, F.max(SCORE).over(next_year_window)).withColumn(
        "role", role
    )


def project_scores(lake: Lake, panel: DataFrame) -> DataFrame:
    """Fit a decision tree on the earlier years, write predictions for every row, and report backtest metrics."""
    df, model = add_next_year_label(panel), None
    train = checkpointed(df.filter(col("role") == TRAIN))
    if medians := fit_medians(train, INPUT_FEATURES):
        standardiser = Standardiser.fit(train.fillna(medians), list(medians))
        preprocessor = standardiser.preparation(medians)
        model = fit_tree(
            repartition_deterministically(
                preprocessor.transform(train), PANEL_KEY, standardiser.n_rows
            ),
            **TREE_PARAMS,
        )
        df = preprocessor.transform(df)
    columns = (
        *PANEL_KEY,
        "role",
        SCORE,
        f"{LABEL} AS actual_next",
        "prediction AS predicted_next",
    )
    projections = lake.write(PROJECTIONS, predict(df, model).selectExpr(*columns))
    backtest = projections.filter(col("role") == TEST)
    lake.report(
        "next_year_backtest",
        compute_regression_metrics(backtest, "actual_next", "predicted_next"),
    )
    return projections


def next_year_score_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's predicted mean score for the next year, with the actual score where available."""
    return project_scores(Lake.scratch(spark), load_panel(spark, data_dir))
