"""Linear and decision tree regression models for a municipality's mean score.

If there are too few training rows, the model is None and its predictions and metrics are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from munipanel.functions.hashing import TEST, TRAIN, hash_split, key_digest
from munipanel.ml import LABEL, SEED, SPLIT
from munipanel.ml.metrics import compute_regression_metrics
from munipanel.ml.regression import (
    map_weights_to_features,
    fit_linear,
    fit_tree,
    predict,
    predict_with_models,
    evaluate_predictions,
)
from munipanel.ml.selection import find_trial, build_param_grid, mark_best, strip_models
from munipanel.operators.ranking import top_k
from munipanel.plans.catalog import PANEL_KEY
from munipanel.plans.gold.panel import (
    SCORE,
    select_all_years,
    has_enough_students,
    load_panel,
)
from munipanel.plans.municipal.features import (
    PREDICTORS,
    ModelFrame,
    load_model_frame,
    panel_split,
    prepare_panel,
)
from munipanel.scratch import checkpointed
from munipanel.session import map_concurrently, run_concurrently
from munipanel.sources.lake import Lake, Table
from munipanel.summaries import create_summary_df

# Default hyperparameters and the search grids used for tuning.
DEFAULT_LINEAR_PARAMS = {"reg_param": 0.1, "elastic_net": 0.0}
DEFAULT_TREE_PARAMS = {"max_depth": 10, "min_leaf": 5}
LINEAR_GRID = build_param_grid(
    reg_param=(0.0, 0.01, 0.1, 0.5), elastic_net=(0.0, 0.5, 1.0)
)
TREE_GRID = build_param_grid(max_depth=(3, 5, 8, 10, 15), min_leaf=(1, 5, 10))
VALIDATION_TRAIN_PERCENT = 75

LINEAR_MODEL = "score_linear"
TREE_MODEL = "score_tree"
MODEL_COMPARISON = Table("gold", "score_models")

_GRID_METRICS_SCHEMA = "n_train bigint, n_test bigint, train_r2 double, test_r2 double, test_rmse double, is_best boolean"


def train_linear_model(
    frame: ModelFrame, params: Mapping = DEFAULT_LINEAR_PARAMS
) -> Transformer | None:
    """Fit a linear regression with `params`, or return None if there are fewer than two training rows."""
    return fit_linear(frame.train, **params) if frame.n_train >= 2 else None


def train_tree_model(
    frame: ModelFrame, params: Mapping = DEFAULT_TREE_PARAMS
) -> Transformer | None:
    """Fit a regression tree with `params`, or return None if there are no training rows."""
    return fit_tree(frame.train, **params) if frame.n_train else None


def sweep_linear(frame: ModelFrame) -> list[dict]:
    """Grid search the regularisation parameters.

    The L1/L2 mix has no effect when `reg_param` is 0, so those combinations share a single fit.
    """
    penalties = [
        (params["reg_param"], params["reg_param"] and params["elastic_net"])
        for params in LINEAR_GRID
    ]
    params_by_penalty = {
        penalty: dict(zip(DEFAULT_LINEAR_PARAMS, penalty)) for penalty in penalties
    }
    models = map_concurrently(
        frame.rows.sparkSession,
        lambda params: train_linear_model(frame, params),
        params_by_penalty.values(),
    )
    models_by_penalty = dict(zip(params_by_penalty, models))
    return _evaluate_trials(
        frame, LINEAR_GRID, [models_by_penalty[penalty] for penalty in penalties]
    )


def sweep_trees(frame: ModelFrame) -> list[dict]:
    """Grid search the maximum tree depth and minimum leaf size."""
    models = map_concurrently(
        frame.rows.sparkSession,
        lambda params: train_tree_model(frame, params),
        TREE_GRID,
    )
    return _evaluate_trials(frame, TREE_GRID, models)


def _evaluate_trials(
    frame: ModelFrame,
    param_grid: Sequence[Mapping],
    models: Sequence[Transformer | None],
) -> list[dict]:
    model_metrics = (
        [{}] * len(models)
        if None in models
        else evaluate_predictions(*predict_with_models(frame.rows, models))
    )
    trials = [
        {**params, "model": model, **frame.sizes, **metrics}
        for params, model, metrics in zip(param_grid, models, model_metrics)
    ]
    return mark_best(trials, "test_r2", "is_best")


def coefficients(frame: ModelFrame, model: Transformer | None) -> list[dict]:
    """Return each selected feature's coefficient, in score points per standard deviation, and the intercept."""
    if model is None:
        return []
    terms = map_weights_to_features(
        model.coefficients.toArray(), frame.inputs, frame.kept
    ) | {"intercept": model.intercept}
    return [
        {"term": term, "coefficient": value, "n_train": frame.n_train}
        for term, value in terms.items()
    ]


def get_feature_importances(frame: ModelFrame, model: Transformer | None) -> list[dict]:
    """Rank the selected features by importance (share of squared error reduction) in a tree or forest."""
    importances = map_weights_to_features(
        [] if model is None else model.featureImportances.toArray(),
        frame.inputs,
        frame.kept,
    )
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    return [
        {"feature": name, "importance": importances[name], "place": rank}
        for rank, name in enumerate(ranked_features, start=1)
    ]


def prediction_errors(frame: ModelFrame, model: Transformer | None) -> DataFrame:
    """Return the prediction and absolute error for every training and test row."""
    abs_error = F.abs(col(LABEL) - col("prediction")).alias("abs_error")
    return predict(frame.rows, model).select(
        *PANEL_KEY, SPLIT, LABEL, "prediction", abs_error
    )


def score_panel(panel: DataFrame, pipeline: Transformer | None) -> DataFrame:
    """Score every panel row with a saved pipeline. `role` labels each row as train, test or unseen."""
    role = when(has_enough_students(), panel_split()).otherwise("unseen")
    return predict(panel, pipeline).select(
        *PANEL_KEY, role.alias("role"), col(SCORE).alias("actual"), "prediction"
    )


def tune_score_models(lake: Lake, panel: DataFrame) -> DataFrame:
    """Tune the linear and tree models, save the best of each, and write a comparison with the defaults."""
    frame = prepare_panel(panel)
    linear_trials, tree_trials = run_concurrently(
        lake.spark, lambda: sweep_linear(frame), lambda: sweep_trees(frame)
    )
    best_linear = find_trial(linear_trials, is_best=True)
    best_tree = find_trial(tree_trials, is_best=True)

    lake.report(
        "score_features",
        (
            row | {"kept": row["feature"] in frame.kept}
            for row in frame.imputed.summary()
        ),
    )
    lake.report("score_linear_grid", strip_models(linear_trials))
    lake.report("score_tree_grid", strip_models(tree_trials))
    lake.report("score_linear_coefficients", coefficients(frame, best_linear["model"]))
    lake.report(
        "score_tree_importances", get_feature_importances(frame, best_tree["model"])
    )
    best_models = {LINEAR_MODEL: best_linear["model"], TREE_MODEL: best_tree["model"]}
    fitted_names = [name for name, model in best_models.items() if model is not None]
    map_concurrently(
        lake.spark,
        lambda name: lake.save_model(name, frame.pipeline(best_models[name])),
        fitted_names,
    )

    def build_comparison_row(
        name: str, trial: Mapping, default_params: Mapping
    ) -> dict:
        return {
            **trial,
            "model": name,
            "setting": _format_params(trial, default_params),
            "n_features": len(frame.kept),
        }

    comparison_rows = [
        build_comparison_row(
            "linear_default",
            find_trial(linear_trials, **DEFAULT_LINEAR_PARAMS),
            DEFAULT_LINEAR_PARAMS,
        ),
        build_comparison_row(
            "tree_default",
            find_trial(tree_trials, **DEFAULT_TREE_PARAMS),
            DEFAULT_TREE_PARAMS,
        ),
        build_comparison_row("linear_best", best_linear, DEFAULT_LINEAR_PARAMS),
        build_comparison_row("tree_best", best_tree, DEFAULT_TREE_PARAMS),
    ]
    schema = (
        "model string, setting string, n_train bigint, n_test bigint, n_features int, "
        "train_r2 double, test_r2 double, test_mae double, test_rmse double"
    )
    return lake.write(
        MODEL_COMPARISON, create_summary_df(lake.spark, comparison_rows, schema)
    )


def validate_score_models(panel: DataFrame) -> DataFrame:
    """Evaluate the tuned models on a test set excluded from preprocessing and model selection.

    The best test R-squared from a grid search is optimistically biased. The test set is therefore held out first,
    and imputation medians, features and hyperparameters come from a train/validation split of the remaining rows.
    """
    eligible_df = checkpointed(
        panel.filter(has_enough_students()).select(*PANEL_KEY, SCORE, *PREDICTORS)
    )
    frame = prepare_panel(
        eligible_df.filter(panel_split() == TRAIN),
        hash_split(PANEL_KEY, VALIDATION_TRAIN_PERCENT, SEED),
    )
    test_df = eligible_df.filter(panel_split() == TEST)
    sweeps = {
        "linear": (sweep_linear, DEFAULT_LINEAR_PARAMS),
        "tree": (sweep_trees, DEFAULT_TREE_PARAMS),
    }

    def validate_model(name: str) -> dict:
        sweep, default_params = sweeps[name]
        best_trial = find_trial(sweep(frame), is_best=True)
        pipeline = best_trial["model"] and frame.pipeline(best_trial["model"])
        metrics = compute_regression_metrics(
            predict(test_df, pipeline), SCORE, "prediction"
        ).first()
        return {
            "model": name,
            "setting": _format_params(best_trial, default_params),
            "n_train": best_trial["n_train"],
            "n_validation": best_trial["n_test"],
            "n_test": metrics.n,
            "validation_r2": best_trial.get("test_r2"),
            "test_r2": metrics.r2,
            "test_rmse": metrics.rmse,
        }

    schema = (
        "model string, setting string, n_train bigint, n_validation bigint, n_test bigint, "
        "validation_r2 double, test_r2 double, test_rmse double"
    )
    return create_summary_df(
        panel.sparkSession,
        map_concurrently(panel.sparkSession, validate_model, sweeps),
        schema,
    )


def sample_predictions(panel: DataFrame, n_rows: int = 15) -> DataFrame:
    """Return a deterministic sample of the best tree's test predictions for manual inspection."""
    df = select_all_years(panel, "departamento", SCORE, *PREDICTORS)
    frame = prepare_panel(df)
    errors_df = prediction_errors(
        frame, find_trial(sweep_trees(frame), is_best=True)["model"]
    )
    joined_df = df.select(*PANEL_KEY, "departamento").join(
        errors_df.filter(col(SPLIT) == TEST), list(PANEL_KEY)
    )
    return top_k(joined_df.drop(SPLIT), [key_digest(PANEL_KEY, SEED)], n_rows)


def _format_params(trial: Mapping, default_params: Mapping) -> str:
    return ", ".join(f"{name}={trial[name]}" for name in default_params)


def linear_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the default ridge regression."""
    frame = load_model_frame(spark, data_dir)
    terms = coefficients(frame, train_linear_model(frame))
    return create_summary_df(
        spark, terms, "term string, coefficient double, n_train bigint"
    )


def linear_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test metrics for each parameter combination in the linear grid."""
    trials = sweep_linear(load_model_frame(spark, data_dir))
    return create_summary_df(
        spark, trials, f"reg_param double, elastic_net double, {_GRID_METRICS_SCHEMA}"
    )


def tree_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions and errors of the default regression tree."""
    frame = load_model_frame(spark, data_dir)
    return prediction_errors(frame, train_tree_model(frame))


def tree_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test metrics for each parameter combination in the tree grid."""
    trials = sweep_trees(load_model_frame(spark, data_dir))
    return create_summary_df(
        spark, trials, f"max_depth int, min_leaf int, {_GRID_METRICS_SCHEMA}"
    )


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked feature importances of the best tree."""
    frame = load_model_frame(spark, data_dir)
    best_trial = find_trial(sweep_trees(frame), is_best=True)
    importance_rows = (
        {**best_trial, **row}
        for row in get_feature_importances(frame, best_trial["model"])
    )
    return create_summary_df(
        spark,
        importance_rows,
        "feature string, importance double, place int, max_depth int, min_leaf int",
    )


def score_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare features from `data_dir`, then tune, compare and save the score models."""
    return tune_score_models(Lake.scratch(spark), load_panel(spark, data_dir))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the default linear model, then use it to score the whole panel."""
    panel = checkpointed(
        load_panel(spark, data_dir).select(*PANEL_KEY, SCORE, *PREDICTORS)
    )
    frame = prepare_panel(panel)
    model = train_linear_model(frame)
    if model is None:
        return score_panel(panel, None)
    lake = Lake.scratch(spark)
    lake.save_model(LINEAR_MODEL, frame.pipeline(model))
    return score_panel(panel, lake.load_model(LINEAR_MODEL))


def validated_score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unbiased test metrics for the tuned linear and tree models."""
    return validate_score_models(load_panel(spark, data_dir))


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of 15 test predictions from the best tree."""
    return sample_predictions(load_panel(spark, data_dir))
