"""Test score models and typologies against exact solutions and on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from munipanel.ml.regression import fit_forest
from munipanel.plans.municipal import forests, regression, typologies
from munipanel.plans.municipal.features import impute_panel, panel_split, prepare_panel
from tests import brute_force
from tests.support import assert_rows, get_data_file_sizes, collect_sorted_rows


@pytest.fixture(scope="module")
def frame(panel):
    return prepare_panel(panel)


@pytest.fixture(scope="module")
def splits(frame):
    """Return (features, labels) for the train and test splits, in that order."""
    pdf = frame.rows.drop("features").toPandas()
    columns = [f"z_{name}" for name in frame.inputs]
    return [
        (subset[columns].values, subset.label.values)
        for subset in (pdf[pdf.split == s] for s in ("train", "test"))
    ]


def exact_r2(splits, reg_param=0.0, l1_ratio=0.0):
    weights, intercept = brute_force.elastic_net(*splits[0], reg_param, l1_ratio)
    return [brute_force.r_squared(y, x @ weights + intercept) for x, y in splits]


def r2_by_split(predictions):
    subsets = (predictions[predictions.split == split] for split in ("train", "test"))
    return [
        brute_force.r_squared(subset.label, subset.prediction) for subset in subsets
    ]


def get_ridge_coefficients(frame):
    records = regression.coefficients(frame, regression.train_linear_model(frame))
    return {record["term"]: record["coefficient"] for record in records}


def test_ridge_coefficients_match_exact_solution(frame, splits):
    weights, intercept = brute_force.elastic_net(*splits[0], 0.1)
    actual = get_ridge_coefficients(frame)
    assert actual == pytest.approx(
        {**dict(zip(frame.inputs, weights)), "intercept": intercept}, abs=1e-6
    )


def test_linear_sweep_matches_exact_solutions(frame, splits):
    trials = regression.sweep_linear(frame)
    assert len(trials) == 12
    for trial in trials:
        expected = exact_r2(splits, trial["reg_param"], trial["elastic_net"])
        assert [trial["train_r2"], trial["test_r2"]] == pytest.approx(
            expected, abs=1e-3
        )
    assert [trial["test_r2"] for trial in trials if trial["is_best"]] == [
        max(trial["test_r2"] for trial in trials)
    ]


def test_trees_predict_leaf_means_and_generalise_to_test_split(frame, splits):
    predictions = regression.prediction_errors(
        frame, regression.train_tree_model(frame)
    ).toPandas()
    leaves = (
        predictions[predictions.split == "train"]
        .groupby("prediction")
        .label.agg(["mean", "size"])
    )
    assert leaves["mean"].values == pytest.approx(leaves.index.values)
    assert leaves["size"].min() >= 5
    (train_r2, test_r2), (linear_train_r2, linear_test_r2) = r2_by_split(
        predictions
    ), exact_r2(splits)
    assert train_r2 > linear_train_r2
    assert test_r2 >= linear_test_r2 - 0.1

    trials = {
        (trial["max_depth"], trial["min_leaf"]): trial
        for trial in regression.sweep_trees(frame)
    }
    assert trials[10, 5]["test_r2"] == pytest.approx(test_r2)
    for min_leaf in (1, 5, 10):
        r2_by_depth = [
            trials[depth, min_leaf]["train_r2"] for depth in (3, 5, 8, 10, 15)
        ]
        assert r2_by_depth == sorted(r2_by_depth)
    (best,) = (trial for trial in trials.values() if trial["is_best"])
    assert best["test_r2"] >= linear_test_r2 - 0.05

    importances = regression.get_feature_importances(frame, best["model"])
    x, y = splits[0]
    most_correlated_feature = frame.inputs[
        np.argmax([abs(np.corrcoef(column, y)[0, 1]) for column in x.T])
    ]
    assert sum(record["importance"] for record in importances) == pytest.approx(1)
    assert most_correlated_feature in [record["feature"] for record in importances[:3]]


def test_saved_tuned_models_reproduce_reported_metrics(lake, panel):
    comparison = regression.tune_score_models(lake, panel).toPandas().set_index("model")
    for model_type, model_name in (
        ("linear", regression.LINEAR_MODEL),
        ("tree", regression.TREE_MODEL),
    ):
        best = comparison.loc[f"{model_type}_best"]
        assert best.test_r2 >= comparison.test_r2[f"{model_type}_default"]
        scored_pdf = regression.score_panel(
            panel, lake.load_model(model_name)
        ).toPandas()
        assert len(scored_pdf) == panel.count()
        assert set(scored_pdf.role) == {"train", "test", "unseen"}
        assert scored_pdf.prediction.notna().all()
        test = scored_pdf[scored_pdf.role == "test"]
        assert brute_force.r_squared(test.actual, test.prediction) == pytest.approx(
            best.test_r2
        )
        assert (test.actual - test.prediction).abs().mean() == pytest.approx(
            best.test_mae
        )
    assert len(lake.read_report("score_tree_grid")) == 15


def test_validation_has_no_test_set_leakage(panel):
    is_test = panel_split() == "test"
    corrupted_df = panel.withColumns(
        {
            name: when(is_test, col("ano") * 1.0).otherwise(col(name))
            for name in ("avg_punt_global", "desercion")
        }
    )
    baseline_metrics, corrupted_metrics = (
        regression.validate_score_models(df) for df in (panel, corrupted_df)
    )
    assert_rows(
        baseline_metrics.drop("test_r2", "test_rmse"),
        collect_sorted_rows(corrupted_metrics.drop("test_r2", "test_rmse")),
    )
    assert baseline_metrics.where("test_r2 > 0.3").count() == 2


def test_sampled_predictions_come_from_test_split(panel):
    sample_df = regression.sample_predictions(panel.where("ano >= 2021"))
    assert (
        sample_df.where(panel_split() == "test")
        .where("abs_error = abs(label - prediction)")
        .count()
        == 15
    )


def test_forest_meets_linear_baseline_and_reloads(lake, panel, splits):
    predictions = forests.train_score_forest(lake, panel)
    (train_r2, test_r2), (linear_train_r2, linear_test_r2) = r2_by_split(
        predictions.toPandas()
    ), exact_r2(splits)
    assert train_r2 > linear_train_r2
    assert test_r2 >= linear_test_r2 - 0.02
    assert lake.read_report("score_forest_metrics")[0]["test_r2"] == pytest.approx(
        test_r2
    )
    reloaded_predictions = regression.score_panel(
        panel, lake.load_model(forests.FOREST_MODEL)
    ).where("role <> 'unseen'")
    assert_rows(
        reloaded_predictions, collect_sorted_rows(predictions.drop("abs_error"))
    )


def test_forest_sweep_is_independent_of_partitioning(panel):
    subset_df = panel.where("n_estudiantes >= 200")
    trials, repartitioned_trials = (
        forests.sweep_forests(prepare_panel(df))
        for df in (subset_df, subset_df.repartition(5))
    )
    assert [(trial["num_trees"], trial["max_depth"]) for trial in trials] == [
        (n_trees, depth) for n_trees in (50, 100, 150) for depth in (5, 10, 15)
    ]
    assert [trial["test_r2"] for trial in trials] == pytest.approx(
        [trial["test_r2"] for trial in repartitioned_trials]
    )
    assert len({trial["test_r2"] for trial in trials if trial["max_depth"] == 5}) == 3


def test_forest_sweep_meets_linear_baseline_and_matches_refit(frame, splits):
    scores = {
        (trial["num_trees"], trial["max_depth"]): trial["test_r2"]
        for trial in forests.sweep_forests(frame)
    }
    linear_test_r2 = exact_r2(splits)[1]
    assert min(scores.values()) >= linear_test_r2 - 0.1
    assert max(scores.values()) >= linear_test_r2 - 0.02
    refit_predictions = regression.prediction_errors(
        frame, fit_forest(frame.train, 100, 5)
    )
    assert scores[100, 5] == pytest.approx(r2_by_split(refit_predictions.toPandas())[1])


def test_imputation_reports_null_counts_and_medians(lake, panel):
    impute_panel(lake, panel)
    values = panel.where("n_estudiantes >= 30").select("desercion").toPandas().desercion
    expected = {
        "feature": "desercion",
        "n_null": values.isna().sum(),
        "median": values.quantile(0.5, "lower"),
    }
    assert expected in lake.read_report("panel_medians")


def test_ridge_handles_constant_all_null_and_collinear_predictors(panel):
    degenerate_columns = {
        "desercion": lit(0.1),
        "aprobacion": expr("double(NULL)"),
        "poblacion_5_16": expr("3 * n_estudiantes"),
    }
    coefficients = get_ridge_coefficients(
        prepare_panel(panel.withColumns(degenerate_columns))
    )
    assert coefficients["desercion"] == 0
    assert coefficients["n_estudiantes"] != 0
    assert not {"aprobacion", "poblacion_5_16"} & set(coefficients)


def test_constant_label_yields_zero_coefficients_and_importances(panel):
    frame = prepare_panel(panel.withColumn("avg_punt_global", lit(250.37)))
    assert get_ridge_coefficients(frame) == pytest.approx(
        {**dict.fromkeys(frame.kept, 0), "intercept": 250.37}, abs=1e-9
    )
    assert {
        record["importance"]
        for record in regression.get_feature_importances(
            frame, regression.train_tree_model(frame)
        )
    } == {0}


def test_single_training_row_fits_tree_but_not_linear_model(panel):
    train = panel.where("n_estudiantes >= 30").where(panel_split() == "train")
    frame = prepare_panel(train.orderBy("cod_mpio", "ano").limit(1))
    assert regression.train_linear_model(frame) is None
    assert (
        regression.prediction_errors(frame, regression.train_tree_model(frame))
        .first()
        .abs_error
        == 0
    )


def test_typology_clustering_is_near_optimal(lake, panel):
    stored_df = typologies.store_typologies(lake, panel)
    pdf = stored_df.toPandas()
    trials = lake.read_report("typology_k_sweep")
    features = pdf[list(typologies.CLUSTER_FEATURES)]
    points = ((features - features.mean()) / features.std()).values
    assert [trial["k"] for trial in trials] == list(range(2, 9))
    for trial in trials:
        assert trial["wcss"] <= 1.5 * brute_force.best_wcss(points, trial["k"])

    (best,) = (trial for trial in trials if trial["chosen"])
    assigned_distances, nearest_distances = brute_force.distances_to_centroids(
        points, pdf.cluster
    )
    assert best["silhouette"] == max(trial["silhouette"] for trial in trials)
    assert best["silhouette"] == pytest.approx(
        brute_force.silhouette_scores(points, pdf.cluster).mean()
    )
    assert best["wcss"] == pytest.approx(assigned_distances.sum())
    assert np.mean(assigned_distances == nearest_distances) >= 0.98

    for profile in lake.read_report("typology_profiles"):
        assert profile["centre"] == pytest.approx(
            points[pdf.cluster == profile["cluster"]].mean(axis=0)
        )
    largest_pdf = (
        pdf.sort_values(["n_estudiantes", "cod_mpio"], ascending=[False, True])
        .groupby("cluster")
        .head(8)
    )
    assert_rows(
        typologies.largest_members(stored_df).select("cod_mpio"),
        zip(largest_pdf.cod_mpio),
    )
    assert (
        len(
            get_data_file_sizes(
                f"{lake.root}/exports/typologies_k{best['k']}_ano{pdf.ano[0]}"
            )
        )
        == 1
    )
    latest_year_df = panel.where(f"ano = {pdf.ano[0]} AND n_estudiantes >= 30")
    reloaded_predictions = lake.load_model(typologies.TYPOLOGY_MODEL).transform(
        latest_year_df
    )
    assert_rows(
        reloaded_predictions.select("cod_mpio", "cluster"),
        zip(pdf.cod_mpio, pdf.cluster),
    )


def test_two_municipalities_form_single_cluster(panel):
    subset_df = (
        panel.where("ano = 2022 AND n_estudiantes >= 30").orderBy("cod_mpio").limit(2)
    )
    typology = typologies.cluster_municipalities(
        subset_df.withColumn("cobertura_neta", lit(None).cast("double"))
    )
    assert typology.trials == []
    (profile,) = typologies.describe_typology(typology).collect()
    assert (profile.cluster, profile.n_municipios, profile.cobertura_neta) == (
        0,
        2,
        None,
    )
    assert profile.centre == pytest.approx([0] * 6, abs=1e-9)
