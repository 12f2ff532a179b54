"""Test the four staff models against exact solutions, and their comparison metrics against their predictions."""

import numpy as np
import pytest

from munipanel import Lake
from munipanel.functions.hashing import hash_split
from munipanel.plans.staff import cleaning, comparison, models
from munipanel.plans.staff.features import SCALED_FEATURE_COLUMNS, load_staff
from munipanel.sources.raw import read_raw
from tests import brute_force
from tests.support import assert_rows, make_raw_table


@pytest.fixture(scope="module")
def staff(spark, messy_dir):
    return load_staff(spark, messy_dir)


@pytest.fixture(scope="module")
def traits(staff):
    return staff.rows.select("id", *SCALED_FEATURE_COLUMNS).toPandas().set_index("id")


@pytest.fixture(scope="module")
def compared(spark, messy_dir, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("staff")))
    return get_model_scores(lake, read_raw(spark, messy_dir, "employees"))


def get_model_scores(lake, employees_df):
    rows = comparison.compare_staff_models(lake, employees_df).collect()
    assert len(rows) == 18
    return {(row.model, row.metric): row.score for row in rows}


def test_attrition_models(spark, messy_dir, staff, traits, compared):
    predictions = models.predict_attrition(staff).toPandas()
    by_model_and_split = {
        key: group for key, group in predictions.groupby(["model", "split"])
    }
    leaves = by_model_and_split["tree", "train"].groupby("probability").label.mean()
    assert len(leaves) <= 8
    assert leaves.values == pytest.approx(leaves.index.values)
    train = by_model_and_split["logistic", "train"]
    min_loss = brute_force.min_log_loss(traits.loc[train.id], train.label)
    assert brute_force.log_loss(train.label, train.probability) <= 1.01 * min_loss

    assert compared["tree", "accuracy"] >= compared["logistic", "accuracy"] - 0.025
    for model in ("tree", "logistic"):
        test = by_model_and_split[model, "test"]
        assert compared[model, "accuracy"] == pytest.approx(
            np.mean(test.label == test.prediction)
        )
        assert compared[model, "f1"] == pytest.approx(
            brute_force.weighted_f1(test.label, test.prediction)
        )
        assert compared[model, "auc_roc"] == pytest.approx(
            brute_force.roc_auc(test.label, test.probability)
        )

    confusion_df = comparison.attrition_confusion(spark, messy_dir).where(
        "class != 'ALL'"
    )
    by_model_and_label = (
        predictions[predictions.split == "test"].groupby(["model", "label"]).prediction
    )
    expected = [
        (model, str(int(label)), sum(y_pred == 0), sum(y_pred == 1))
        for (model, label), y_pred in by_model_and_label
    ]
    assert_rows(confusion_df.select("model", "class", "pred_0", "pred_1"), expected)


def test_salary_predictions_match_exact_ridge_solution(lake, staff, traits, compared):
    pdf = models.predict_salaries(lake, staff).toPandas()
    features = traits.drop(columns="z_salario").loc[pdf.id].values
    is_train = (pdf.split == "train").values
    weights, intercept = brute_force.elastic_net(
        features[is_train], pdf.salario[is_train], 0.1
    )
    assert np.allclose(pdf.prediction, features @ weights + intercept, rtol=1e-9)
    assert lake.read_report("salary_coefficients")[0]["intercept"] == pytest.approx(
        intercept
    )
    test = pdf[~is_train]
    assert compared["salary", "r2"] == pytest.approx(
        brute_force.r_squared(test.salario, test.prediction)
    )


def test_segment_clustering_is_near_optimal(lake, staff, traits, compared):
    pdf = models.segment_staff(lake, staff).toPandas()
    points = traits.loc[pdf.id].values
    assigned_distances, nearest_distances = brute_force.distances_to_centroids(
        points, pdf.cluster
    )
    assert set(pdf.cluster) == {0, 1, 2}
    assert np.allclose(pdf.sq_distance, assigned_distances)
    assert np.mean(assigned_distances == nearest_distances) >= 0.98
    assert assigned_distances.sum() <= 1.3 * brute_force.best_wcss(
        points, 3, restarts=10
    )
    assert compared["segments", "wcss"] == pytest.approx(assigned_distances.sum())
    assert compared["segments", "silhouette"] == pytest.approx(
        brute_force.silhouette_scores(points, pdf.cluster).mean()
    )
    assert [trial["k"] for trial in lake.read_report("staff_segment_sweep")] == [
        2,
        3,
        4,
        5,
        6,
    ]
    for segment in lake.read_report("staff_segments"):
        assert segment["centre"] == pytest.approx(
            points[pdf.cluster == segment["cluster"]].mean(axis=0)
        )


def test_segment_metrics_match_cluster_assignments(staff, traits):
    trials = models.sweep_segment_counts(staff)
    for trial in (trials[0], trials[-1]):
        assignments = trial["model"].transform(staff.with_features())
        pdf = assignments.drop("features").toPandas()
        points = traits.loc[pdf.id].values
        assert trial["wcss"] == pytest.approx(
            brute_force.distances_to_centroids(points, pdf.cluster)[0].sum()
        )
        assert trial["silhouette"] == pytest.approx(
            brute_force.silhouette_scores(points, pdf.cluster).mean()
        )
    profiles = models.describe_segments(assignments).select(
        "cluster", "n", "avg_edad", "avg_salario", "attrition_rate"
    )
    segments = pdf.groupby("cluster")[["edad", "salario", "label"]]
    assert_rows(
        profiles,
        [(cluster, len(members), *members.mean()) for cluster, members in segments],
    )


def test_pre_cleaning_null_counts_use_raw_rows(spark, lake):
    cleaning.clean_staff(
        lake,
        make_raw_table(
            spark, "employees", [{"id": 1}, {"id": 1}, {"id": 2, "edad": 30}]
        ),
    )
    assert lake.read_report("staff_nulls_before")[0]["edad"] == 2


def test_untrained_models_have_no_scores(spark, lake, messy_dir):
    test_only_df = read_raw(spark, messy_dir, "employees").where(
        hash_split(["id"], 75) == "test"
    )
    scores = get_model_scores(lake, test_only_df)
    assert {score for (model, _), score in scores.items() if model != "segments"} == {
        None
    }


@pytest.mark.parametrize("n_employees", [0, 12])
def test_model_comparison_handles_constant_or_empty_input(spark, lake, n_employees):
    constant_fields = {
        "edad": 30,
        "salario": 1000.1,
        "antiguedad": 2,
        "dept": "A",
        "satisfaccion": 3.3,
        "abandono": 0,
    }
    employees_df = make_raw_table(
        spark,
        "employees",
        [{"id": employee_id, **constant_fields} for employee_id in range(n_employees)],
    )
    scores = get_model_scores(lake, employees_df)
    assert [
        scores[key]
        for key in (("tree", "auc_roc"), ("salary", "r2"), ("segments", "silhouette"))
    ] == [None] * 3
    assert scores["logistic", "accuracy"] == (1 if n_employees else None)
    assert scores["salary", "mae"] == (
        pytest.approx(0, abs=1e-9) if n_employees else None
    )
