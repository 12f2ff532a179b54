"""Tests for the score band neural network and the early warning model on held-out students."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform, when

from munipanel import Lake
from munipanel.plans.silver.exams import clean_exams, load_exams
from munipanel.plans.students import band_network, early_warning, separation
from munipanel.plans.students.features import (
    count_profiles,
    in_tuning_sample,
    assign_student_split,
)
from munipanel.sources.raw import SUBJECTS, read_raw
from tests import brute_force
from tests.support import assert_rows, make_raw_table, collect_sorted_rows, sample_dir


@pytest.fixture(scope="module")
def raw(spark, messy_dir):
    return read_raw(spark, messy_dir, "exam_results")


@pytest.fixture(scope="module")
def trained(spark, raw, tmp_path_factory):
    """Return a lake containing the trained network, and the network's predictions."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("students")))
    return lake, band_network.predict_bands(lake, clean_exams(raw)).toPandas()


def test_network_beats_majority_class_baseline(raw, trained):
    lake, predictions = trained
    assert len(predictions) == clean_exams(raw).count()
    assert set(predictions.predicted) <= {"ALTO", "BAJO", "MEDIO"}
    test_pdf = predictions[predictions.split == "test"]
    labels = test_pdf.rango_punt_global
    baseline = np.full(len(test_pdf), test_pdf.rango_punt_global.mode()[0])
    f1 = brute_force.weighted_f1(labels, test_pdf.predicted)
    accuracy = np.mean(labels == test_pdf.predicted)
    assert f1 >= brute_force.weighted_f1(labels, baseline) + 0.05
    assert accuracy >= np.mean(labels == baseline) - 0.02

    report = {
        (row["split"], row["class"]): row
        for row in lake.read_report("student_band_report")
    }
    assert (
        report["test", "ALL"]["f1"],
        report["test", "ALL"]["recall"],
    ) == pytest.approx((f1, accuracy))
    assert lake.read_report("student_band_counts") == [
        Counter(predictions.rango_punt_global)
    ]


def test_sweep_selects_architecture_with_highest_f1(trained):
    trials = trained[0].read_report("student_network_sweep")
    n_inputs = trials[0]["n_inputs"]
    assert [(trial["hidden_layers"], trial["n_params"]) for trial in trials] == [
        ("32", 32 * n_inputs + 32 + 99),
        ("64", 64 * n_inputs + 64 + 195),
        ("64-32", 64 * n_inputs + 64 + 2080 + 99),
    ]
    (selected_trial,) = (trial for trial in trials if trial["chosen"])
    assert round(selected_trial["f1"], 4) == max(
        round(trial["f1"], 4) for trial in trials
    )


def test_training_is_deterministic_after_repartitioning(lake, raw, trained):
    retrained_model = band_network.train_band_network(
        lake, count_profiles(clean_exams(raw).repartition(5))
    )
    saved_model = trained[0].load_model(band_network.NETWORK_MODEL)
    assert retrained_model.stages[-1].weights == saved_model.stages[-1].weights


def test_training_downsamples_students_with_identical_profiles(
    spark, lake, monkeypatch
):
    records = [
        {
            "estu_consecutivo": str(i),
            "estu_genero": "FM"[i % 2],
            "punt_global": str(150 + i % 2 * 200),
        }
        for i in range(200)
    ]
    profiles = count_profiles(
        clean_exams(make_raw_table(spark, "exam_results", records))
    )
    scaled = profiles.withColumns(
        {
            "n": profiles.n * 50_000,
            "class_counts": transform("class_counts", lambda n: n * 50_000),
        }
    )
    fit_network = band_network.fit_network
    train_row_counts = []

    def fit_network_spy(train_df, *args):
        train_row_counts.append(train_df.count())
        assert train_row_counts[-1] < 300_000
        return fit_network(train_df, *args)

    monkeypatch.setattr(band_network, "fit_network", fit_network_spy)
    scored = band_network.train_band_network(lake, scaled).transform(profiles)
    assert len(train_row_counts) == 4
    assert lake.read_report("student_network_sweep")[0]["n_train"] > 300_000
    assert_rows(
        scored.select("estu_genero", band_network.predicted_band()).distinct(),
        [("F", "BAJO"), ("M", "ALTO")],
    )


def test_training_on_identical_profiles_uses_at_most_one_partition_per_core(
    spark, lake, monkeypatch
):
    records = [
        {"estu_consecutivo": str(i), "punt_global": str(150 + i)} for i in range(200)
    ]
    profiles = count_profiles(
        clean_exams(make_raw_table(spark, "exam_results", records))
    )
    scaled = profiles.withColumns(
        {
            "n": profiles.n * 500_000,
            "class_counts": transform("class_counts", lambda n: n * 500_000),
        }
    )
    fit_network = band_network.fit_network
    partition_counts = []

    def fit_network_spy(train_df, *args):
        partition_counts.append(train_df.rdd.getNumPartitions())
        assert partition_counts[-1] <= spark.sparkContext.defaultParallelism
        return fit_network(train_df, *args)

    monkeypatch.setattr(band_network, "fit_network", fit_network_spy)
    band_network.train_band_network(lake, scaled)
    assert len(partition_counts) == 4


def test_saved_network_predicts_same_bands_without_global_scores(raw, trained):
    lake, predictions = trained
    pending = band_network.predict_pending(
        lake, raw.withColumn("punt_global", lit("N/A"))
    ).toPandas()
    probabilities = pending[["p_alto", "p_bajo", "p_medio"]].values
    assert len(pending) == raw.count()
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (
        np.array(["ALTO", "BAJO", "MEDIO"])[probabilities.argmax(axis=1)]
        == pending.predicted
    ).all()
    before, after = (
        Counter(zip(pdf.estu_consecutivo, pdf.predicted))
        for pdf in (predictions, pending)
    )
    assert before <= after


def test_mean_pending_probabilities_approximate_class_distribution(raw, trained):
    lake, predictions = trained
    pending = band_network.predict_pending(lake, raw).toPandas()
    class_proportions = (
        predictions.rango_punt_global.value_counts(normalize=True).sort_index().values
    )
    assert len(pending) == raw.count() - len(predictions)
    assert pending[["p_alto", "p_bajo", "p_medio"]].mean().values == pytest.approx(
        class_proportions, abs=0.1
    )


def test_selected_architecture_beats_majority_class_baseline_on_large_sample(spark):
    selected_trial = (
        band_network.network_architecture_sweep(spark, sample_dir("sf0.1"))
        .where("chosen")
        .first()
    )
    test_df = load_exams(spark, sample_dir("sf0.1")).where(
        in_tuning_sample() & (assign_student_split() == "test")
    )
    labels = test_df.select("rango_punt_global").toPandas().rango_punt_global
    assert selected_trial.n_train >= 10_000 and selected_trial.n_test == len(labels)
    assert (
        selected_trial.f1
        >= brute_force.weighted_f1(labels, np.full(len(labels), labels.mode()[0]))
        + 0.03
    )


def test_report_matches_confusion_matrix_for_both_splits(trained):
    lake, predictions = trained
    confusion_counts = Counter(
        zip(predictions.split, predictions.rango_punt_global, predictions.predicted)
    )
    class_rows = [
        row for row in lake.read_report("student_band_report") if row["class"] != "ALL"
    ]
    assert len(class_rows) == 6
    for row in class_rows:
        for predicted in ("ALTO", "BAJO", "MEDIO"):
            assert (
                row[f"pred_{predicted.lower()}"]
                == confusion_counts[row["split"], row["class"], predicted]
            )


def test_report_includes_every_split_and_band_for_empty_input(spark, empty_dir):
    expected = [
        (split, band, *[0] * 7)
        for split in ("train", "test")
        for band in ("ALTO", "BAJO", "MEDIO", "ALL")
    ]
    assert_rows(band_network.student_band_report(spark, empty_dir), expected)


def test_early_warning_flags_most_low_scorers_without_label_leakage(raw):
    exams = clean_exams(raw)
    flagged = early_warning.flag_students(exams)
    test_pdf = flagged.where("split = 'test'").toPandas()
    assert brute_force.roc_auc(test_pdf.is_low, test_pdf.risk) >= 0.75
    assert test_pdf.flagged[test_pdf.is_low].mean() >= 0.6
    assert test_pdf.flagged[~test_pdf.is_low].mean() <= 0.4

    corrupted_label = when(assign_student_split() == "test", "BAJO").otherwise(
        col("rango_punt_global")
    )
    flagged_corrupted = early_warning.flag_students(
        exams.withColumn("rango_punt_global", corrupted_label)
    )
    assert_rows(
        flagged_corrupted.drop("is_low"), collect_sorted_rows(flagged.drop("is_low"))
    )


def test_early_warning_without_low_scorers_or_without_training_rows(spark):
    records = [{"estu_consecutivo": str(i), "punt_global": "250"} for i in range(30)]
    exams = clean_exams(make_raw_table(spark, "exam_results", records))
    assert_rows(
        early_warning.flag_students(exams).select("risk", "flagged").distinct(),
        [(0.0, False)],
    )
    test_df = exams.where(assign_student_split() == "test")
    assert_rows(
        early_warning.flag_students(test_df).select("risk", "flagged").distinct(),
        [(0.5, False)],
    )


def test_band_silhouette_scores_match_brute_force(spark):
    exams = (
        load_exams(spark, sample_dir("sf0.001"))
        .dropna(subset=list(SUBJECTS))
        .toPandas()
    )
    points = exams[list(SUBJECTS)].values
    bands = exams.rango_punt_global.values
    scores, (distances, _) = brute_force.silhouette_scores(
        points, bands
    ), brute_force.distances_to_centroids(points, bands)
    masks = {"ALL": bands != "", **{band: bands == band for band in set(bands)}}
    expected = [
        (band, mask.sum(), distances[mask].sum(), scores[mask].mean())
        for band, mask in masks.items()
    ]
    assert_rows(separation.silhouette_by_group(spark, sample_dir("sf0.001")), expected)
