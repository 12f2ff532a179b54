"""Test metrics, encoders and the neural network against brute-force implementations and Spark ML."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import avg, count, lit, spark_partition_id, transform

from munipanel.ml import network
from munipanel.ml.categories import IndexedPipeline, SlotEncoder
from munipanel.ml.classification import fit_logistic
from munipanel.ml.clustering import compute_cluster_metrics, compute_overall_metrics
from munipanel.ml.metrics import (
    classification_report,
    compute_auc_metrics,
    compute_regression_metrics,
)
from munipanel.ml.selection import mark_best
from munipanel.operators import joins
from tests import brute_force
from tests.support import assert_rows, get_physical_plan, table


def test_regression_metrics_match_spark_evaluator(spark):
    df = spark.range(200).selectExpr(
        "sin(id) * 10 + 50 AS label", "sin(id) * 8 + cos(id) + 50 AS prediction"
    )
    expected = [
        RegressionEvaluator(metricName=name).evaluate(df)
        for name in ("mae", "mse", "rmse", "r2")
    ]
    assert_rows(
        compute_regression_metrics(df, "label", "prediction"), [(200, *expected)]
    )
    assert (
        compute_regression_metrics(
            df.withColumn("label", lit(0.1)), "label", "prediction"
        )
        .first()
        .r2
        is None
    )


def test_classification_report_matches_spark_evaluator_and_respects_weights(spark):
    confusion_counts = [
        (0.0, 0.0, 5),
        (0.0, 1.0, 2),
        (1.0, 1.0, 3),
        (1.0, 0.0, 1),
        (2.0, 1.0, 4),
    ]
    df = table(
        spark,
        "label double, prediction double",
        [row for *row, n in confusion_counts for _ in range(n)],
    )
    report_df = classification_report(df, "label", "prediction", [0, 1, 2, 3])
    metric_names = ("weightedPrecision", "accuracy", "f1")
    overall_metrics = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in metric_names
    ]
    expected = [
        ("0", 7, 5, 2, 0, 0, 5 / 6, 5 / 7, 10 / 13),
        ("1", 4, 1, 3, 0, 0, 3 / 9, 3 / 4, 6 / 13),
        ("2", 4, 0, 4, 0, 0, 0.0, 0.0, 0.0),
        ("3", 0, 0, 0, 0, 0, 0.0, 0.0, 0.0),
        ("ALL", 15, 6, 9, 0, 0, *overall_metrics),
    ]
    assert_rows(report_df, expected)
    weighted_df = table(
        spark, "label double, prediction double, n int", confusion_counts
    )
    assert_rows(
        classification_report(
            weighted_df, "label", "prediction", [0, 1, 2, 3], weight="n"
        ),
        expected,
    )


def test_auc_metrics_are_exact_with_ties_and_many_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(4)
    labels = rng.random(600) < 0.3
    scores = np.round(rng.normal(labels, 1), 1)
    df = table(
        spark, "hit boolean, score double", zip(labels.tolist(), scores.tolist())
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", metricName="areaUnderPR", numBins=0
    )
    # Normalize signed zeros: the evaluator would treat -0.0 and 0.0 as distinct thresholds.
    pr_auc = evaluator.evaluate(
        df.selectExpr("double(hit) AS label", "if(score = 0, 0D, score) AS score")
    )
    expected = (
        labels.sum(),
        (~labels).sum(),
        brute_force.roc_auc(labels, scores),
        pr_auc,
    )
    assert_rows(compute_auc_metrics(df, "hit", "score"), [expected])
    assert_rows(
        compute_auc_metrics(df.where("hit"), "hit", "score"),
        [(labels.sum(), 0, None, None)],
    )


def test_silhouette_matches_pairwise_brute_force(spark):
    rng = np.random.default_rng(5)
    clusters = np.array(
        ["a"] * 40 + ["b"] * 25 + ["lone"] + ["same"] * 3 + ["spot"] * 3
    )
    points = rng.normal((clusters == "b")[:, None] * 2.0, 1, (len(clusters), 2))
    points[-6:] = 47.3
    df = table(
        spark,
        "g string, x double, y double",
        zip(clusters.tolist(), *points.T.tolist()),
    )
    scores, (distances, _) = brute_force.silhouette_scores(
        points, clusters
    ), brute_force.distances_to_centroids(points, clusters)
    masks = {
        None: clusters != "",
        **{name: clusters == name for name in set(clusters.tolist())},
    }
    expected = [
        (name, mask.sum(), distances[mask].sum(), scores[mask].mean())
        for name, mask in masks.items()
    ]
    assert_rows(compute_cluster_metrics(df, "g", ["x", "y"]), expected)
    assert (
        compute_overall_metrics(df.where("g = 'a'"), "g", ["x", "y"])["silhouette"]
        is None
    )


def test_mark_best_selects_first_trial_with_highest_score():
    def get_best_flags(scores, decimals=None):
        return [
            trial["best"]
            for trial in mark_best(
                [{"f1": score} for score in scores], "f1", "best", decimals
            )
        ]

    assert get_best_flags([None, -5.0, -5.0]) == [False, True, False]
    assert get_best_flags([None, None]) == [True, False]
    assert get_best_flags([0.50001, 0.50002], decimals=4) == [True, False]
    assert get_best_flags([]) == []


@pytest.mark.parametrize("fits_in_memory", [True, False])
def test_join_encoding_matches_pipeline_encoding(spark, monkeypatch, fits_in_memory):
    if not fits_in_memory:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    schema = "kind string, never string, flag int"
    train_rows = [
        ("it's", None, 1),
        ("it's", None, 0),
        ("", None, 0),
        ("__THIS__", None, 0),
        (None, None, 1),
    ]
    encoder = SlotEncoder.fit(
        table(spark, schema, train_rows), ["kind", "never"], ["flag"]
    )
    df = table(spark, schema, [*train_rows, ("unseen", "unseen", 0)])
    encoded_rows = encoder.preparation().transform(encoder.encode(df)).collect()

    scale_freq_1 = 1 / np.std([1, 0, 0, 0, 0], ddof=1)
    scale_freq_2 = 1 / np.std([1, 1, 0, 0, 0], ddof=1)
    scales = np.array(
        [scale_freq_2, scale_freq_1, scale_freq_1, scale_freq_1, 0, scale_freq_2]
    )
    slot_by_kind = {"it's": 0, "": 1, "__THIS__": 2, None: 3, "unseen": 3}
    assert encoder.n_slots == len(scales)
    assert len(encoded_rows) == 6
    for row in encoded_rows:
        assert row.slots == [slot_by_kind[row.kind], 4] + [5] * row.flag
        assert row.slot_values == pytest.approx(scales[row.slots])
        assert row.features.toArray() == pytest.approx(
            scales * np.isin(range(6), row.slots)
        )


def test_saved_pipeline_scores_high_cardinality_features(spark, lake):
    df = spark.range(100_001).selectExpr(
        "format_string('kind%06d', id) AS kind", "int(id % 2) flag", "id % 2 label"
    )
    preprocessor = SlotEncoder.fit(df, ["kind"], ["flag"]).preparation()
    model = fit_logistic(
        preprocessor.transform(df.where("kind < 'kind000100'").coalesce(1)), 2, 0.1
    )
    preprocessor.then(model).save(lake, "wide")
    test_df = table(spark, "kind string, flag int", [("kind100000", 1), ("unseen", 0)])
    scored_df = (
        IndexedPipeline.load(lake, "wide")
        .transform(test_df)
        .select("features", "prediction")
    )
    assert "kind099999" not in get_physical_plan(scored_df)
    actual = sorted(
        (np.flatnonzero(row.features.toArray()).tolist(), row.prediction)
        for row in scored_df.collect()
    )
    assert actual == [([], 0.0), ([100_000, 100_002], 1.0)]


def test_expand_examples_replicates_rows_by_class_count(spark):
    counts_df = table(
        spark,
        "x array<double>, class_counts array<bigint>",
        [([1.0], [2500, 0]), ([2.0], [1000, 1])],
    )
    expanded_df = network.expand_examples(
        counts_df.withColumn("features", array_to_vector("x")), ["x"], 3501
    )
    result_df = expanded_df.groupBy(vector_to_array("features")[0], "label").count()
    assert_rows(result_df, [(1.0, 0, 2500), (2.0, 0, 1000), (2.0, 1, 1)])


def test_network_learns_class_proportions_when_not_linearly_separable(spark):
    examples = [
        ([0.0, 0.0], [90, 10]),
        ([0.0, 3.0], [2, 8]),
        ([3.0, 0.0], [10, 40]),
        ([3.0, 3.0], [14, 6]),
    ]
    counts_df = table(
        spark, "x array<double>, class_counts array<bigint>", examples
    ).repartition(2)
    # Spark ML weights all row blocks equally, so class proportions are exact only when every block is full.
    block_aligned_counts = transform("class_counts", lambda n: n * 32)
    counts_df = counts_df.withColumns(
        {"features": array_to_vector("x"), "class_counts": block_aligned_counts}
    )
    train_df = network.expand_examples(counts_df, ["x"], 45 * network.BLOCK_SIZE)
    scored_df = network.fit_network(train_df, [2, 8, 2], 80).transform(counts_df)
    for row in scored_df.select(
        "class_counts", vector_to_array("probability").alias("found")
    ).collect():
        assert row.found == pytest.approx(
            np.divide(row.class_counts, sum(row.class_counts)), abs=0.01
        )


@pytest.mark.parametrize("commonest", [200_003, 9_000_011])
def test_training_examples_preserve_weights_with_fewer_rows(spark, commonest):
    counts = [[commonest // (x + 1) ** 3, x % 7, 1] for x in range(300)]
    n_rows = int(np.sum(counts))
    counts_df = table(
        spark,
        "x array<double>, class_counts array<bigint>",
        [([x], n) for x, n in enumerate(counts)],
    )
    counts_df = counts_df.withColumn("features", array_to_vector("x"))
    train_df, block_size = network.build_training_examples(counts_df, ["x"], n_rows, 99)
    grouped = train_df.groupBy(
        spark_partition_id().alias("block"),
        vector_to_array("features")[0].alias("x"),
        "label",
    )
    grouped = grouped.count().toPandas()
    sizes = grouped.groupby("block")["count"].transform("sum")
    weights = (
        (grouped["count"] / sizes * n_rows / grouped.block.nunique())
        .groupby([grouped.x, grouped.label])
        .sum()
    )
    expected = {
        (x, label): n
        for x, class_counts in enumerate(counts)
        for label, n in enumerate(class_counts)
        if n
    }
    assert weights.to_dict() == pytest.approx(expected, rel=0.002)
    assert sizes.max() <= block_size
    assert grouped["count"].sum() < min(n_rows / 3, 300_000)


def test_network_learns_class_proportions_from_weighted_examples(spark):
    examples = [
        ([0.0, 0.0], [900_001, 100_003]),
        ([0.0, 3.0], [20_011, 80_000]),
        ([3.0, 0.0], [99_999, 400_031]),
        ([3.0, 3.0], [14_007, 6_001]),
    ]
    counts_df = table(spark, "x array<double>, class_counts array<bigint>", examples)
    counts_df = counts_df.withColumn("features", array_to_vector("x"))
    train_df, block_size = network.build_training_examples(
        counts_df, ["x"], sum(sum(counts) for _, counts in examples), 12
    )
    scored_df = network.fit_network(train_df, [2, 8, 2], 80, block_size).transform(
        counts_df
    )
    for row in scored_df.select(
        "class_counts", vector_to_array("probability").alias("found")
    ).collect():
        assert row.found == pytest.approx(
            np.divide(row.class_counts, sum(row.class_counts)), abs=0.01
        )


def test_example_replication_stays_low_regardless_of_count(spark):
    counts = [[7, 15, 31]] * 5000
    counts_df = table(
        spark,
        "x array<double>, class_counts array<bigint>",
        [([x], n) for x, n in enumerate(counts)],
    )
    train_df, _ = network.build_training_examples(
        counts_df.withColumn("features", array_to_vector("x")), ["x"], 53 * 5000, 99
    )
    assert train_df.distinct().count() == 15_000
    assert train_df.count() < 30_000


def test_high_frequency_examples_use_small_blocks(spark):
    counts_df = table(
        spark,
        "x array<double>, class_counts array<bigint>",
        [([1.0], [900_007, 100_003])],
    )
    train_df, _ = network.build_training_examples(
        counts_df.withColumn("features", array_to_vector("x")), ["x"], 1_000_010, 99
    )
    block_stats = (
        train_df.groupBy(spark_partition_id())
        .agg(count("*").alias("n"), avg("label").alias("share"))
        .toPandas()
    )
    assert block_stats.n.median() <= 10
    assert block_stats.share.mean() == pytest.approx(100_003 / 1_000_010, rel=0.001)


def test_stacked_blocks_preserve_example_weights(spark):
    counts = [[2_000_003 // (x + 1) ** 3, x % 7, 1] for x in range(300)]
    examples = [([x], n) for x, n in enumerate(counts)] * 2 + [([300], [0, 0, 0])]
    n_rows = 2 * int(np.sum(counts))
    counts_df = table(spark, "x array<double>, class_counts array<bigint>", examples)
    counts_df = counts_df.withColumn("features", array_to_vector("x"))
    stacked_df, block_size = network.build_stacked_examples(
        counts_df, ["x"], n_rows, [1, 8, 3]
    )
    blocks = [row.features.toArray() for row in stacked_df.collect()]
    weights = np.zeros((300, 3))
    for block in blocks:
        size = len(block) // 4
        np.add.at(
            weights,
            block[:size].astype(int),
            block[size:].reshape(size, 3) / size * n_rows / len(blocks),
        )
    assert weights == pytest.approx(2 * np.array(counts), rel=0.002)
    assert block_size == 1


def test_training_on_stacked_blocks_matches_training_on_expanded_rows(spark):
    examples = [
        ([0.0, 0.0], [190_001, 20_003, 7]),
        ([0.0, 3.0], [5_011, 20_000, 0]),
        ([3.0, 0.0], [19_999, 40_031, 80_000]),
        ([3.0, 1.0], [4_007, 1, 6_001]),
    ]
    counts_df = table(spark, "x array<double>, class_counts array<bigint>", examples)
    counts_df = counts_df.withColumn("features", array_to_vector("x"))
    n_rows = sum(sum(counts) for _, counts in examples)
    layers = [2, 8, 3]
    stacked_df, block_size = network.build_stacked_examples(
        counts_df, ["x"], n_rows, layers
    )
    stacked_model = network.fit_network(stacked_df, layers, 3, block_size)
    reference_model = network.fit_network(
        network.expand_examples(counts_df, ["x"], n_rows).coalesce(1), layers, 3, n_rows
    )
    assert stacked_df.count() < 100
    assert stacked_model.weights.toArray() == pytest.approx(
        reference_model.weights.toArray(), abs=0.001
    )
