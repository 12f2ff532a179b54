"""Test the ordinal quality model against known parameters and held-out labels. The toxic terms are synthetic."""

import numpy as np
import pytest

from munipanel.llm import quality
from munipanel.llm.ordinal import (
    fit_cumulative_link,
    likelihood_gradients,
    tail_probabilities,
)
from munipanel.llm.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, text
from tests.support import assert_rows, get_physical_plan, sample_dir, table

RATINGS_SCHEMA = "doc_id long, grade int"


def test_likelihood_gradients_match_finite_differences():
    grades = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -2.0, 1.0, 0.5, 4.0, -1.0, 0.2, 1.5])

    def loss(parameters):
        tails = tail_probabilities(
            parameters[:5], np.array([-np.inf, *parameters[5:], np.inf])
        )
        return -np.log(-np.diff(tails)[np.arange(5), grades]).sum()

    numeric = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    assert np.concatenate(
        likelihood_gradients(point[:5], point[5:], grades)
    ) == pytest.approx(numeric, abs=1e-6)


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.4
    weights = [2.0, -1.0, 0.0, 0.5]
    thresholds = [-1.0, 0.5, 2.5]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        *np.nonzero(features), grades, np.full(4, 2.0), quality.FIT_STEPS
    )
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.1)


def test_grades_held_out_documents_accurately(spark):
    docs_df, labels_df = (
        read_table(spark, sample_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    ratings_df = quality.labels_to_ratings(labels_df)
    model = quality.fit_quality_model(docs_df, ratings_df.where("doc_id % 3 > 0"))
    test_df = ratings_df.where("doc_id % 3 = 0")
    graded_df = quality.grade_documents(
        docs_df.join(test_df, "doc_id"), model, quality.CLEAN
    ).join(test_df, "doc_id")
    means = graded_df.toPandas().groupby("grade").mean()
    assert means.keep[quality.CLEAN] > 0.98
    assert means.keep[[quality.TOXIC, quality.JUNK]].max() < 0.05
    assert means.expected_grade.values == pytest.approx([0, 1, 2], abs=0.25)


def test_handles_edge_case_rows_and_arbitrary_integer_grades(spark):
    suffixes = {10: "blargh", 25: "meh", 40: "splendid"}
    rated = [
        (100 + n, f"{text(n, 30)} {suffixes[grade]}", grade)
        for n, grade in enumerate([10, 25, 40] * 20)
    ]
    ratings = [(doc_id, grade) for doc_id, _, grade in rated] * 2 + [
        (None, 10),
        (100, None),
        (999, 10),
    ]
    docs_df = documents(
        spark,
        [row[:2] for row in rated]
        + make_edge_case_rows()
        + [(60, f"{text(7, 30_000)} splendid")],
    )
    model = quality.fit_quality_model(docs_df, table(spark, RATINGS_SCHEMA, ratings))
    graded_df = quality.grade_documents(docs_df, model, min_grade=30)
    assert "Exchange" not in get_physical_plan(graded_df)
    graded_rows = graded_df.collect()
    by_id = {row.doc_id: row[1:] for row in graded_rows}
    assert len(graded_rows) == docs_df.count()
    assert all(
        by_id[doc_id][0] == pytest.approx(grade, abs=3) for doc_id, _, grade in rated
    )
    assert by_id[0] == by_id[1] == by_id[2] == (10, 0, False)
    filtered_df = quality.filter_by_quality(docs_df, model, min_grade=30)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {60} | {
        doc_id for doc_id, _, grade in rated if grade == 40
    }
    assert quality.grade_documents(documents(spark, []), model, 30).collect() == []


def test_handles_single_grade_or_empty_training_set(spark):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    capped_model = quality.fit_quality_model(
        docs_df, table(spark, RATINGS_SCHEMA, [(1, 3), (2, 4)]), max_examples=1
    )
    assert_rows(
        quality.grade_documents(docs_df, capped_model, 3),
        [(n, *capped_model.grades, 1.0, True) for n in (1, 2)],
    )
    untrained_model = quality.fit_quality_model(
        docs_df, table(spark, RATINGS_SCHEMA, [])
    )
    assert_rows(
        quality.grade_documents(docs_df, untrained_model, 3),
        [(n, None, 1.0, True) for n in (1, 2)],
    )


def test_converts_label_flags_to_grades(spark):
    flags = [(1, 1, 0), (2, 0, 0), (3, None, 1), (4, 1, None), (5, None, 0)]
    ratings_df = quality.labels_to_ratings(
        table(spark, "doc_id long, quality int, toxic int", flags)
    )
    assert_rows(ratings_df, [(1, 2), (2, 1), (3, 0), (4, None), (5, None)])
