"""Test that sketch-based estimates stay within their documented error bounds."""

import numpy as np

from munipanel.plans.exploration.context import approx_quantiles, estimate_households
from munipanel.plans.silver.accesses import load_accesses
from munipanel.plans.silver.exams import load_exams
from munipanel.plans.silver.survey import load_persons
from tests.support import assert_rows, sample_dir


def test_approx_quantiles_rank_error_is_within_one_percent(spark):
    data_dir = sample_dir("sf0.1")
    estimates = approx_quantiles(spark, data_dir).toPandas()
    for measure, loader in (
        ("punt_global", load_exams),
        ("velocidad_bajada", load_accesses),
    ):
        for year, values in (
            loader(spark, data_dir)
            .select("ano", measure)
            .toArrow()
            .to_pandas()
            .groupby("ano")[measure]
        ):
            quantiles = estimates[
                (estimates.measure == measure) & (estimates.ano == year)
            ].sort_values("percent")
            assert list(quantiles.percent) == [20, 25, 50, 75, 80]
            assert quantiles.estimate.is_monotonic_increasing
            for row in quantiles.itertuples():
                assert row.n == len(values)
                assert row.estimate in values.values
                assert (values < row.estimate).sum() <= row.n * (
                    row.percent + 1
                ) / 100 + 1
                assert (values <= row.estimate).sum() >= row.n * (
                    row.percent - 1
                ) / 100 - 1


def test_household_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    persons_df = load_persons(spark, sample_dir("sf0.1")).select(
        "cod_mpio", "corte", "hogar"
    )
    exact_counts = (
        persons_df.toArrow().to_pandas().drop_duplicates().groupby("cod_mpio").size()
    )
    exact_counts["ALL"] = exact_counts.sum()
    estimates = estimate_households(persons_df).toPandas().set_index("cod_mpio")
    assert set(estimates.index) == set(exact_counts.index)
    assert estimates.n_personas["ALL"] == persons_df.count()
    abs_error = (estimates.n_hogares[exact_counts.index] - exact_counts).abs()
    assert np.mean(abs_error <= np.maximum(0.05 * exact_counts, 2)) >= 0.95
    assert (abs_error <= np.maximum(0.15 * exact_counts, 3)).all()

    recomputed_df = estimate_households(
        persons_df.union(persons_df).repartition(7)
    ).select("cod_mpio", "n_hogares")
    assert_rows(recomputed_df, estimates.n_hogares.items())
