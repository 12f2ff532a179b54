"""Test projections, typology history and priorities against equivalent pandas computations."""

import numpy as np
import pytest

from munipanel.plans.gold.panel import clean_sources
from munipanel.plans.municipal import priorities, projection, typologies
from munipanel.sources.raw import INDICATORS, read_sources
from tests import brute_force
from tests.support import sample_dir


def test_projections_are_leaf_means_and_outperform_mean_baseline(lake, panel):
    pdf = (
        projection.project_scores(lake, panel).toPandas().set_index(["cod_mpio", "ano"])
    )
    assert len(pdf) == panel.where("n_estudiantes >= 30").count()
    latest_year = pdf.index.levels[1].max()
    for (code, year), row in pdf.iterrows():
        next_year_score = pdf.avg_punt_global.get((code, year + 1), np.nan)
        paired_role = "test" if year == latest_year - 1 else "train"
        assert row.actual_next == pytest.approx(next_year_score, nan_ok=True)
        assert row.role == (
            "projection"
            if year == latest_year
            else "unpaired" if np.isnan(next_year_score) else paired_role
        )

    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    leaves = train.groupby("predicted_next").actual_next.agg(["mean", "size"])
    assert leaves["mean"].values == pytest.approx(leaves.index.values)
    assert leaves["size"].min() >= 10
    predictions = (test.predicted_next, train.actual_next.mean())
    rmse, baseline_rmse = (
        np.sqrt(np.mean((test.actual_next - prediction) ** 2))
        for prediction in predictions
    )
    assert rmse <= 0.6 * baseline_rmse
    assert lake.read_report("next_year_backtest")[0]["rmse"] == pytest.approx(rmse)


def test_single_year_yields_null_projections(lake, panel):
    df = projection.project_scores(lake, panel.where("ano = 2019"))
    assert df.select("role", "predicted_next").distinct().collect() == [
        ("projection", None)
    ]


def test_history_and_priorities_match_saved_typologies(spark, lake, panel):
    assignments = (
        typologies.store_typologies(lake, panel).toPandas().set_index("cod_mpio")
    )
    feature_columns = list(typologies.CLUSTER_FEATURES)
    history = (
        typologies.track_cluster_changes(lake, panel)
        .join(panel, ["cod_mpio", "ano"])
        .orderBy("cod_mpio", "ano")
        .toPandas()
    )
    latest_year_pdf = history[history.ano == history.ano.max()].set_index("cod_mpio")
    imputed_pdf = history[feature_columns].fillna(
        latest_year_pdf[feature_columns].quantile(0.5, interpolation="lower")
    )
    points = (
        (imputed_pdf - assignments[feature_columns].mean())
        / assignments[feature_columns].std()
    ).values
    centroids = np.array(
        lake.load_model(typologies.TYPOLOGY_MODEL).stages[-1].clusterCenters()
    )
    assert np.array_equal(
        history.cluster, brute_force.squared_distances(points, centroids).argmin(axis=1)
    )
    assert latest_year_pdf.cluster.to_dict() == assignments.cluster.to_dict()
    previous_pdf = history.groupby("cod_mpio")[["ano", "cluster"]].shift()
    assert np.array_equal(
        history[["previous_ano", "previous_cluster"]], previous_pdf, equal_nan=True
    )
    assert (
        history.moved.dropna().tolist()
        == (history.cluster != previous_pdf.cluster)[previous_pdf.ano.notna()].tolist()
    )

    silver = clean_sources(read_sources(spark, sample_dir("sf0.1")))
    priorities_pdf = (
        priorities.store_priorities(lake, panel, silver)
        .toPandas()
        .set_index("cod_mpio")
    )
    lowest_scoring_cluster = (
        assignments.groupby("cluster").avg_punt_global.mean().idxmin()
    )
    assert sorted(priorities_pdf.index) == sorted(
        assignments.index[assignments.cluster == lowest_scoring_cluster]
    )
    survey = silver.survey.toPandas().set_index("cod_mpio")[
        [f"avg_{name}" for name in INDICATORS]
    ]
    top_deprivations = survey.idxmax(axis=1).str.removeprefix("avg_")
    for code, row in priorities_pdf.fillna({"top_deprivation": "none"}).iterrows():
        assert row.n_connected / row.n_estudiantes == pytest.approx(
            latest_year_pdf.pct_internet[code], abs=1e-4
        )
        assert row.n_to_connect == next(
            n for n in range(10**6) if 2 * (row.n_connected + n) > row.n_estudiantes
        )
        assert row.is_priority == (
            latest_year_pdf.pct_rural_colegio[code] >= 0.5 and row.n_to_connect > 0
        )
        assert row.top_deprivation == top_deprivations.get(code, "none")


@pytest.mark.parametrize(
    "query",
    [
        projection.next_year_score_projection,
        typologies.typology_history,
        priorities.priority_municipalities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
