"""Test that the exam rollup aggregates counts per municipality and year instead of buffering exam rows."""

import re

import pytest
from pyspark.sql.functions import broadcast, expr

from munipanel.plans.catalog import GOLD_PANEL, SILVER_TABLES
from munipanel.plans.chains.layers import layer_stages
from munipanel.plans.chains.stages import run_stages
from munipanel.plans.gold.panel import (
    build_panel,
    clean_sources,
    select_latest_year,
    read_silver,
    store_layers,
    store_panel,
)
from munipanel.plans.gold.refresh import ingest_exam_batch
from munipanel.plans.gold.rollups import SORT_FALLBACK_CONFIG_KEY
from munipanel.session import map_concurrently
from munipanel.sources.raw import read_sources
from tests.support import assert_rows, make_raw_table

N_MUNICIPALITIES = 400
SCORES = range(200, 301)


@pytest.fixture
def raw(spark, empty_dir):
    """Return raw sources with a single partition of exams, containing each score once per municipality."""
    template_df = make_raw_table(
        spark, "exam_results", [{"periodo": "20194", "cole_depto_ubicacion": "Norte"}]
    )
    indexed_df = spark.range(0, N_MUNICIPALITIES * len(SCORES), 1, 1).crossJoin(
        broadcast(template_df)
    )
    exams_df = indexed_df.withColumns(
        {
            "cole_cod_mcpio_ubicacion": expr(f"string(id % {N_MUNICIPALITIES})"),
            "punt_global": expr(f"string({SCORES[0]} + id DIV {N_MUNICIPALITIES})"),
        }
    )
    return read_sources(spark, empty_dir)._replace(exams=exams_df.drop("id"))


@pytest.fixture
def cleaned(spark, lake, raw):
    """Return a lake populated with the four silver tables."""
    map_concurrently(
        spark,
        lambda table_and_df: lake.write(*table_and_df),
        zip(SILVER_TABLES, clean_sources(raw)),
    )
    return lake


def count_sort_fallback_tasks(spark, job):
    """Run `job` and count the tasks that fell back to sort-based aggregation, using Spark's SQL metrics."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    first_execution_id = get_next_execution_id()
    job()
    counts = []
    for execution_id in range(first_execution_id, get_next_execution_id()):
        metrics = status_store.execution(execution_id).get().metrics()
        values = status_store.executionMetrics(execution_id)
        for accumulator_id in re.findall(
            r"number of sort fallback tasks,(\d+)", metrics.toString()
        ):
            counts += map(
                int, re.findall(rf"\b{accumulator_id} -> (\d+)", values.toString())
            )
    assert counts
    return sum(counts)


def assert_rolled_up(panel):
    summary_df = panel.groupBy(
        "ano", "departamento", "n_estudiantes", "med_punt_global"
    ).count()
    assert_rows(summary_df, [(2019, "NORTE", len(SCORES), 250, N_MUNICIPALITIES)])


def test_store_panel_avoids_sort_fallback(spark, cleaned):
    assert count_sort_fallback_tasks(spark, lambda: store_panel(cleaned)) == 0
    assert_rolled_up(cleaned.read(GOLD_PANEL))
    assert spark.conf.get(SORT_FALLBACK_CONFIG_KEY, None) is None


def test_store_layers_avoids_sort_fallback(spark, lake, raw):
    assert count_sort_fallback_tasks(spark, lambda: store_layers(lake, raw)) == 0
    assert_rolled_up(lake.read(GOLD_PANEL))


def test_exceeding_session_threshold_falls_back_to_sort_without_losing_groups(
    spark, cleaned
):
    spark.conf.set(SORT_FALLBACK_CONFIG_KEY, 128)
    try:
        assert count_sort_fallback_tasks(spark, lambda: store_panel(cleaned)) > 0
        assert spark.conf.get(SORT_FALLBACK_CONFIG_KEY) == "128"
    finally:
        spark.conf.unset(SORT_FALLBACK_CONFIG_KEY)
    assert_rolled_up(cleaned.read(GOLD_PANEL))


def test_pipeline_panel_stage_avoids_sort_fallback(spark, cleaned):
    assert (
        count_sort_fallback_tasks(
            spark,
            lambda: run_stages(
                cleaned, "layers", layer_stages(cleaned)[-1:], resume=True
            ),
        )
        == 0
    )
    assert_rolled_up(cleaned.read(GOLD_PANEL))


def test_incremental_refresh_avoids_sort_fallback(spark, lake, raw):
    store_layers(lake, raw._replace(exams=raw.exams.filter("punt_global < '220'")))
    assert (
        count_sort_fallback_tasks(
            spark,
            lambda: ingest_exam_batch(lake, raw.exams.filter("punt_global >= '220'")),
        )
        == 0
    )
    assert_rolled_up(lake.read(GOLD_PANEL))


def test_select_latest_year_on_unmaterialised_panel_avoids_sort_fallback(
    spark, cleaned
):
    panel = build_panel(read_silver(cleaned))
    columns = ("departamento", "n_estudiantes", "med_punt_global")
    assert (
        count_sort_fallback_tasks(
            spark, lambda: assert_rolled_up(select_latest_year(panel, *columns))
        )
        == 0
    )
