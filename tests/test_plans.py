"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from munipanel.operators.filters import filter_latest_period
from munipanel.plans.bronze.ingest import bronze_access_rows
from munipanel.plans.bronze.landing import landing_check
from munipanel.plans.catalog import GOLD_PANEL
from munipanel.plans.feeds.exam_feed import exam_api_load
from munipanel.plans.feeds.weather import city_daily_forecast, forecast_load
from munipanel.plans.gold.panel import has_enough_students, load_panel
from munipanel.plans.silver.accesses import load_accesses
from munipanel.plans.silver.exams import load_exams
from munipanel.plans.students.features import exam_sample, student_feature_vectors
from tests.support import get_physical_plan, sample_dir

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
COMPILED_METHOD_BYTES = 8000


def test_column_pruning_scans_four_columns_of_one_source(spark):
    plan = get_physical_plan(
        load_panel(spark, sample_dir("sf0.001")).select(
            "pct_internet", "avg_punt_global"
        )
    )
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\d+", "", columns)
        == "periodo,cole_cod_mcpio_ubicacion,fami_tieneinternet,punt_global"
    )
    assert "PushedFilters: [IsNotNull(punt_global)]" in plan
    assert plan.count("Exchange") == 1


def test_panel_aggregates_each_source_before_shuffle(spark):
    plan = get_physical_plan(load_panel(spark, sample_dir("sf0.001")))
    scan_stages = [stage for stage in plan.split("Exchange") if "FileScan" in stage]
    assert scan_stages
    assert all("Aggregate" in stage.split("FileScan")[0] for stage in scan_stages)


@pytest.mark.parametrize(
    "query",
    [
        landing_check,
        bronze_access_rows,
        load_exams,
        load_accesses,
        forecast_load,
        exam_sample,
        student_feature_vectors,
    ],
)
def test_row_level_transformations_do_not_shuffle(spark, query):
    assert not re.search(
        r"\bExchange", get_physical_plan(query(spark, sample_dir("sf0.001")))
    )


@pytest.mark.parametrize("query", [exam_api_load, city_daily_forecast])
def test_json_body_is_parsed_once(spark, query):
    assert (
        get_physical_plan(query(spark, sample_dir("sf0.001"))).count("from_json") == 1
    )


@pytest.mark.parametrize(
    "query", [load_exams, load_accesses, load_panel, student_feature_vectors]
)
def test_codegen_for_large_tables_stays_below_jit_limit(spark, setting, capsys, query):
    setting("spark.sql.adaptive.enabled", "false")
    query(spark, sample_dir("sf0.001")).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < COMPILED_METHOD_BYTES
    )


def test_stored_panel_uses_partition_pruning_and_predicate_pushdown(lake, panel):
    plan = get_physical_plan(
        filter_latest_period(lake.write(GOLD_PANEL, panel), "ano").filter(
            has_enough_students()
        )
    )
    assert re.search(r"PartitionFilters: \[.*= 2022", plan)
    assert "GreaterThanOrEqual(n_estudiantes,30)" in plan


def test_panel_scans_exams_once(spark):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(load_panel(spark, sample_dir("sf0.001"))),
    )
    assert sum("periodo" in columns for columns in scans) == 1
