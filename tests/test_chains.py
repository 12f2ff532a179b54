"""Test end-to-end pipeline runs from the CLI, resumed runs and incremental refresh of a single year."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from munipanel import Lake, Table
from munipanel.cli import main
from munipanel.definitions import load_sql_definition
from munipanel.plans.bronze.ingest import bronze_table
from munipanel.plans.catalog import GOLD_PANEL, SILVER_EXAMS, SILVER_TABLES
from munipanel.plans.chains.layers import run_csv_to_gold, run_silver_to_models
from munipanel.plans.chains.stages import (
    Stage,
    StageFailedError,
    read_latest_stage_results,
    run_stages,
)
from munipanel.plans.gold.panel import store_layers
from munipanel.plans.gold.refresh import ingest_exam_batch
from munipanel.plans.quality.layers import build_table_inventory
from munipanel.sources.raw import DATASET_COLUMNS, EXPORTS, read_sources
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_file_sizes,
    make_raw_table,
    run_sql,
    sample_dir,
    write_inputs,
)


def collect_statuses(results_df):
    return [result.status for result in results_df.orderBy("stage_no").collect()]


def test_cli_runs_from_raw_tables_to_scoring(lake, capsys):
    data_dir = sample_dir("sf0.001")
    main(["--lake", lake.root, "silver-to-models", data_dir])
    assert (
        collect_statuses(read_latest_stage_results(lake, "silver_to_models"))
        == ["done"] * 8
    )
    assert_matches_sql(
        lake.read(GOLD_PANEL), load_sql_definition("gold_panel"), data_dir
    )
    assert_matches_sql(
        lake.read(Table("answers", "anomaly_profile")),
        load_sql_definition("anomaly_profile"),
        data_dir,
    )

    audit = (
        run_sql(load_sql_definition("filter_audit"), data_dir)
        .to_pandas()
        .sort_values("step")
    )
    for export, table in list(zip(EXPORTS, SILVER_TABLES))[1:]:
        (removed_counts,) = lake.read_report(f"{table.full_name}_removed")
        assert list(removed_counts.values()) == list(
            audit.removed[audit.table_name == export]
        )

    inventory = build_table_inventory(lake).toPandas()
    for table in (*SILVER_TABLES, GOLD_PANEL):
        entries = inventory[inventory.table_name == table.full_name]
        file_sizes = get_data_file_sizes(lake.folder(table))
        assert (
            entries.n_rows.sum()
            == run_sql(load_sql_definition(table.full_name), data_dir).num_rows
        )
        assert (entries.n_files.sum(), entries.n_bytes.sum()) == (
            len(file_sizes),
            sum(file_sizes.values()),
        )

    main(["--lake", lake.root, "silver-to-models", data_dir, "--resume"])
    assert (
        collect_statuses(read_latest_stage_results(lake, "silver_to_models"))
        == ["skipped"] * 8
    )
    main(["--lake", lake.root, "score", "score_tree"])
    assert "unseen" in capsys.readouterr().out


def test_csv_to_gold_matches_sql_over_ingested_records(lake, messy_dir, tmp_path):
    results_df = run_csv_to_gold(lake, messy_dir)
    records = {
        name: lake.read(bronze_table(name)).toArrow().to_pylist()
        for name in DATASET_COLUMNS
    }
    data_dir = write_inputs(tmp_path, **dict(zip(EXPORTS, records.values())))
    expected = {f"bronze_{name}": len(rows) for name, rows in records.items()}
    for table in (*SILVER_TABLES, GOLD_PANEL):
        expected[table.full_name] = run_sql(
            load_sql_definition(table.full_name), data_dir
        ).num_rows
    assert_rows(results_df.select("stage", "n_rows"), expected.items())
    assert_matches_sql(
        lake.read(GOLD_PANEL), load_sql_definition("gold_panel"), data_dir
    )


def test_pipelines_complete_on_empty_input(lake, empty_dir):
    assert_rows(
        run_csv_to_gold(lake, empty_dir).select("status", "n_rows"), [("done", 0)] * 9
    )
    results = run_silver_to_models(lake).orderBy("stage_no").collect()
    assert [result.n_rows for result in results] == [0, 0, 0, 0, 0, 8, 4, 0]


def test_resume_skips_only_completed_unchanged_stages(spark, lake):
    tables = {name: Table("test", name) for name in "abc"}
    started_stages = []

    def make_stages(failing_stage=None):
        def write(name):
            started_stages.append(name)
            value = (
                expr("if(id = 9, raise_error('made-up failure'), id)")
                if name == failing_stage
                else col("id")
            )
            lake.write(tables[name], spark.range(0, 10, 1, 2).select(value.alias("id")))

        return [
            Stage(name, table, lambda name=name: write(name))
            for name, table in tables.items()
        ]

    run_stages(lake, "test", make_stages())
    with pytest.raises(StageFailedError, match="stage b"):
        run_stages(lake, "test", make_stages(failing_stage="b"))
    assert collect_statuses(read_latest_stage_results(lake, "test")) == [
        "done",
        "failed",
        "not_run",
    ]

    started_stages.clear()
    results_df = run_stages(Lake(spark, lake.root), "test", make_stages(), resume=True)
    assert started_stages == ["b", "c"]
    assert_rows(
        results_df.select("status", "n_rows"),
        [("skipped", 10), ("done", 10), ("done", 10)],
    )

    lake.write(tables["b"], spark.range(1))
    assert collect_statuses(run_stages(lake, "test", make_stages(), resume=True)) == [
        "skipped",
        "done",
        "done",
    ]
    assert (
        collect_statuses(
            run_stages(lake, "test", make_stages(), "another/folder", resume=True)
        )
        == ["done"] * 3
    )


def test_batch_ingest_is_idempotent_and_rebuilds_only_affected_year(
    spark, lake, tmp_path
):
    data_dir = sample_dir("sf0.001")
    raw = read_sources(spark, data_dir)
    late_period = (
        raw.exams.where("periodo LIKE '2019%'").agg(F.max("periodo")).first()[0]
    )
    is_late = col("periodo").eqNullSafe(late_period)
    store_layers(lake, raw._replace(exams=raw.exams.where(~is_late)))

    def list_other_year_files():
        file_sizes = get_data_file_sizes(lake.folder(GOLD_PANEL)) | get_data_file_sizes(
            lake.folder(SILVER_EXAMS)
        )
        return {path for path in file_sizes if "ano=2019" not in path}

    files_before = list_other_year_files()
    for _ in range(2):
        assert ingest_exam_batch(lake, raw.exams.where(is_late)) == [2019]
        assert_matches_sql(
            lake.read(GOLD_PANEL), load_sql_definition("gold_panel"), data_dir
        )
        assert_matches_sql(
            lake.read(SILVER_EXAMS), load_sql_definition("silver_exams"), data_dir
        )
    assert list_other_year_files() == files_before

    late_rows = [
        {"periodo": period, "cole_cod_mcpio_ubicacion": "7", "punt_global": "250"}
        for period in (late_period, "S/D")
    ]
    tables = {name: df.toArrow().to_pylist() for name, df in zip(EXPORTS, raw)}
    updated_dir = write_inputs(
        tmp_path, **tables | {"exam_results": tables["exam_results"] + late_rows}
    )
    existing_files = set(get_data_file_sizes(lake.folder(SILVER_EXAMS)))
    for batch in (late_rows, late_rows[::-1]):
        assert ingest_exam_batch(
            lake, make_raw_table(spark, "exam_results", batch)
        ) == [2019]
        assert_matches_sql(
            lake.read(SILVER_EXAMS), load_sql_definition("silver_exams"), updated_dir
        )
    assert_matches_sql(
        lake.read(GOLD_PANEL), load_sql_definition("gold_panel"), updated_dir
    )
    assert existing_files < set(get_data_file_sizes(lake.folder(SILVER_EXAMS)))

    assert ingest_exam_batch(lake, raw.exams.where(is_late), replace=True) == [2019]
    assert_matches_sql(
        lake.read(GOLD_PANEL), load_sql_definition("gold_panel"), data_dir
    )
    assert (
        ingest_exam_batch(
            lake,
            make_raw_table(spark, "exam_results", late_rows[1:]),
            "another student",
        )
        == []
    )
    assert (
        lake.read(SILVER_EXAMS).where("cod_mpio = '00007' AND ano IS NULL").count() == 2
    )
