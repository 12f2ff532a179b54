"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts or failures."""

import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from munipanel import Lake
from munipanel.definitions import load_sql_definition
from munipanel.sources.raw import stream_raw
from munipanel.streaming import accesses, sinks
from munipanel.streaming.accesses import (
    ACCESS_TOTALS,
    MEASURE_COLUMNS,
    QUARTER_KEY,
    start_access_totals,
)
from munipanel.streaming.exams import read_live_exams, start_exam_cleaning
from munipanel.streaming.forecasts import read_latest_forecasts, start_latest_forecasts
from tests.support import assert_matches_sql, assert_rows, make_raw_table


def split_into_shuffled_thirds(folder, name):
    arrow_table = pq.read_table(f"{folder}/{name}.parquet")
    shuffled_indices = random.Random(6).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [arrow_table.take(shuffled_indices[start::3]) for start in range(3)]


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def land_and_process_files(start, lake, landing, name, *batches):
    for batch in batches:
        pq.write_table(batch, landing / f"{uuid.uuid4().hex}.parquet")
    start(
        lake, stream_raw(lake.spark, str(landing), name, files_per_batch=1)
    ).awaitTermination()


def test_exams_are_stored_exactly_once_across_restart(lake, landing, messy_dir):
    first_batch, *remaining_batches = split_into_shuffled_thirds(
        messy_dir, "exam_results"
    )
    land_and_process_files(
        start_exam_cleaning, lake, landing, "exam_results", first_batch
    )
    land_and_process_files(
        start_exam_cleaning, lake, landing, "exam_results", *remaining_batches
    )
    assert_matches_sql(
        read_live_exams(lake), load_sql_definition("silver_exams"), messy_dir
    )


@pytest.mark.parametrize(
    ("name", "start", "read", "expected"),
    [
        (
            "internet_accesses",
            start_access_totals,
            lambda lake: lake.read(ACCESS_TOTALS),
            "quarterly_access_totals",
        ),
        (
            "forecast_responses",
            start_latest_forecasts,
            read_latest_forecasts,
            "newest_forecasts",
        ),
    ],
)
def test_stream_is_idempotent_for_replayed_batches_and_resent_files(
    lake, landing, messy_dir, name, start, read, expected
):
    class FailingLake(Lake):
        def replace_partitions(self, *args, **kwargs):
            super().replace_partitions(*args, **kwargs)
            raise OSError(
                "made-up crash after the merge, before the batch is committed"
            )

    first_batch, second_batch, third_batch = split_into_shuffled_thirds(messy_dir, name)
    land_and_process_files(start, lake, landing, name, first_batch)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        land_and_process_files(
            start, FailingLake(lake.spark, lake.root), landing, name, second_batch
        )
    land_and_process_files(start, lake, landing, name, third_batch, first_batch)
    assert_matches_sql(read(lake), load_sql_definition(expected), messy_dir)


def test_access_state_uses_rocksdb_without_changing_session_config(
    spark, lake, landing, messy_dir
):
    pq.write_table(
        split_into_shuffled_thirds(messy_dir, "internet_accesses")[0],
        landing / "reports.parquet",
    )
    original_conf = spark.conf.getAll
    query = start_access_totals(
        lake, stream_raw(spark, str(landing), "internet_accesses"), n_state_stores=3
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress["stateOperators"]
    assert state_operator["numShufflePartitions"] == 3
    assert any(
        metric.startswith("rocksdb") for metric in state_operator["customMetrics"]
    )
    assert spark.conf.getAll == original_conf


def test_access_state_key_excludes_derived_measures(lake, landing, messy_dir):
    first_batch = split_into_shuffled_thirds(messy_dir, "internet_accesses")[0]
    land_and_process_files(
        start_access_totals, lake, landing, "internet_accesses", first_batch
    )
    state_df = lake.spark.read.format("statestore").load(
        sinks._progress_folder(lake, ACCESS_TOTALS)
    )
    assert set(state_df.select("key.*").columns) & set(MEASURE_COLUMNS) == {
        "total_accesos"
    }


def test_stream_resumes_from_checkpoint_with_all_measures_in_state_key(
    lake, landing, messy_dir, monkeypatch
):
    first_batch, *remaining_batches = split_into_shuffled_thirds(
        messy_dir, "internet_accesses"
    )
    with monkeypatch.context() as patch:
        patch.setattr(accesses, "_STATE_KEY", ("line", *QUARTER_KEY, *MEASURE_COLUMNS))
        land_and_process_files(
            start_access_totals, lake, landing, "internet_accesses", first_batch
        )
    land_and_process_files(
        start_access_totals,
        lake,
        landing,
        "internet_accesses",
        pa.concat_tables([first_batch, *remaining_batches]),
    )
    assert_matches_sql(
        lake.read(ACCESS_TOTALS),
        load_sql_definition("quarterly_access_totals"),
        messy_dir,
    )


def test_stream_recovers_from_failure_in_first_batch(lake, landing, messy_dir):
    class FailingLake(Lake):
        def replace_partitions(self, *args, **kwargs):
            raise OSError("made-up crash before the first merge")

    batch = pq.read_table(f"{messy_dir}/internet_accesses.parquet")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        land_and_process_files(
            start_access_totals,
            FailingLake(lake.spark, lake.root),
            landing,
            "internet_accesses",
            batch,
        )
    land_and_process_files(start_access_totals, lake, landing, "internet_accesses")
    assert_matches_sql(
        lake.read(ACCESS_TOTALS),
        load_sql_definition("quarterly_access_totals"),
        messy_dir,
    )


def test_edge_case_access_records_are_deduplicated_across_restart(spark, lake, landing):
    base_record = {
        "ano": "2020",
        "trimestre": "1",
        "cod_municipio": "5001",
        "velocidad_bajada": "1",
        "no_de_accesos": "10",
    }
    segment_overrides = [
        {"segmento": name}
        for name in ("RESIDENCIAL", "residencial", "RESIDENCIAL ", "", None, None)
    ]
    null_overrides = [{name: None} for name in base_record]
    records = [
        base_record | override
        for override in (
            *segment_overrides,
            *null_overrides,
            {"trimestre": "2", "no_de_accesos": "0"},
        )
    ]
    for batch_records in (records[::2], records):
        batch = make_raw_table(spark, "internet_accesses", batch_records).toArrow()
        land_and_process_files(
            start_access_totals, lake, landing, "internet_accesses", batch
        )
    land_and_process_files(
        start_access_totals, lake, landing, "internet_accesses", batch[:0]
    )
    assert_rows(
        lake.read(ACCESS_TOTALS),
        [("05001", 2020, 1, 5, 50, 20), ("05001", 2020, 2, 1, 0, 0)],
    )


def test_stream_with_lost_checkpoint_is_rejected(lake, landing, messy_dir, monkeypatch):
    first_batch = split_into_shuffled_thirds(messy_dir, "forecast_responses")[0]
    land_and_process_files(
        start_latest_forecasts, lake, landing, "forecast_responses", first_batch
    )
    monkeypatch.setattr(
        sinks, "_progress_folder", lambda *_: f"{lake.root}/new_progress"
    )
    with pytest.raises(StreamingQueryException, match="fed by another stream"):
        land_and_process_files(
            start_latest_forecasts, lake, landing, "forecast_responses"
        )
