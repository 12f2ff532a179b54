"""Test that partitioned writes send rows to storage incrementally instead of buffering them first."""

import time
from pathlib import Path

import pytest

from munipanel import Table
from munipanel.plans.catalog import SILVER_EXAMS
from munipanel.plans.silver.exams import store_exams
from munipanel.sources.partitioned import (
    MAX_OPEN_FILES,
    MAX_OPEN_FILES_SETTING,
    unsorted_writes,
)
from tests.support import assert_rows, make_raw_table, collect_sorted_rows

BY_YEAR = Table("test", "by_year", partition_by=("year",))
N_ROWS = 90_000


def make_interleaved_year_rows(spark, n_years=3):
    return spark.range(0, N_ROWS, 1, 1).selectExpr(
        f"2000 + id % {n_years} AS year", "id"
    )


def fail_unless_written_incrementally(df, folder):
    """Pass rows through unchanged, failing the task unless a data file appears under `folder` before its input ends."""

    def wait_for_data_file(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while not any(Path(folder).rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds all its rows and has written none")
            time.sleep(0.05)

    return df.mapInArrow(wait_for_data_file, df.schema)


def test_task_starts_writing_before_input_is_exhausted(spark, lake):
    df = make_interleaved_year_rows(spark)
    assert_rows(
        lake.write(
            BY_YEAR, fail_unless_written_incrementally(df, lake.folder(BY_YEAR))
        ),
        collect_sorted_rows(df),
    )


def test_config_stays_set_until_last_overlapping_write_ends(spark):
    first_context = unsorted_writes(spark)
    first_context.__enter__()
    with unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None


def test_failed_write_restores_session_config(spark, lake):
    with pytest.raises(Exception, match="made-up crash"):
        lake.write(
            BY_YEAR,
            make_interleaved_year_rows(spark).filter(
                "assert_true(id < 10, 'made-up crash') IS NULL"
            ),
        )
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
    assert lake.manifest(BY_YEAR) is None


def test_no_rows_are_lost_when_partitions_exceed_max_open_files(spark, lake):
    df = make_interleaved_year_rows(spark, MAX_OPEN_FILES + 5)
    assert_rows(lake.write(BY_YEAR, df), collect_sorted_rows(df))


def test_append_writes_incrementally(spark, lake):
    df = make_interleaved_year_rows(spark)
    lake.write(BY_YEAR, df)
    lake.append(
        BY_YEAR, fail_unless_written_incrementally(df, f"{lake.root}/pending"), "first"
    )
    assert_rows(lake.read(BY_YEAR), collect_sorted_rows(df) * 2)


def test_store_exams_writes_incrementally(spark, lake):
    populated_df = make_interleaved_year_rows(spark).selectExpr(
        "concat(year, '1') AS periodo", "'250' AS punt_global"
    )
    raw_df = populated_df.unionByName(
        make_raw_table(spark, "exam_results", []), allowMissingColumns=True
    ).coalesce(1)
    stored_df = store_exams(
        lake, fail_unless_written_incrementally(raw_df, lake.folder(SILVER_EXAMS))
    )
    assert_rows(
        stored_df.groupBy("ano").count(),
        [(year, N_ROWS // 3) for year in (2000, 2001, 2002)],
    )


def test_unsorted_writes_respects_session_max_open_files(spark):
    session = spark.newSession()
    session.conf.set(MAX_OPEN_FILES_SETTING, "0")
    with unsorted_writes(session):
        assert session.conf.get(MAX_OPEN_FILES_SETTING) == "0"
    assert session.conf.get(MAX_OPEN_FILES_SETTING, None) == "0"
