"""Tests that task count, rather than task size, scales with the input, even with few cores."""

import pytest
from pyspark.sql.functions import assert_true, monotonically_increasing_id

from munipanel import Lake, Table
from munipanel.plans.chains.stages import Stage, run_stages
from munipanel.plans.silver.survey import store_survey
from munipanel.session import SCAN_BYTES_SETTING, SHUFFLE_BYTES_SETTING, small_tasks
from munipanel.sources.raw import read_raw
from tests.support import assert_rows

N_PERSONS = 300_000


@pytest.fixture(scope="module")
def persons(spark, tmp_path_factory):
    """Return about 40 MB of single-person households, in a session that plans partitions as if it had one core."""
    session = spark.newSession()
    input_dir = tmp_path_factory.mktemp("households")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    # Use long synthetic household IDs to produce a large file from relatively few rows.
    df = session.range(0, N_PERSONS, 1, 1).selectExpr(
        "'1' cod_mpio", "sha2(string(id), 512) hogar", "'A' grupo"
    )
    df.write.option("parquet.block.size", 2**20).parquet(
        f"{input_dir}/survey_persons.parquet"
    )
    return read_raw(session, str(input_dir), "survey_persons")


def fail_on_large_tasks(df):
    """Pass rows through unchanged, failing any task that processes more than N_PERSONS // 2 of them."""
    partition_offset = monotonically_increasing_id() % 2**33
    return df.filter(
        assert_true(
            partition_offset < N_PERSONS // 2, "one task holds most of the rows"
        ).isNull()
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_run_stages_splits_large_table_across_tasks(persons, tmp_path, shuffled):
    lake = Lake(persons.sparkSession, str(tmp_path))
    target_table = Table("test", "copy")
    df = fail_on_large_tasks(persons.distinct() if shuffled else persons)
    stage_results = run_stages(
        lake,
        "copying",
        [Stage("copy", target_table, lambda: lake.write(target_table, df))],
    )
    assert_rows(stage_results.select("status", "n_rows"), [("done", N_PERSONS)])
    assert lake.spark.conf.get(SCAN_BYTES_SETTING, None) is None
    assert lake.spark.conf.get(SHUFFLE_BYTES_SETTING, None) is None


def test_small_tasks_preserves_explicit_partition_size(spark):
    session = spark.newSession()
    session.conf.set(SCAN_BYTES_SETTING, "1g")
    with small_tasks(session):
        assert session.conf.get(SCAN_BYTES_SETTING) == "1g"
    assert session.conf.get(SCAN_BYTES_SETTING) == "1g"


def test_household_aggregation_is_split_across_tasks(persons, tmp_path):
    survey_df = store_survey(
        Lake(persons.sparkSession, str(tmp_path)), fail_on_large_tasks(persons)
    )
    assert_rows(
        survey_df.select("cod_mpio", "n_personas", "n_hogares"),
        [("00001", N_PERSONS, N_PERSONS)],
    )
