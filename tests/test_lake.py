"""Test lake table schemas, verification and crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from munipanel import Lake, Table
from munipanel.plans.silver.accesses import store_accesses
from munipanel.plans.silver.exams import store_exams
from munipanel.scratch import get_checkpoint_dir
from munipanel.sources.lake import UnfinishedTableError
from munipanel.sources.raw import read_raw
from munipanel.sources.verification import VerificationError, publish, verify
from munipanel.summaries import TooManyRowsError, collect_summary
from tests.support import assert_rows, get_data_file_sizes, sample_dir, table

BY_CODE = Table("test", "by_code", partition_by=("code",), key=("code", "x"))
SCHEMA = "code string, x int"


def test_write_preserves_partition_column_type_and_position(spark, lake):
    rows = [("05", 1), ("11", 2), (None, 3)]
    assert_rows(lake.write(BY_CODE, table(spark, SCHEMA, rows)), rows)


def test_write_overwrites_all_partitions_even_in_dynamic_overwrite_mode(
    spark, lake, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    lake.write(BY_CODE, table(spark, SCHEMA, [("05", 1)]))
    overwritten_df = lake.write(BY_CODE, table(spark, SCHEMA, []))
    assert overwritten_df.dtypes == [("code", "string"), ("x", "int")]
    assert overwritten_df.isEmpty()


def test_read_fails_without_manifest(spark, lake):
    table(spark, SCHEMA, [("05", 1)]).write.parquet(lake.folder(BY_CODE))
    with pytest.raises(UnfinishedTableError):
        lake.read(BY_CODE)


def test_verification_detects_duplicate_keys_and_row_count_mismatch(spark, lake):
    with pytest.raises(VerificationError, match="more than one row"):
        publish(lake, BY_CODE, table(spark, SCHEMA, [("05", None), ("05", None)]))
    with pytest.raises(VerificationError, match="holds 2 rows"):
        verify(lake, BY_CODE, expected_rows=3)


def add_one(df):
    return df.filter("code = '05'").selectExpr("code", "x + 1 AS x")


def test_replace_partitions_preserves_other_partitions_and_is_idempotent(spark, lake):
    lake.write(BY_CODE, table(spark, SCHEMA, [("05", 1), ("11", 1)]))
    sizes_before = get_data_file_sizes(f"{lake.folder(BY_CODE)}/code=11")
    for _ in range(2):
        lake.replace_partitions(BY_CODE, add_one, version="first")
    assert_rows(lake.read(BY_CODE), [("05", 2), ("11", 1)])
    assert get_data_file_sizes(f"{lake.folder(BY_CODE)}/code=11") == sizes_before


def test_interrupted_partition_replacement_is_applied_exactly_once(
    spark, lake, monkeypatch
):
    def delete_partition_and_crash(*_):
        for file in Path(lake.folder(BY_CODE), "code=05").iterdir():
            file.unlink()
        raise OSError("made-up crash")

    lake.write(BY_CODE, table(spark, SCHEMA, [("05", 1), ("11", 1)]))
    monkeypatch.setattr(lake.storage, "replace_text", delete_partition_and_crash)
    with pytest.raises(OSError, match="made-up crash"):
        lake.replace_partitions(BY_CODE, add_one, version="first")

    reopened_lake = Lake(spark, lake.root)
    reopened_lake.replace_partitions(BY_CODE, add_one, version="first")
    assert_rows(reopened_lake.read(BY_CODE), [("05", 2), ("11", 1)])


def test_stale_replacement_is_not_applied_after_overwrite(spark, lake):
    lake.write(BY_CODE, table(spark, SCHEMA, [("05", 1)]))
    lake.replace_partitions(BY_CODE, add_one)
    lake.write(BY_CODE, table(spark, SCHEMA, [("05", 7)]))
    lake.finish_replacement(BY_CODE)
    assert_rows(lake.read(BY_CODE), [("05", 7)])


def test_report_round_trip(spark, lake):
    assert lake.read_report("absent") == []
    lake.report("names", table(spark, "name string", [("línea\nrota",)]))
    assert lake.read_report("names") == [{"name": "línea\nrota"}]


def test_collect_summary_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyRowsError):
        collect_summary(spark.range(11), max_rows=10)


def test_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_interrupted_append_is_applied_exactly_once(spark, lake, monkeypatch):
    def crash(*_):
        raise OSError("made-up crash")

    lake.write(BY_CODE, table(spark, SCHEMA, [("05", 1)]))
    batch_df = table(spark, SCHEMA, [("05", 2), (None, 3)])
    monkeypatch.setattr(lake.storage, "replace_text", crash)
    with pytest.raises(OSError, match="made-up crash"):
        lake.append(BY_CODE, batch_df, "first")

    reopened_lake = Lake(spark, lake.root)
    reopened_lake.replace_partitions(BY_CODE, add_one)
    reopened_lake.append(BY_CODE, batch_df, "first")
    assert_rows(reopened_lake.read(BY_CODE), [("05", 2), ("05", 3), (None, 3)])


def test_verification_writes_partition_stats_to_report_table(spark, lake):
    publish(lake, BY_CODE, table(spark, SCHEMA, [("05", 1), ("05", 2), (None, 3)]))
    assert_rows(
        lake.read(Table("reports", BY_CODE.full_name)), [("05", 2, 2), (None, 1, 1)]
    )


@pytest.mark.parametrize(
    ("name", "store"),
    [("exam_results", store_exams), ("internet_accesses", store_accesses)],
)
def test_compaction_writes_one_file_per_small_year_partition(spark, lake, name, store):
    compacted_df = store(
        lake, read_raw(spark, sample_dir("sf0.001"), name).repartition(4), compact=True
    )
    assert (
        len(compacted_df.inputFiles()) == compacted_df.select("ano").distinct().count()
    )
