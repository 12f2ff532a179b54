"""Helpers for starting streaming queries and merging their micro-batches into tables exactly once."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from munipanel.sources.lake import Lake, Table
from munipanel.summaries import create_summary_df

# Maximum number of affected partitions to list in an IN filter for partition pruning.
_MAX_LISTED_PARTITIONS = 1000
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, lake: Lake, table: Table, trigger_interval: str | None
) -> StreamingQuery:
    """Start the table's streaming query, triggered every `trigger_interval` or with `availableNow` if it is None."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", _progress_folder(lake, table))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_stores(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Configure `count` state store partitions for streams that are first started within this context.

    Uses RocksDB unless the session already specifies another state store provider.
    """
    overrides = {
        key: spark.conf.get(key, value)
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    if count is not None:
        overrides["spark.sql.shuffle.partitions"] = str(count)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_state_key(lake: Lake, table: Table) -> list[str]:
    """Return the state store key columns of the table's stream, or an empty list if no batch has been committed."""
    checkpoint_dir = _progress_folder(lake, table)
    if not lake.storage.exists(checkpoint_dir):
        return []
    try:
        return (
            lake.spark.read.format("statestore")
            .load(checkpoint_dir)
            .select("key.*")
            .columns
        )
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return []


def ensure_table(lake: Lake, table: Table, schema: str) -> None:
    """Complete any interrupted merge, and create an empty table if none exists yet."""
    lake.finish_replacement(table)
    if lake.manifest(table) is None:
        lake.write(table, create_summary_df(lake.spark, [], schema))


def merge_batch(
    lake: Lake,
    table: Table,
    updates_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions with `merge_fn` applied to the union of their rows and `updates_df`.

    The updates are staged first so that the batch is computed only once. The table version records the last
    merged batch, so a batch replayed after a restart is not applied twice. It also records the query ID and
    other queries are rejected, because a stream that lost its checkpoint would reprocess all of its input.
    """
    query_id = json.loads(
        lake.storage.read_text(f"{_progress_folder(lake, table)}/metadata")
    )["id"]
    last_query_id, batch_marker, _ = lake.manifest(table).version.partition("/batch-")
    if batch_marker and last_query_id != query_id:
        raise RuntimeError(
            f"{table.full_name} was fed by another stream; restore its checkpoint or use a new lake"
        )
    (partition_col,) = table.partition_by
    updates_df = lake.write(Table("pending", f"{table.full_name}_batch"), updates_df)
    partitions_df = updates_df.select(partition_col).distinct()
    partition_values = [
        value for (value,) in partitions_df.take(_MAX_LISTED_PARTITIONS + 1)
    ]

    def merge_partitions(existing_df: DataFrame) -> DataFrame:
        if len(partition_values) <= _MAX_LISTED_PARTITIONS:
            affected_df = existing_df.filter(col(partition_col).isin(partition_values))
        else:
            affected_df = existing_df.join(partitions_df, partition_col, "left_semi")
        return merge_fn(affected_df.unionByName(updates_df)).hint(
            "rebalance", partition_col
        )

    if partition_values:
        lake.replace_partitions(
            table, merge_partitions, version=f"{query_id}/batch-{batch_id}"
        )


def _progress_folder(lake: Lake, table: Table) -> str:
    return f"{lake.root}/progress/{table.full_name}"
