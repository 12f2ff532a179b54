"""Incrementally update quarterly access totals from provider reports, deduplicating re-sent lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from munipanel.functions.hashing import fingerprint
from munipanel.operators.filters import filter_not_null
from munipanel.plans.catalog import PANEL_KEY, YEAR
from munipanel.plans.silver.accesses import RESIDENTIAL, clean_accesses
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import ACCESS_COLUMNS
from munipanel.streaming.sinks import (
    ensure_table,
    merge_batch,
    start,
    get_state_key,
    state_stores,
)

QUARTER_KEY = (*PANEL_KEY, "trimestre")
MEASURE_COLUMNS = ("n_lines", "total_accesos", "accesos_residenciales")
ACCESS_TOTALS = Table("live", "access_totals", partition_by=(YEAR,), key=QUARTER_KEY)
_SCHEMA = "cod_mpio string, ano int, trimestre int, n_lines bigint, total_accesos bigint, accesos_residenciales bigint"
# The state key is shuffled for every distinct line, so it omits measures that can be derived afterwards.
_STATE_KEY = ("line", *QUARTER_KEY, "total_accesos", "is_residential")
_DERIVED_MEASURES = {
    "n_lines": "1L",
    "accesos_residenciales": "if(is_residential, total_accesos, 0)",
}


def start_access_totals(
    lake: Lake,
    raw_df: DataFrame,
    trigger_interval: str | None = None,
    n_state_stores: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that adds each distinct report line to its quarterly totals once.

    Duplicates can arrive arbitrarily late, so there is no watermark: the state keeps a fingerprint of every line,
    with its first and last batch timestamps. Unlike `dropDuplicates`, this aggregation combines duplicates before
    the shuffle, so a line re-sent millions of times does not cause skew. The state key and number of state stores
    cannot change after the first run; the latter defaults to the session's number of shuffle partitions.
    """
    lines_df = filter_not_null(
        clean_accesses(raw_df.withColumn("line", fingerprint(ACCESS_COLUMNS))),
        QUARTER_KEY,
    ).selectExpr(
        "line",
        *QUARTER_KEY,
        "num_accesos AS total_accesos",
        f"segmento <=> '{RESIDENTIAL}' AS is_residential",
        # In a streaming query this is the batch timestamp, which is checkpointed and so is stable across replays.
        "current_timestamp() AS batch_time",
    )
    state_key = get_state_key(lake, ACCESS_TOTALS) or _STATE_KEY
    deduped_df = (
        _with_measures(lines_df)
        .groupBy(*state_key)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )

    def merge_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = _sum_by_quarter(_with_measures(batch_df.filter("is_new")))
        merge_batch(lake, ACCESS_TOTALS, increments_df, batch_id, _sum_by_quarter)

    ensure_table(lake, ACCESS_TOTALS, _SCHEMA)
    with state_stores(lake.spark, n_state_stores):
        writer = deduped_df.writeStream.outputMode("update").foreachBatch(
            merge_new_lines
        )
        return start(writer, lake, ACCESS_TOTALS, trigger_interval)


def _with_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in _DERIVED_MEASURES.items()
            if name not in df.columns
        }
    )


def _sum_by_quarter(df: DataFrame) -> DataFrame:
    return df.groupBy(*QUARTER_KEY).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS)
    )
