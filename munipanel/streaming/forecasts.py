"""Streaming upsert of the latest forecast per city and forecast time from weather responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from munipanel.plans.feeds.weather import parse_forecast_blocks, newest_blocks
from munipanel.sources.lake import Lake, Table
from munipanel.streaming.sinks import ensure_table, merge_batch, start

LATEST_FORECASTS = Table(
    "live", "forecasts", partition_by=("forecast_week",), key=("city", "forecast_at")
)


def start_latest_forecasts(
    lake: Lake, responses_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the forecast blocks of each micro-batch.

    A late response never overwrites a newer one, but it does insert forecast times that are still missing.
    The target table holds all the state. A response spans five days, so a batch rewrites only one or two weekly
    partitions regardless of how much history is stored.
    """
    blocks_df = parse_forecast_blocks(responses_df).withColumn(
        "forecast_week", trunc(col("forecast_at").cast("date"), "week")
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            lake, LATEST_FORECASTS, newest_blocks(batch_df), batch_id, newest_blocks
        )

    ensure_table(lake, LATEST_FORECASTS, blocks_df.schema.toDDL())
    return start(
        blocks_df.writeStream.foreachBatch(upsert),
        lake,
        LATEST_FORECASTS,
        trigger_interval,
    )


def read_latest_forecasts(lake: Lake) -> DataFrame:
    """Return one row per city and forecast time, taken from the latest response that covers it."""
    forecasts_df = lake.read(LATEST_FORECASTS)
    return forecasts_df.select(
        *LATEST_FORECASTS.key,
        *forecasts_df.drop(*LATEST_FORECASTS.key, "item_no", "forecast_week").columns
    )
