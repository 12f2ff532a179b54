"""Clean exam results incrementally as files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from munipanel.plans.catalog import YEAR
from munipanel.plans.silver.exams import clean_exams
from munipanel.sources.lake import Lake, Table
from munipanel.sources.partitioned import unsorted_writes
from munipanel.sources.raw import SCHEMAS
from munipanel.streaming.sinks import start
from munipanel.summaries import create_summary_df

LIVE_EXAMS = Table("live", "exams", partition_by=(YEAR,))


def start_exam_cleaning(
    lake: Lake, raw_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends cleaned exams, partitioned by year. It is stateless, so late data is never dropped."""
    writer = clean_exams(raw_df).writeStream.format("parquet").partitionBy(YEAR)
    with unsorted_writes(raw_df.sparkSession):
        return start(
            writer.options(path=lake.folder(LIVE_EXAMS), compression="snappy"),
            lake,
            LIVE_EXAMS,
            trigger_interval,
        )


def read_live_exams(lake: Lake) -> DataFrame:
    """Read exams from committed batches. Files from interrupted batches are not in the sink log and are ignored."""
    schema = clean_exams(
        create_summary_df(lake.spark, [], SCHEMAS["exam_results"])
    ).schema
    return (
        lake.spark.read.schema(schema)
        .parquet(lake.folder(LIVE_EXAMS))
        .select(*schema.names)
    )
