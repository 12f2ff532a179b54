"""Ingest CSV records into all-string Parquet tables. Nothing is cast, trimmed or filtered in this layer."""

import hashlib
import re
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, octet_length, size, struct

from munipanel.functions.slugs import slugify
from munipanel.operators.columns import align_columns_by_name, slugify_columns
from munipanel.session import map_concurrently
from munipanel.sources.csv_files import get_file_stats, open_csv
from munipanel.sources.csv_text import explode_records, header_fields, parse_records
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import ACCESS_COLUMNS, DATASET_COLUMNS, read_raw
from munipanel.sources.verification import VerificationError, publish, verify
from munipanel.summaries import create_summary_df

REPORT_SCHEMA = (
    "dataset string, n_files bigint, n_columns int, n_rows bigint, "
    "csv_bytes bigint, parquet_bytes bigint, ratio double, seconds double"
)


@dataclass(frozen=True)
class DatasetBatch:
    """The file count, total size and widest header of one dataset's landed files."""

    dataset: str
    n_files: int = 0
    csv_bytes: int = 0
    header: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """Canonical column names for known datasets, since headers vary by file. Other fields get a numbered slug."""
        canonical = DATASET_COLUMNS.get(self.dataset, ())
        numbered = [
            f"c{position}_{_normalise_name(name)}"
            for position, name in enumerate(self.header, start=1)
        ]
        return [*canonical, *numbered[len(canonical) :]] or ["c1"]


def bronze_table(dataset: str) -> Table:
    """Return a dataset's bronze table. Unknown names come from input data, so they are sanitised for use in paths."""
    if dataset in DATASET_COLUMNS:
        return Table("bronze", dataset)
    return Table(
        "bronze",
        f"{_normalise_name(dataset)[:40]}-{hashlib.sha256(dataset.encode()).hexdigest()[:16]}",
    )


def list_dataset_batches(files: DataFrame) -> dict[str, DatasetBatch]:
    """Group landed files into one batch per dataset, each corresponding to an output table."""
    headers = files.select(
        "dataset",
        octet_length("content").alias("n_bytes"),
        header_fields(col("content")).alias("header"),
    )
    summary = headers.groupBy("dataset").agg(
        count("*"), F.sum("n_bytes"), max_by("header", struct(size("header"), "header"))
    )
    return {row.dataset: DatasetBatch(*row) for row in summary.toLocalIterator()}


def ingest_dataset_batch(lake: Lake, files: DataFrame, batch: DatasetBatch) -> dict:
    """Write one dataset's records, nulling fields beyond each file's header width, and return the ingest report."""
    subset = files.filter(col("dataset") == batch.dataset).withColumn(
        "width", size(header_fields(col("content")))
    )
    records = parse_records(explode_records(subset, keep=["width"]), batch.columns)
    select_exprs = (
        f"if(width > {index}, {name}, NULL) AS {name}"
        for index, name in enumerate(batch.columns)
    )
    return _ingest(lake, records.selectExpr(*select_exprs), batch)


def ingest_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Write one table per landed dataset, and report its row count, sizes and compression ratio."""
    batches = list_dataset_batches(files).values()
    reports = map_concurrently(
        lake.spark, lambda batch: ingest_dataset_batch(lake, files, batch), batches
    )
    return create_summary_df(lake.spark, reports, REPORT_SCHEMA)


def ingest_export(
    lake: Lake,
    path: str,
    dataset: str,
    *,
    multiline: bool = True,
    expected_rows: int | None = None,
) -> DataFrame:
    """Ingest a CSV file, or a directory of files with the same columns, and return the resulting bronze table.

    Columns of a known dataset are matched by name, so the export may have extra columns and use any order. The
    job fails unless the table's row count matches both the record count before parsing and `expected_rows`,
    if the source provides one.
    """
    export = open_csv(lake.spark, path, multiline=multiline)
    if expected_rows not in (None, export.n_records):
        raise VerificationError(
            f"{path} holds {export.n_records} records, but {expected_rows} were expected"
        )
    df = slugify_columns(export.rows)
    file_stats = get_file_stats(lake.spark, path)
    batch = DatasetBatch(dataset, file_stats.n_files, file_stats.n_bytes, df.columns)
    _ingest(
        lake,
        align_columns_by_name(df, DATASET_COLUMNS.get(dataset, ())),
        batch,
        export.n_records,
    )
    return lake.read(bronze_table(dataset))


def _ingest(
    lake: Lake, df: DataFrame, batch: DatasetBatch, n_records: int | None = None
) -> dict:
    start_time = time.monotonic()
    table = bronze_table(batch.dataset)
    if n_records is None:
        n_records = publish(lake, table, df).count()
    else:
        lake.write(table, df)
        verify(lake, table, n_records)
    parquet_bytes = lake.data_bytes(table)
    report = {
        "dataset": batch.dataset,
        "n_files": batch.n_files,
        "n_columns": len(batch.header),
        "n_rows": n_records,
        "csv_bytes": batch.csv_bytes,
        "parquet_bytes": parquet_bytes,
        "ratio": batch.csv_bytes / parquet_bytes,
        "seconds": time.monotonic() - start_time,
    }
    lake.report(f"{table.full_name}_ingest", [report])
    return report


def _normalise_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", slugify(name).lower()).strip("_")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all landed files to Parquet, and report on each dataset."""
    return ingest_files(Lake.scratch(spark), read_raw(spark, data_dir, "csv_files"))


def bronze_access_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed provider reports into raw records, each with its source `file_id`."""
    files = read_raw(spark, data_dir, "csv_files").filter("dataset = 'accesses'")
    return parse_records(explode_records(files, keep=["file_id"]), ACCESS_COLUMNS)
