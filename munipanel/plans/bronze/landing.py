"""Pre-ingestion checks on landed CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    min_by,
    octet_length,
    posexplode,
    struct,
    transform,
)

from munipanel.functions.slugs import slug
from munipanel.operators.joins import lookup_join
from munipanel.scratch import checkpointed
from munipanel.session import map_concurrently
from munipanel.sources.csv_text import (
    count_fields,
    header_fields,
    split_fields,
    split_records,
)
from munipanel.sources.lake import Lake
from munipanel.sources.raw import DATASET_COLUMNS, read_raw


def check_files(files: DataFrame) -> DataFrame:
    """Report each file's size, column and record counts, and how many records have too few or too many fields."""
    field_counts = transform(split_records(col("content")), count_fields)
    expected_counts_sql = ", ".join(
        f"'{dataset}', {len(columns)}" for dataset, columns in DATASET_COLUMNS.items()
    )
    file_stats = files.select(
        "file_id",
        "dataset",
        octet_length("content").cast("bigint").alias("n_bytes"),
        field_counts.alias("widths"),
    )
    return file_stats.selectExpr(
        "file_id",
        "dataset",
        "n_bytes",
        "coalesce(get(widths, 0), 0) AS n_columns",
        "bigint(greatest(size(widths) - 1, 0)) AS n_records",
        "bigint(size(filter(widths, width -> width < widths[0]))) AS n_short",
        "bigint(size(filter(widths, width -> width > widths[0]))) AS n_long",
        f"coalesce(get(widths, 0) = try_element_at(map({expected_counts_sql}), dataset), false) AS header_ok",
    )


def preview_datasets(
    files: DataFrame, n_records: int = 3
) -> dict[str, list[list[str]]]:
    """Return the header and first records of one file per known dataset. The scan stops at the first file with data."""

    def preview_dataset(dataset: str) -> list[list[str]]:
        head = transform(
            F.slice(split_records(col("content")), 1, n_records + 1), split_fields
        )
        previews = files.filter(col("dataset") == dataset).select(head.alias("records"))
        first_row = previews.filter("size(records) > 1").first()
        return first_row.records if first_row else []

    return dict(
        zip(
            DATASET_COLUMNS,
            map_concurrently(files.sparkSession, preview_dataset, DATASET_COLUMNS),
        )
    )


def audit_header_slugs(files: DataFrame) -> DataFrame:
    """Return each header field with its slugified column name, flagging name collisions within a file."""
    fields = files.select(
        "file_id",
        posexplode(header_fields(col("content"))).alias("position", "raw_name"),
    )
    slugs = fields.select(
        "file_id",
        expr("position + 1 AS column_no"),
        "raw_name",
        slug("raw_name").alias("slug"),
    )
    return slugs.withColumn(
        "collides", count("*").over(Window.partitionBy("file_id", "slug")) > 1
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Count each file's byte-identical copies, and identify the earliest landed copy as the one to keep.

    Content is hashed once during the scan, so only digests are shuffled.
    """
    digests = checkpointed(
        files.selectExpr(
            "file_id",
            "landed_at",
            "bigint(octet_length(content)) AS n_bytes",
            "unhex(sha2(content, 256)) AS digest",
        )
    )
    groups = digests.groupBy("digest").agg(
        count("*").alias("n_copies"),
        min_by("file_id", struct("landed_at", "file_id")).alias("first_id"),
    )
    return lookup_join(
        digests, checkpointed(groups.filter("n_copies > 1")), ["digest"]
    ).selectExpr(
        "file_id",
        "n_bytes",
        "coalesce(n_copies, 1) AS n_copies",
        "coalesce(first_id, file_id) AS kept_file_id",
        "coalesce(first_id <> file_id, false) AS is_surplus",
    )


def inspect_landing(lake: Lake, files: DataFrame) -> DataFrame:
    """Write a report previewing each dataset, and return the structural checks for every file."""
    previews = preview_datasets(files).items()
    report_rows = (
        {"dataset": name, "header": lines[0], "records": lines[1:]}
        for name, lines in previews
        if lines
    )
    lake.report("landing_preview", report_rows)
    return check_files(files)


def landing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the structure of every landed file, and write a report previewing each dataset."""
    return inspect_landing(Lake.scratch(spark), read_raw(spark, data_dir, "csv_files"))


def header_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slugified column names for the headers of all landed files."""
    return audit_header_slugs(read_raw(spark, data_dir, "csv_files"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag landed files that duplicate an earlier download."""
    return find_duplicate_files(read_raw(spark, data_dir, "csv_files"))
