"""Incremental refresh of the silver and gold layers for new exam periods and late-arriving exams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, inline, lit, md5

from munipanel.functions.hashing import fingerprint
from munipanel.operators.joins import lookup_join
from munipanel.plans.catalog import GOLD_PANEL, SILVER_EXAMS, YEAR
from munipanel.plans.gold.panel import build_panel, read_silver
from munipanel.plans.gold.rollups import prefer_hash_aggregation
from munipanel.plans.silver.exams import clean_exams
from munipanel.sources.lake import Lake
from munipanel.sources.raw import Sources


def ingest_exam_batch(
    lake: Lake,
    raw_exams: DataFrame,
    batch_id: str | None = None,
    *,
    replace: bool = False
) -> list[int]:
    """Ingest raw exams, rebuild the panel for the affected years only, and return those years.

    By default, exams are appended to the silver table, including those with a null year. Appends are idempotent:
    `batch_id`, which defaults to a content hash, is recorded, so replaying a batch or retrying after a crash adds
    no duplicates. With `replace`, the batch is a correction that overwrites all stored exams for its periods.
    """
    exams = clean_exams(raw_exams)
    period_counts = lake.report_table(
        "delivered_sittings", exams.groupBy(YEAR, "periodo").count()
    )
    # Safe to collect: years have four digits, so cardinality is low regardless of the period values.
    batch_years = [row[YEAR] for row in period_counts.select(YEAR).distinct().collect()]
    years = sorted(year for year in batch_years if year is not None)
    year_filter = col(YEAR).isin(years) | (
        col(YEAR).isNull() & lit(None in batch_years)
    )

    def replace_periods(existing: DataFrame) -> DataFrame:
        period_key = fingerprint(["periodo"]).alias("sitting")
        batch_periods = period_counts.select(period_key, "count")
        joined = lookup_join(
            existing.filter(year_filter).select("*", period_key),
            batch_periods,
            ["sitting"],
        )
        return (
            joined.filter("count IS NULL").select(*existing.columns).unionByName(exams)
        )

    if replace:
        lake.replace_partitions(SILVER_EXAMS, replace_periods)
    else:
        lake.append(SILVER_EXAMS, exams, batch_id or _compute_content_hash(raw_exams))
    if years:
        silver = Sources(
            *(
                table.filter(year_filter) if YEAR in table.columns else table
                for table in read_silver(lake)
            )
        )
        with prefer_hash_aggregation(lake.spark):
            lake.replace_partitions(
                GOLD_PANEL, lambda _: build_panel(silver).hint("rebalance", YEAR)
            )
    return years


def _compute_content_hash(df: DataFrame) -> str:
    """Compute a content hash that is independent of row order and file layout."""
    row_hashes = df.select(inline(array(fingerprint(df.columns))))
    sums = (F.sum(col(column).cast("decimal(38)")) for column in row_hashes.columns)
    return row_hashes.agg(md5(concat_ws("|", count("*"), *sums))).first()[0]
