"""Join match rates for the silver tables and a file inventory of the stored layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from munipanel.operators.filters import filter_not_null
from munipanel.operators.joins import compute_match_rates, union_tables
from munipanel.plans.catalog import (
    GOLD_PANEL,
    MUNICIPALITY,
    PANEL_KEY,
    SILVER_TABLES,
    YEAR,
)
from munipanel.plans.gold.panel import clean_sources, store_layers
from munipanel.scratch import checkpointed
from munipanel.session import map_concurrently
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import Sources, read_sources
from munipanel.sources.verification import file_inventory

NO_YEAR = "none"


def source_match_rates(silver: Sources) -> DataFrame:
    """Report matched panel rows, unmatched source keys and keys causing join fan-out, per source and exam year."""
    keys_by_source = {
        "exams": filter_not_null(silver.exams, PANEL_KEY).select(*PANEL_KEY).distinct(),
        "accesses": filter_not_null(silver.accesses, PANEL_KEY)
        .select(*PANEL_KEY)
        .distinct(),
        "education": silver.education.select(*PANEL_KEY),
        "survey": silver.survey.select(MUNICIPALITY),
    }
    keys_by_source = dict(
        zip(
            keys_by_source,
            map_concurrently(
                silver.exams.sparkSession, checkpointed, keys_by_source.values()
            ),
        )
    )
    panel_keys_df = keys_by_source.pop("exams")
    match_rates = {
        name: compute_match_rates(panel_keys_df, keys_df, MUNICIPALITY, YEAR)
        for name, keys_df in keys_by_source.items()
    }
    return union_tables(match_rates, "source_name")


def build_table_inventory(
    lake: Lake, tables: Sequence[Table] = (*SILVER_TABLES, GOLD_PANEL)
) -> DataFrame:
    """Count rows, files and bytes per stored table and year by scanning the data files."""
    inventories = {}
    for table in tables:
        year = col(YEAR) if YEAR in table.partition_by else lit(None)
        year_label = coalesce(year.cast("string"), lit(NO_YEAR))
        inventories[table.full_name] = file_inventory(
            lake.read(table), {"year_label": year_label}
        )
    return union_tables(inventories, "table_name")


def panel_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join match rates between the panel and each source in `data_dir`."""
    return source_match_rates(clean_sources(read_sources(spark, data_dir)))


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables and the gold panel, and return their file inventory."""
    lake = Lake.scratch(spark)
    store_layers(lake, read_sources(spark, data_dir))
    return build_table_inventory(lake)
