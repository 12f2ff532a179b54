"""The municipality-year panel that all analyses and municipal models read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from munipanel.functions.numeric import bucketize, safe_ratio
from munipanel.operators.duplicates import deduplicate_consistent_keys
from munipanel.operators.filters import filter_latest_period
from munipanel.operators.joins import left_join_sources
from munipanel.plans.catalog import (
    GOLD_PANEL,
    MUNICIPALITY,
    PANEL_KEY,
    SILVER_TABLES,
    YEAR,
)
from munipanel.plans.gold.rollups import (
    aggregate_accesses,
    aggregate_exams,
    prefer_hash_aggregation,
)
from munipanel.plans.silver.accesses import clean_accesses, store_accesses
from munipanel.plans.silver.education import clean_education, store_education
from munipanel.plans.silver.exams import clean_exams, store_exams
from munipanel.plans.silver.survey import (
    GROUP_SHARES,
    clean_persons,
    aggregate_persons,
    store_survey,
)
from munipanel.scratch import checkpointed
from munipanel.session import run_concurrently, small_tasks
from munipanel.sources.lake import Lake
from munipanel.sources.raw import Sources, read_sources
from munipanel.sources.verification import publish

SCORE = "avg_punt_global"
INTERNET = "pct_internet"
DEPRIVATION = "idx_privacion"
# Below this student count, the mean score is too noisy to rank or model.
MIN_STUDENTS = 30
URBAN, RURAL = "Urbano/Mixto", "Rural"

EDUCATION_MEASURES = (
    "poblacion_5_16",
    "tasa_matriculacion_5_16",
    "cobertura_neta",
    "cobertura_neta_primaria",
    "cobertura_neta_secundaria",
    "cobertura_neta_media",
    "desercion",
    "aprobacion",
    "reprobacion",
    "repitencia",
    "tamano_promedio_de_grupo",
    "sedes_conectadas_a_internet",
)
POVERTY_MEASURES = (
    "n_personas AS survey_n_personas",
    "n_hogares AS survey_n_hogares",
    "fex_total AS survey_poblacion_expandida",
    DEPRIVATION,
    *GROUP_SHARES.values(),
    "pct_rural AS pct_rural_survey",
)


def build_panel(silver: Sources) -> DataFrame:
    """Left join connectivity, education and poverty measures to the exam aggregates per municipality and year.

    Unmatched rows get nulls, not zeros. Every source is unique on its join keys, so the joins preserve the
    row count, and Spark prunes joins whose columns are not selected downstream.
    """
    panel = left_join_sources(
        aggregate_exams(silver.exams),
        [
            (aggregate_accesses(silver.accesses), PANEL_KEY),
            (
                deduplicate_consistent_keys(
                    silver.education.select(*PANEL_KEY, *EDUCATION_MEASURES), PANEL_KEY
                ),
                PANEL_KEY,
            ),
            (silver.survey.selectExpr(MUNICIPALITY, *POVERTY_MEASURES), [MUNICIPALITY]),
        ],
    )
    accesses_per_child = safe_ratio("total_accesos", "poblacion_5_16")
    return panel.withColumns(
        {
            "accesos_per_capita_5_16": accesses_per_child,
            "internet_gap": col(INTERNET) - accesses_per_child,
        }
    )


def has_enough_students() -> Column:
    """Return a predicate for panel rows that meet the minimum student count for ranking and modelling."""
    return col("n_estudiantes") >= MIN_STUDENTS


def zone() -> Column:
    """`Rural` for a panel row where at least half the students attend a rural school, else `Urbano/Mixto`."""
    return bucketize("pct_rural_colegio", [0.5], [URBAN, RURAL])


def select_all_years(panel: DataFrame, *columns: str) -> DataFrame:
    """Select the panel key and `columns` for all years, checkpointed to avoid recomputation."""
    with prefer_hash_aggregation(panel.sparkSession):
        return checkpointed(panel.select(*PANEL_KEY, *columns))


def select_latest_year(panel: DataFrame, *columns: str) -> DataFrame:
    """Select and checkpoint the panel key and `columns`, then filter to the latest year."""
    return filter_latest_period(select_all_years(panel, *columns), YEAR)


def clean_sources(raw: Sources) -> Sources:
    """Build the four silver tables without writing them."""
    return Sources(
        clean_exams(raw.exams),
        clean_accesses(raw.accesses),
        aggregate_persons(clean_persons(raw.survey)),
        clean_education(raw.education),
    )


def read_silver(lake: Lake) -> Sources:
    """Read the four silver tables from the lake."""
    return Sources(*map(lake.read, SILVER_TABLES))


def store_panel(lake: Lake) -> DataFrame:
    """Build the panel from the stored silver tables, write it partitioned by year, and validate its grain."""
    with prefer_hash_aggregation(lake.spark):
        return publish(lake, GOLD_PANEL, build_panel(read_silver(lake)), compact=True)


def store_layers(lake: Lake, raw: Sources) -> DataFrame:
    """Write the four silver tables concurrently, then write and return the panel."""
    run_concurrently(
        lake.spark,
        lambda: store_exams(lake, raw.exams),
        lambda: store_accesses(lake, raw.accesses),
        lambda: store_survey(lake, raw.survey),
        lambda: store_education(lake, raw.education),
    )
    return store_panel(lake)


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from the sources in `data_dir` without writing it."""
    return build_panel(clean_sources(read_sources(spark, data_dir)))


def gold_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the four sources and publish the panel, partitioned by year."""
    with prefer_hash_aggregation(spark), small_tasks(spark):
        return publish(
            Lake.scratch(spark), GOLD_PANEL, load_panel(spark, data_dir), compact=True
        )
