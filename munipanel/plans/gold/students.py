"""Student-level panel: exam records enriched with municipality-year context."""

from pyspark.sql import DataFrame, SparkSession

from munipanel.operators.joins import lookup_join
from munipanel.plans.catalog import PANEL_KEY
from munipanel.plans.gold.panel import build_panel, clean_sources
from munipanel.scratch import checkpointed
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import read_sources
from munipanel.sources.verification import publish

STUDENT_PANEL = Table("gold", "students")
CONTEXT_COLUMNS = (
    "n_estudiantes",
    "avg_punt_global",
    "pct_internet",
    "total_accesos",
    "accesos_per_capita_5_16",
    "cobertura_neta",
    "idx_privacion",
)


def add_municipal_context(exams: DataFrame, panel: DataFrame) -> DataFrame:
    """Left join panel context to each exam. Exams with a null municipality or year are kept with null context."""
    students = exams.select(
        "estu_consecutivo", *PANEL_KEY, "punt_global", "tiene_internet_bin"
    )
    context = checkpointed(panel.select(*PANEL_KEY, *CONTEXT_COLUMNS))
    return lookup_join(students, context, PANEL_KEY).select(
        *students.columns, *CONTEXT_COLUMNS
    )


def store_student_panel(lake: Lake, exams: DataFrame, panel: DataFrame) -> DataFrame:
    """Publish the student-level panel to the lake."""
    return publish(lake, STUDENT_PANEL, add_municipal_context(exams, panel))


def student_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the student-level panel from the sources in `data_dir`."""
    silver = clean_sources(read_sources(spark, data_dir))
    return store_student_panel(Lake.scratch(spark), silver.exams, build_panel(silver))
