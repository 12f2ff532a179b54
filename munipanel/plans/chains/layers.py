"""Pipelines from landed files or raw tables to the panel, the business question report and the models."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from munipanel.operators.columns import align_columns_by_position
from munipanel.plans.bronze.ingest import (
    DatasetBatch,
    bronze_table,
    ingest_dataset_batch,
    list_dataset_batches,
)
from munipanel.plans.catalog import (
    GOLD_PANEL,
    SILVER_ACCESSES,
    SILVER_EDUCATION,
    SILVER_EXAMS,
    SILVER_SURVEY,
)
from munipanel.plans.chains.stages import Stage, run_stages
from munipanel.plans.gold.panel import store_panel
from munipanel.plans.municipal.regression import MODEL_COMPARISON, tune_score_models
from munipanel.plans.municipal.typologies import TYPOLOGIES, store_typologies
from munipanel.plans.questions.report import HEADLINES, answer_questions
from munipanel.plans.silver.accesses import store_accesses
from munipanel.plans.silver.education import store_education
from munipanel.plans.silver.exams import store_exams
from munipanel.plans.silver.survey import store_survey
from munipanel.sources.lake import Lake
from munipanel.sources.raw import DATASET_COLUMNS, Sources, read_raw, read_sources


def bronze_stages(lake: Lake, files: DataFrame) -> list[Stage]:
    """Build one ingest stage per known dataset. A dataset with no files produces an empty table."""
    get_batches = cache(
        lambda: list_dataset_batches(
            files.filter(files.dataset.isin(list(DATASET_COLUMNS)))
        )
    )

    def ingest(dataset: str) -> None:
        ingest_dataset_batch(
            lake, files, get_batches().get(dataset, DatasetBatch(dataset))
        )

    tables = {dataset: bronze_table(dataset) for dataset in DATASET_COLUMNS}
    return [
        Stage(table.full_name, table, partial(ingest, dataset))
        for dataset, table in tables.items()
    ]


def layer_stages(lake: Lake, raw_sources: Sources | None = None) -> list[Stage]:
    """Build the four silver stages and the gold panel stage. Inputs default to the lake's bronze tables."""

    def read_source(dataset: str) -> DataFrame:
        if raw_sources is not None:
            return getattr(raw_sources, dataset)
        return align_columns_by_position(
            lake.read(bronze_table(dataset)), DATASET_COLUMNS[dataset]
        )

    return [
        Stage(
            "silver_exams",
            SILVER_EXAMS,
            lambda: store_exams(lake, read_source("exams")),
        ),
        Stage(
            "silver_accesses",
            SILVER_ACCESSES,
            lambda: store_accesses(lake, read_source("accesses")),
        ),
        Stage(
            "silver_survey",
            SILVER_SURVEY,
            lambda: store_survey(lake, read_source("survey")),
        ),
        Stage(
            "silver_education",
            SILVER_EDUCATION,
            lambda: store_education(lake, read_source("education")),
        ),
        Stage("gold_panel", GOLD_PANEL, lambda: store_panel(lake)),
    ]


def analysis_stages(lake: Lake) -> list[Stage]:
    """Build the stages that answer the business questions and fit both municipal models from the stored layers."""
    return [
        Stage("business_question_report", HEADLINES, lambda: answer_questions(lake)),
        Stage(
            "score_regression_job",
            MODEL_COMPARISON,
            lambda: tune_score_models(lake, lake.read(GOLD_PANEL)),
        ),
        Stage(
            "municipal_typologies",
            TYPOLOGIES,
            lambda: store_typologies(lake, lake.read(GOLD_PANEL)),
        ),
    ]


def run_csv_to_gold(lake: Lake, data_dir: str, *, resume: bool = False) -> DataFrame:
    """Process the landed CSV files in `data_dir` through the bronze, silver and gold layers."""
    stages = bronze_stages(
        lake, read_raw(lake.spark, data_dir, "csv_files")
    ) + layer_stages(lake)
    return run_stages(lake, "csv_to_gold", stages, data_dir, resume=resume)


def run_silver_to_models(
    lake: Lake, data_dir: str | None = None, *, resume: bool = False
) -> DataFrame:
    """Run the silver, gold and analysis stages from the raw tables in `data_dir`, or the bronze tables if omitted."""
    raw_sources = None if data_dir is None else read_sources(lake.spark, data_dir)
    stages = layer_stages(lake, raw_sources) + analysis_stages(lake)
    return run_stages(lake, "silver_to_models", stages, data_dir, resume=resume)


def csv_to_gold_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-gold pipeline and return the row count of each of its nine tables."""
    return run_csv_to_gold(Lake.scratch(spark), data_dir).selectExpr(
        "stage_no", "stage AS table_name", "n_rows"
    )


def silver_to_models_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver-to-models pipeline and return the result of each of its eight stages."""
    return run_silver_to_models(Lake.scratch(spark), data_dir)
