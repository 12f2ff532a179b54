"""The command line: one sub-command per job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from munipanel.operators.profiling import preview
from munipanel.plans.bronze.ingest import ingest_export
from munipanel.plans.catalog import GOLD_PANEL, SILVER_EXAMS
from munipanel.plans.chains.layers import run_csv_to_gold, run_silver_to_models
from munipanel.plans.gold.directory import DIRECTORY, build_directory
from munipanel.plans.gold.panel import read_silver
from munipanel.plans.gold.refresh import ingest_exam_batch
from munipanel.plans.gold.students import store_student_panel
from munipanel.plans.municipal.forests import FOREST_MODEL, train_score_forest
from munipanel.plans.municipal.priorities import store_priorities
from munipanel.plans.municipal.projection import project_scores
from munipanel.plans.municipal.regression import LINEAR_MODEL, TREE_MODEL, score_panel
from munipanel.plans.municipal.typologies import track_cluster_changes
from munipanel.plans.quality.layers import build_table_inventory
from munipanel.plans.staff.comparison import compare_staff_models
from munipanel.plans.students.band_network import predict_bands, predict_pending
from munipanel.plans.students.early_warning import flag_students
from munipanel.session import build_session
from munipanel.sources.csv_files import preview_files
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import SCHEMAS, read_raw, stream_raw
from munipanel.sources.verification import publish
from munipanel.streaming.accesses import start_access_totals
from munipanel.streaming.exams import start_exam_cleaning
from munipanel.streaming.forecasts import start_latest_forecasts

STREAMS = {
    "exam_results": start_exam_cleaning,
    "internet_accesses": start_access_totals,
    "forecast_responses": start_latest_forecasts,
}

Job = Callable[[Lake, argparse.Namespace], DataFrame | None]


def _preview(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Show the size, header and first records of CSV files, without ingesting them."""
    return preview_files(lake.spark, options.path, options.records).orderBy(
        "file", "record_no"
    )


def _ingest(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Store a CSV file or folder as the raw table of a dataset."""
    checks = {
        "multiline": not options.single_line,
        "expected_rows": options.expect_rows,
    }
    return preview(ingest_export(lake, options.path, options.dataset, **checks))


def _csv_to_gold(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Take landed CSV files through the raw, cleaned and panel layers."""
    return run_csv_to_gold(lake, options.input, resume=options.resume)


def _silver_to_models(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Clean, build the panel, answer the questions and fit the municipal models."""
    return run_silver_to_models(lake, options.input, resume=options.resume)


def _refresh(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Take in new or late exams and rebuild the panel for their years."""
    exams = lake.spark.read.schema(SCHEMAS["exam_results"]).parquet(options.path)
    ingest_exam_batch(lake, exams, options.delivery_id, replace=options.replace)
    return build_table_inventory(lake, [GOLD_PANEL]).orderBy("year_label")


def _inventory(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """List the rows, files and bytes of the stored layers."""
    return build_table_inventory(lake).orderBy("table_name", "year_label")


def _directory(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Store one name for each municipality code."""
    return publish(lake, DIRECTORY, build_directory(read_silver(lake)))


def _priorities(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """List the municipalities of the lowest-scoring type, and what they lack."""
    return store_priorities(lake, lake.read(GOLD_PANEL), read_silver(lake))


def _project(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Project next year's mean scores from the stored panel."""
    return project_scores(lake, lake.read(GOLD_PANEL))


def _type_history(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Follow every municipality through the saved types over the years."""
    return lake.write(
        Table("gold", "type_history"),
        track_cluster_changes(lake, lake.read(GOLD_PANEL)),
    )


def _forest(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Fit and save the random forest on the stored panel."""
    return train_score_forest(lake, lake.read(GOLD_PANEL))


def _score(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Score the stored panel with a saved model."""
    scored = score_panel(lake.read(GOLD_PANEL), lake.load_model(options.model))
    return lake.write(Table("predictions", options.model), scored)


def _student_panel(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Store every exam beside its municipal context."""
    return store_student_panel(lake, lake.read(SILVER_EXAMS), lake.read(GOLD_PANEL))


def _student_bands(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Train and save the band network on the stored exams."""
    return lake.write(
        Table("predictions", "student_bands"),
        predict_bands(lake, lake.read(SILVER_EXAMS)),
    )


def _pending_students(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Predict bands for students without a score, with the saved network."""
    raw = read_raw(lake.spark, options.input, "exam_results")
    return lake.write(
        Table("predictions", "pending_students"), predict_pending(lake, raw)
    )


def _early_warning(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Flag the stored exams' students who are at risk of the low band."""
    return lake.write(
        Table("predictions", "early_warning"), flag_students(lake.read(SILVER_EXAMS))
    )


def _staff(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Clean the staff table, and fit and compare its four models."""
    return compare_staff_models(lake, read_raw(lake.spark, options.input, "employees"))


def _stream(lake: Lake, options: argparse.Namespace) -> None:
    """Keep a live table current from the Parquet files that land in a folder."""
    landed = stream_raw(
        lake.spark, options.path, options.table, options.files_per_batch
    )
    STREAMS[options.table](lake, landed, options.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """The sub-commands and their options."""
    parser = argparse.ArgumentParser(
        prog="munipanel", description="Build and study municipal panels with Spark."
    )
    parser.add_argument(
        "--lake", required=True, help="folder for tables, reports and models"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(job: Job) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        sub.set_defaults(job=job)
        return sub

    look = command(_preview)
    look.add_argument("path", help="CSV file or folder")
    look.add_argument(
        "--records", type=int, default=5, help="records to show after each header"
    )

    ingest = command(_ingest)
    ingest.add_argument(
        "dataset", help="exams, accesses, survey, education or a name of your own"
    )
    ingest.add_argument("path", help="CSV file or folder")
    ingest.add_argument(
        "--single-line", action="store_true", help="no field holds a line break"
    )
    ingest.add_argument(
        "--expect-rows", type=int, help="fail unless the files hold this many records"
    )

    csv_to_gold = command(_csv_to_gold)
    silver_to_models = command(_silver_to_models)
    silver_to_models.add_argument(
        "input", nargs="?", help="folder of raw tables; by default the ingested ones"
    )
    for chain in (csv_to_gold, silver_to_models):
        chain.add_argument(
            "--resume",
            action="store_true",
            help="skip the stages that the last run finished",
        )
    for reader in (csv_to_gold, command(_pending_students), command(_staff)):
        reader.add_argument("input", help="folder of raw tables")

    refresh = command(_refresh)
    refresh.add_argument("path", help="Parquet file or folder with raw exams")
    refresh.add_argument(
        "--delivery-id",
        help="a delivery is added once; by default its rows identify it",
    )
    refresh.add_argument(
        "--replace",
        action="store_true",
        help="replace the stored exams of the delivered periods",
    )

    command(_score).add_argument(
        "model", choices=[LINEAR_MODEL, TREE_MODEL, FOREST_MODEL]
    )
    for job in (_inventory, _forest, _student_panel, _student_bands, _early_warning):
        command(job)
    for job in (_directory, _priorities, _project, _type_history):
        command(job)

    stream = command(_stream)
    stream.add_argument("table", choices=list(STREAMS))
    stream.add_argument("path", help="landing folder")
    stream.add_argument(
        "--every",
        help="such as '5 minutes'; by default the stream stops once it has caught up",
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, with its reports logged and the start of its result printed."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("munipanel").setLevel(logging.INFO)
    result = options.job(
        Lake(build_session(master=options.master), options.lake), options
    )
    if result is not None:
        result.show(options.show, truncate=False)
