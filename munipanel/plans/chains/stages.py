"""Sequential job execution, with a persistent run log for resuming failed runs."""

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from munipanel.session import small_tasks
from munipanel.sources.lake import Lake, Table
from munipanel.summaries import create_summary_df

STAGE_RESULT_SCHEMA = (
    "stage_no int, stage string, status string, n_rows bigint, seconds double"
)


class Stage(NamedTuple):
    """A job and its output table."""

    name: str
    table: Table
    run: Callable[[], object]


class StageFailedError(RuntimeError):
    """Raised when a pipeline fails at the named stage."""

    def __init__(self, pipeline: str, stage: str):
        super().__init__(f"chain {pipeline} stopped at stage {stage}")
        self.stage = stage


def run_stages(
    lake: Lake,
    pipeline: str,
    stages: Sequence[Stage],
    source: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run the stages in order and return their results. The first failure stops the pipeline.

    Results are logged to the lake as the run progresses. With `resume`, leading stages are skipped as long as
    the run log shows they completed from the same `source` directory and their output table version is unchanged.
    Once a stage has to run, all later stages rerun too, since they may depend on its output.
    """
    source = source and lake.storage.uri(source)
    prior_results = (
        result
        for result in lake.read_report(_run_log_name(pipeline))
        if result.get("source") == source
    )
    completed_versions = {
        result["stage"]: result.get("version") for result in prior_results
    }
    results = [
        {"stage_no": i, "stage": stage.name, "status": "not_run"}
        for i, stage in enumerate(stages, start=1)
    ]
    for stage, result in zip(stages, results):
        start_time = time.monotonic()
        manifest = lake.manifest(stage.table)
        resume = (
            resume
            and manifest is not None
            and manifest.version == completed_versions.get(stage.name)
        )
        try:
            if not resume:
                # Log the stage as failed up front, in case the process crashes before it can record a failure.
                result["status"] = "failed"
                lake.report(_run_log_name(pipeline), results)
                with small_tasks(lake.spark):
                    stage.run()
            result.update(
                n_rows=lake.read(stage.table).count(),
                status="skipped" if resume else "done",
                version=lake.manifest(stage.table).version,
                source=source,
                seconds=time.monotonic() - start_time,
            )
        except Exception as error:
            raise StageFailedError(pipeline, stage.name) from error
    lake.report(_run_log_name(pipeline), results)
    return read_latest_stage_results(lake, pipeline)


def read_latest_stage_results(lake: Lake, pipeline: str) -> DataFrame:
    """Return the latest run's stage results, each with status `done`, `skipped`, `failed` or `not_run`."""
    return create_summary_df(
        lake.spark, lake.read_report(_run_log_name(pipeline)), STAGE_RESULT_SCHEMA
    )


def _run_log_name(pipeline: str) -> str:
    return f"chain_{pipeline}"
