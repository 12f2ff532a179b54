"""Answer all eight business questions in a single run over the stored layers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from munipanel.operators.comparisons import OVERALL
from munipanel.plans.catalog import GOLD_PANEL, SILVER_EXAMS
from munipanel.plans.gold.panel import RURAL, URBAN, store_layers
from munipanel.plans.questions import anomalies, connectivity
from munipanel.session import map_concurrently
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import read_sources
from munipanel.summaries import create_summary_df

HEADLINES = Table("answers", "headlines")


class Answer(NamedTuple):
    """Definition of an answer table, with an optional SQL aggregate for the question's headline metric."""

    question: int
    name: str
    build: Callable[[DataFrame], DataFrame]
    headline: str | None = None
    source: Table = GOLD_PANEL


ANSWERS = (
    Answer(
        1, "internet_quartile_scores", connectivity.scores_by_internet, "max(r_all)"
    ),
    Answer(
        2,
        "zone_internet_pivot",
        connectivity.scores_by_zone_and_internet,
        f"max(avg_q4) FILTER (WHERE zona = '{URBAN}') - max(avg_q4) FILTER (WHERE zona = '{RURAL}')",
    ),
    Answer(
        3,
        "deprivation_within_quartiles",
        connectivity.deprivation_at_equal_internet,
        f"max(r) FILTER (WHERE stratum = '{OVERALL}')",
    ),
    Answer(
        4,
        "high_low_internet_contrast",
        connectivity.contrast_internet_extremes,
        "max(gap)",
    ),
    Answer(
        5,
        "score_correlate_ranking",
        connectivity.rank_score_correlates,
        "max(r) FILTER (WHERE place = 1)",
    ),
    Answer(
        6, "coverage_vs_internet", connectivity.internet_by_coverage, "max(r_coverage)"
    ),
    Answer(
        7,
        "computer_gap_by_subject",
        connectivity.computer_gap,
        "max(gap)",
        SILVER_EXAMS,
    ),
    Answer(8, "connected_low_scorers", anomalies.find_anomalies, "double(count(*))"),
    Answer(8, "anomaly_profile", anomalies.profile_anomalies),
    Answer(8, "anomaly_departments", anomalies.anomalies_by_department),
)


def answer_questions(lake: Lake) -> DataFrame:
    """Write every answer table under `answers/`, and return one headline metric per question."""
    sources = {table: lake.read(table) for table in (GOLD_PANEL, SILVER_EXAMS)}

    def write_answer(answer: Answer) -> dict | None:
        stored_df = lake.write(
            Table("answers", answer.name), answer.build(sources[answer.source])
        )
        if answer.headline is None:
            return None
        headline = stored_df.selectExpr(answer.headline).first()[0]
        return {
            "question": answer.question,
            "source_query": answer.name,
            "headline": headline,
        }

    headlines = lake.report(
        "headlines", filter(None, map_concurrently(lake.spark, write_answer, ANSWERS))
    )
    schema = "question int, source_query string, headline double"
    return lake.write(HEADLINES, create_summary_df(lake.spark, headlines, schema))


def business_question_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake layers from `data_dir`, and answer all business questions from them."""
    lake = Lake.scratch(spark)
    store_layers(lake, read_sources(spark, data_dir))
    return answer_questions(lake)
