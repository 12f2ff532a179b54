"""Exploratory analysis of the cleaned student-level exam results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc

from munipanel.functions.text import NO_ANSWER, YES
from munipanel.operators.comparisons import crosstab
from munipanel.operators.correlation import correlation_matrix
from munipanel.operators.filters import filter_not_null
from munipanel.operators.joins import fill_missing_keys
from munipanel.operators.profiling import describe, frequency_table, histogram
from munipanel.operators.ranking import top_k
from munipanel.plans.catalog import YEAR
from munipanel.plans.silver.exams import HOME_FLAGS, load_exams
from munipanel.sources.raw import EXAM_CATEGORIES, SUBJECTS

SCORES = ("punt_global", *SUBJECTS)
HISTOGRAM_BINS = 50


def top_departments(exams: DataFrame, k: int = 20, min_exams: int = 1000) -> DataFrame:
    """Return the top `k` departments by mean score, requiring at least `min_exams` exams for a reliable mean."""
    department_scores = (
        filter_not_null(exams, ["cole_depto_ubicacion"])
        .groupBy(col("cole_depto_ubicacion").alias("departamento"))
        .agg(count("*").alias("n"), avg("punt_global").alias("avg_punt"))
    )
    return top_k(
        department_scores.filter(col("n") >= min_exams),
        [desc("avg_punt"), "departamento"],
        k,
    )


def scores_by_internet_and_zone(exams: DataFrame) -> DataFrame:
    """Cross-tabulate mean score by reported home internet access and urban or rural school zone."""
    row_key = "fami_tieneinternet"
    answers = [YES, "NO", NO_ANSWER]
    zones = {"urbano": "URBANO", "rural": "RURAL"}
    pivoted = crosstab(
        exams.filter(col(row_key).isin(answers)),
        row_key,
        "cole_area_ubicacion",
        zones,
        "punt_global",
    )
    filled = fill_missing_keys(pivoted, row_key, answers, ["n_urbano", "n_rural"])
    return filled.select(row_key, "n_urbano", "avg_urbano", "n_rural", "avg_rural")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency table and mode of every categorical exam column."""
    return frequency_table(
        load_exams(spark, data_dir),
        ["cod_depto", *EXAM_CATEGORIES, "rango_punt_global"],
    )


def exam_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of the overall and subject scores per year."""
    summary = describe(
        filter_not_null(load_exams(spark, data_dir), [YEAR]), SCORES, by=[YEAR]
    )
    return summary.withColumnRenamed("variable", "measure").drop("n_null")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the overall score across all exams."""
    return histogram(load_exams(spark, data_dir), "punt_global", HISTOGRAM_BINS)


def department_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty departments by mean score across all years."""
    return top_departments(load_exams(spark, data_dir))


def internet_zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean scores by home internet access in urban and rural schools."""
    return scores_by_internet_and_zone(load_exams(spark, data_dir))


def exam_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of scores and home technology flags across all students."""
    return correlation_matrix(load_exams(spark, data_dir), [*SCORES, *HOME_FLAGS])
