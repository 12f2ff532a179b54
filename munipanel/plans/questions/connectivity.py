"""Questions 1 to 7: how scores relate to internet access, poverty, schooling and computer ownership."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, element_at, expr, lit, stddev_samp, when

from munipanel.functions.aggregates import mean_if, means, pearson_corr
from munipanel.operators.comparisons import (
    crosstab,
    compare_tails,
    compare_group_means,
    profile_by_quantile,
    stratified_correlation,
    with_quantile_bucket,
)
from munipanel.operators.correlation import rank_by_correlation
from munipanel.plans.gold.panel import DEPRIVATION, INTERNET, SCORE, load_panel, zone
from munipanel.plans.silver.exams import load_exams
from munipanel.scratch import checkpointed
from munipanel.sources.raw import SUBJECTS

QUARTILES = (1, 2, 3, 4)
QUARTILE_LABELS = ["Q1 (bajo)", "Q2", "Q3", "Q4 (alto)"]
# Candidate score predictors, and the tolerance within which a correlation ties with that of home internet access.
SCORE_CANDIDATES = (
    INTERNET,
    "accesos_per_capita_5_16",
    "avg_velocidad_bajada",
    DEPRIVATION,
    "pct_grupo_a",
    "pct_grupo_d",
    "pct_rural_survey",
    "pct_rural_colegio",
    "cobertura_neta",
    "desercion",
    "aprobacion",
    "n_estudiantes",
    "poblacion_5_16",
)
CORRELATION_TOLERANCE = 0.02


def scores_by_internet(panel: DataFrame) -> DataFrame:
    """Return the mean score per home internet quartile, with the panel-wide internet/score correlation."""
    df = checkpointed(panel.select(INTERNET, SCORE))
    return profile_by_quantile(
        df, INTERNET, len(QUARTILES), "quartile", {"avg_punt": SCORE}
    ).select(
        "quartile",
        element_at(lit(QUARTILE_LABELS), col("quartile")).alias("label"),
        "lower_edge",
        "n",
        "avg_punt",
        df.agg(pearson_corr(INTERNET, SCORE)).scalar().alias("r_all"),
    )


def scores_by_zone_and_internet(panel: DataFrame) -> DataFrame:
    """Return the count and mean score of rural and urban municipalities, pivoted by home internet quartile."""
    df = _with_internet_quartile(panel, SCORE, "pct_rural_colegio").withColumn(
        "zona", zone()
    )
    return crosstab(
        df,
        "zona",
        "quartile",
        {f"q{quartile}": quartile for quartile in QUARTILES},
        SCORE,
    )


def deprivation_at_equal_internet(panel: DataFrame) -> DataFrame:
    """Compute the correlation between deprivation and score within each home internet quartile and overall."""
    df = _with_internet_quartile(panel, SCORE, DEPRIVATION).withColumn(
        "stratum", expr("concat('Q', quartile)")
    )
    strata = [f"Q{quartile}" for quartile in QUARTILES]
    return stratified_correlation(
        df, DEPRIVATION, SCORE, "stratum", strata
    ).withColumnRenamed("mean", "avg_punt")


def contrast_internet_extremes(panel: DataFrame) -> DataFrame:
    """Compare the top (`ALTA`) and bottom (`BAJA`) home internet quintiles, including the `gap` in mean score."""
    aggregations = [
        avg(SCORE).alias("avg_punt"),
        stddev_samp(SCORE).alias("sd_punt"),
        *means({"avg_pct_internet": INTERNET, "avg_privacion": DEPRIVATION}),
    ]
    tails_df = compare_tails(
        checkpointed(panel.select(INTERNET, SCORE, DEPRIVATION)),
        INTERNET,
        0.2,
        0.8,
        aggregations,
    )
    is_high = col("is_high")
    global_window = Window.partitionBy()
    return tails_df.select(
        when(is_high, "ALTA").otherwise("BAJA").alias("grupo"),
        "threshold",
        "n",
        "avg_punt",
        "sd_punt",
        "avg_pct_internet",
        "avg_privacion",
        (
            mean_if(is_high, "avg_punt").over(global_window)
            - mean_if(~is_high, "avg_punt").over(global_window)
        ).alias("gap"),
    )


def rank_score_correlates(panel: DataFrame) -> DataFrame:
    """Rank candidate variables by strength of correlation with score, using home internet access as the baseline."""
    ranked_df = rank_by_correlation(
        panel, SCORE, SCORE_CANDIDATES, INTERNET, CORRELATION_TOLERANCE
    )
    return ranked_df.withColumnRenamed("versus", "versus_internet")


def internet_by_coverage(panel: DataFrame) -> DataFrame:
    """Return mean home internet access and score per school coverage quartile.

    Also includes the correlations of coverage and enrolment with home internet access.
    """
    df = checkpointed(
        panel.select(INTERNET, SCORE, "cobertura_neta", "tasa_matriculacion_5_16")
    )
    outcomes = {"avg_pct_internet": INTERNET, "avg_punt": SCORE}
    return profile_by_quantile(
        df, "cobertura_neta", len(QUARTILES), "quartile", outcomes
    ).select(
        "quartile",
        "n",
        *outcomes,
        df.agg(pearson_corr("cobertura_neta", INTERNET)).scalar().alias("r_coverage"),
        df.agg(pearson_corr("tasa_matriculacion_5_16", INTERNET))
        .scalar()
        .alias("r_enrolment"),
    )


def computer_gap(exams: DataFrame) -> DataFrame:
    """Compare mean scores per subject for students with and without a home computer.

    Missing responses are treated as having no computer.
    """
    return compare_group_means(exams, "tiene_computador_bin", SUBJECTS, "subject")


def _with_internet_quartile(panel: DataFrame, *columns: str) -> DataFrame:
    return with_quantile_bucket(
        checkpointed(panel.select(INTERNET, *columns)),
        INTERNET,
        len(QUARTILES),
        "quartile",
    )


def internet_quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: do municipalities score higher where more students have internet at home?"""
    return scores_by_internet(load_panel(spark, data_dir))


def zone_internet_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: do rural municipalities score as well as urban ones at the same level of connectivity?"""
    return scores_by_zone_and_internet(load_panel(spark, data_dir))


def deprivation_within_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: does poverty correlate with scores after controlling for connectivity?"""
    return deprivation_at_equal_internet(load_panel(spark, data_dir))


def high_low_internet_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4: how large is the score gap between the most and least connected municipalities?"""
    return contrast_internet_extremes(load_panel(spark, data_dir))


def score_correlate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 5: which variables correlate with scores more strongly than home internet access does?"""
    return rank_score_correlates(load_panel(spark, data_dir))


def coverage_vs_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 6: are school coverage and connectivity correlated?"""
    return internet_by_coverage(load_panel(spark, data_dir))


def computer_gap_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 7: which subjects have the largest score gap between students with and without a home computer?"""
    return computer_gap(load_exams(spark, data_dir))
