"""Exam score inequality within municipalities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from munipanel.functions.aggregates import sum_if
from munipanel.functions.text import fold
from munipanel.operators.filters import filter_not_null
from munipanel.plans.catalog import PANEL_KEY
from munipanel.plans.silver.exams import clean_exams
from munipanel.sources.raw import read_raw

SCHOOL = "cole_nombre_establecimiento"
SCHOOL_GROUP_FILTERS = {
    "private": "cole_naturaleza = 'NO OFICIAL'",
    "public": "cole_naturaleza = 'OFICIAL'",
    "urban": "cole_area_ubicacion = 'URBANO'",
    "rural": "cole_area_ubicacion = 'RURAL'",
}


def school_gaps(exams: DataFrame) -> DataFrame:
    """Compute the between-school variance share and private-public and urban-rural gaps per municipality and year.

    Scores are aggregated by school and then by municipality, so the table is scanned once.
    """
    school_totals = (
        filter_not_null(exams, PANEL_KEY)
        .groupBy(*PANEL_KEY, fold(SCHOOL).alias("school"))
        .agg(
            count("*").alias("n"),
            F.sum("punt_global").alias("total"),
            F.expr("sum(punt_global * punt_global) AS squares"),
            *(
                count_if(F.expr(condition)).alias(f"n_{group}")
                for group, condition in SCHOOL_GROUP_FILTERS.items()
            ),
            *(
                sum_if(F.expr(condition), "punt_global").alias(f"total_{group}")
                for group, condition in SCHOOL_GROUP_FILTERS.items()
            ),
        )
    )

    def sum_over_schools(expr: str) -> Column:
        return F.expr(f"sum({expr}) FILTER (WHERE school IS NOT NULL)")

    def mean_score(group: str) -> Column:
        return try_divide(F.sum(f"total_{group}"), F.sum(f"n_{group}"))

    # The total and between-school sums of squares (ss) are both scaled by n. Integer arithmetic keeps
    # the total exact, so it is 0 if and only if all scores are equal.
    n, score_sum, squared_sum = (
        sum_over_schools(column).cast("decimal(19)")
        for column in ("n", "total", "squares")
    )
    ss_total = (n * squared_sum - score_sum * score_sum).cast("double")
    ss_between = n * sum_over_schools("total / n * total") - (
        score_sum * score_sum
    ).cast("double")
    ss_clamped = when(count("school") == 1, 0.0).otherwise(
        least(greatest(ss_between, lit(0.0)), ss_total)
    )
    return school_totals.groupBy(*PANEL_KEY).agg(
        F.sum("n").alias("n_estudiantes"),
        count("school").alias("n_schools"),
        try_divide(ss_clamped, ss_total).alias("between_school_share"),
        (mean_score("private") - mean_score("public")).alias("private_gap"),
        (mean_score("urban") - mean_score("rural")).alias("urban_gap"),
    )


def within_municipality_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score gaps between schools for each municipality and year."""
    return school_gaps(
        clean_exams(read_raw(spark, data_dir, "exam_results"), keep=[SCHOOL])
    )
