"""Exploratory analysis of the individual connectivity, poverty and education datasets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from munipanel.functions.aggregates import sum_if
from munipanel.functions.expressions import alias_columns
from munipanel.functions.hashing import fingerprint
from munipanel.functions.numeric import percentage
from munipanel.operators.comparisons import OVERALL
from munipanel.operators.filters import filter_not_null
from munipanel.operators.joins import union_tables
from munipanel.operators.quantiles import approximate_quantiles
from munipanel.operators.ranking import top_k
from munipanel.plans.catalog import MUNICIPALITY, YEAR
from munipanel.plans.silver.accesses import load_accesses, yearly_measures
from munipanel.plans.silver.education import load_education
from munipanel.plans.silver.exams import load_exams
from munipanel.plans.silver.survey import GROUP_SHARES, load_persons
from munipanel.scratch import checkpointed

# Percentiles used by the business questions: the quartiles, and the bottom and top quintile cutoffs.
QUANTILE_PERCENTS = (20, 25, 50, 75, 80)
COVERAGE_LEVELS = {
    "pct_neta": "cobertura_neta",
    "pct_primaria": "cobertura_neta_primaria",
    "pct_secundaria": "cobertura_neta_secundaria",
    "pct_media": "cobertura_neta_media",
}


def leading_technologies(accesses: DataFrame, k: int = 8) -> DataFrame:
    """Return the top `k` technologies by access lines, each with its percentage of the top `k` and of all lines."""
    totals = checkpointed(
        accesses.groupBy("tecnologia").agg(F.sum("num_accesos").alias("total_accesos"))
    )
    n_accesses = col("total_accesos")
    return top_k(
        totals, [n_accesses.desc(), asc_nulls_last("tecnologia")], k
    ).withColumns(
        {
            "pct_of_top": percentage(
                n_accesses, F.sum(n_accesses).over(Window.partitionBy())
            ),
            "pct_of_all": percentage(
                n_accesses, totals.agg(F.sum(n_accesses)).scalar()
            ),
        }
    )


def poverty_group_distribution(persons: DataFrame) -> DataFrame:
    """Compute each poverty group's percentage: averaged across municipalities, over all persons, and weighted."""
    group_filters = {group: col("grupo") == group for group in GROUP_SHARES}
    municipality_totals = persons.groupBy(MUNICIPALITY).agg(
        count("*").alias("n"),
        F.sum("fex").alias("weight"),
        *(
            count_if(is_member).alias(f"n_{group}")
            for group, is_member in group_filters.items()
        ),
        *(
            sum_if(is_member, "fex").alias(f"weight_{group}")
            for group, is_member in group_filters.items()
        ),
    )
    group_stats = [
        struct(
            lit(group).alias("grupo"),
            expr(f"coalesce(sum(n_{group}), 0) AS n_personas"),
            expr(f"100 * avg(n_{group} / n) AS pct_municipal"),
            percentage(F.sum(f"n_{group}"), F.sum("n")).alias("pct_personas"),
            percentage(F.sum(f"weight_{group}"), F.sum("weight")).alias("pct_weighted"),
        )
        for group in group_filters
    ]
    return municipality_totals.agg(array(*group_stats).alias("mix")).select(
        inline("mix")
    )


def estimate_households(persons: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Count persons and estimate households per municipality and for `ALL`, using fixed-size HyperLogLog sketches.

    No household-level data is shuffled, and the estimates are unaffected by row order or duplicates.
    """
    households = persons.select(
        MUNICIPALITY,
        fingerprint([MUNICIPALITY, "corte", "hogar"])["high"].alias("household"),
    )
    return (
        households.rollup(MUNICIPALITY)
        .agg(
            count("*").alias("n_personas"),
            approx_count_distinct("household", relative_error).alias("n_hogares"),
        )
        .fillna(OVERALL, [MUNICIPALITY])
    )


def national_coverage(education: DataFrame) -> DataFrame:
    """Compute mean net school coverage per year as a percentage, overall and by education level."""
    coverage_by_level = {
        name: 100 * avg(column) for name, column in COVERAGE_LEVELS.items()
    }
    return education.groupBy(YEAR).agg(
        count("*").alias("n_rows"), *alias_columns(coverage_by_level)
    )


def yearly_access_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixed-internet access lines and reporting municipalities per year."""
    return (
        filter_not_null(load_accesses(spark, data_dir), [YEAR])
        .groupBy(YEAR)
        .agg(*alias_columns(yearly_measures()))
    )


def top_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight technologies by number of access lines."""
    return leading_technologies(load_accesses(spark, data_dir))


def survey_group_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the surveyed population across the four poverty groups."""
    return poverty_group_distribution(load_persons(spark, data_dir))


def approx_household_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate household counts per municipality and nationally."""
    return estimate_households(load_persons(spark, data_dir))


def coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly trend in school coverage."""
    return national_coverage(load_education(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of exam scores and download speeds, within 1% rank error."""
    sources = {
        "punt_global": load_exams(spark, data_dir),
        "velocidad_bajada": load_accesses(spark, data_dir),
    }
    estimates = {
        measure: approximate_quantiles(
            filter_not_null(df, [YEAR]), [YEAR], measure, QUANTILE_PERCENTS
        )
        for measure, df in sources.items()
    }
    return union_tables(estimates, "measure")
