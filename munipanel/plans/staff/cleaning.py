"""Staff table cleaning: deduplication, salary outlier removal and null handling."""

from pyspark.sql import DataFrame, SparkSession

from munipanel.functions.numeric import finite_or_null
from munipanel.ml.numeric_features import fit_medians, fit_mode
from munipanel.operators.correlation import correlation_matrix
from munipanel.operators.duplicates import (
    deduplicate_with_counts,
    summarise_duplicate_counts,
)
from munipanel.operators.filters import drop_high_outliers, filter_not_null
from munipanel.operators.profiling import describe, null_counts
from munipanel.scratch import stage_to_parquet
from munipanel.session import run_concurrently
from munipanel.sources.lake import Lake
from munipanel.sources.raw import read_raw

NUMERIC_COLUMNS = ("edad", "salario", "antiguedad", "satisfaccion", "abandono")


def nullify_non_finite(employees: DataFrame) -> DataFrame:
    """Replace NaN and infinite salary and satisfaction values with null."""
    return employees.withColumns(
        {name: finite_or_null(name) for name in ("salario", "satisfaccion")}
    )


def clean_staff(lake: Lake, employees: DataFrame) -> DataFrame:
    """Deduplicate and clean employee records, and report duplicate counts and null counts before and after.

    Outliers are removed before imputation so they do not skew the medians. Age and salary are imputed with the
    median and department with the mode; rows with other nulls, or without a 0/1 label, are dropped.
    """
    columns = employees.columns
    deduplicated_df = stage_to_parquet(
        deduplicate_with_counts(nullify_non_finite(employees))
    )
    inliers_df = drop_high_outliers(deduplicated_df.select(*columns), "salario")
    medians, mode, *_ = run_concurrently(
        lake.spark,
        lambda: fit_medians(inliers_df, ["edad", "salario"]),
        lambda: fit_mode(inliers_df, "dept"),
        lambda: lake.report(
            "staff_repeats", summarise_duplicate_counts(deduplicated_df)
        ),
        lambda: lake.report("staff_nulls_before", employees.agg(*null_counts(columns))),
    )
    cleaned_df = filter_not_null(inliers_df.fillna(medians | mode), columns).filter(
        "abandono IN (0, 1)"
    )
    lake.report("staff_nulls_after", cleaned_df.agg(*null_counts(columns)))
    return cleaned_df


def employee_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the staff table in `data_dir`."""
    return clean_staff(Lake.scratch(spark), read_raw(spark, data_dir, "employees"))


def employee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics of the staff table before cleaning, to expose nulls and outliers."""
    return describe(
        nullify_non_finite(read_raw(spark, data_dir, "employees")), NUMERIC_COLUMNS
    )


def employee_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of age, salary, tenure, satisfaction and attrition after cleaning."""
    return correlation_matrix(employee_cleaning(spark, data_dir), NUMERIC_COLUMNS)
