"""Municipality directory with the canonical name and source coverage for each code."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from munipanel.functions.aggregates import sum_if
from munipanel.functions.text import fold
from munipanel.operators.joins import left_join_sources, union_tables
from munipanel.operators.quantiles import group_mode
from munipanel.plans.catalog import MUNICIPALITY
from munipanel.plans.gold.panel import clean_sources
from munipanel.scratch import checkpointed
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import Sources, read_sources
from munipanel.sources.verification import publish

DIRECTORY = Table("gold", "directory", key=(MUNICIPALITY,))
NAME_COLUMNS = ("municipio", "departamento")


def build_directory(silver: Sources) -> DataFrame:
    """Build one row per municipality code found in any source.

    Each row has the most frequent municipality and department names, the number of name variants, a flag for
    names shared with another code, and the record count per source.
    """
    names_by_source = {
        "n_exams": silver.exams.select(
            MUNICIPALITY, "cole_mcpio_ubicacion", "cole_depto_ubicacion"
        ),
        "n_access_rows": silver.accesses.select(MUNICIPALITY, *NAME_COLUMNS),
        "n_education_rows": silver.education.select(
            MUNICIPALITY, *map(fold, NAME_COLUMNS)
        ),
    }
    counts = {
        source: df.withColumn("n", lit(1)) for source, df in names_by_source.items()
    }
    counts["n_personas"] = silver.survey.selectExpr(
        MUNICIPALITY, "string(NULL)", "string(NULL)", "n_personas"
    )
    unioned = union_tables(
        {
            source: df.toDF(MUNICIPALITY, *NAME_COLUMNS, "n")
            for source, df in counts.items()
        },
        "source",
    )
    with_code = unioned.filter(col(MUNICIPALITY).isNotNull())
    name_counts = checkpointed(
        with_code.groupBy("source", MUNICIPALITY, *NAME_COLUMNS).agg(
            F.sum("n").alias("n")
        )
    )

    coverage = name_counts.groupBy(MUNICIPALITY).agg(
        count_distinct("municipio").alias("n_names"),
        *(sum_if(col("source") == source, "n").alias(source) for source in counts),
    )
    modes = [
        (
            group_mode(name_counts, [MUNICIPALITY], name, name, weight="n"),
            [MUNICIPALITY],
        )
        for name in NAME_COLUMNS
    ]
    # Codes have five digits, which bounds the size of each window partition.
    has_namesake = (count("municipio").over(Window.partitionBy("municipio")) > 1).alias(
        "has_namesake"
    )
    return left_join_sources(coverage, modes).select(
        MUNICIPALITY, *NAME_COLUMNS, "n_names", has_namesake, *counts
    )


def municipality_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the municipality directory from the sources in `data_dir`."""
    return publish(
        Lake.scratch(spark),
        DIRECTORY,
        build_directory(clean_sources(read_sources(spark, data_dir))),
    )
