"""Fixed internet connections reported by providers per quarter, municipality, segment and technology."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, upper

from munipanel.functions.parsing import (
    decimal_number,
    department_code,
    municipality_code,
    whole_number,
)
from munipanel.functions.text import fold
from munipanel.operators.duplicates import deduplicate_with_counts
from munipanel.operators.filters import (
    Rules,
    filter_valid,
    removed_counts,
    filter_not_null,
)
from munipanel.operators.profiling import null_counts
from munipanel.plans.catalog import PANEL_KEY, SILVER_ACCESSES, YEAR
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import ACCESS_COLUMNS, read_raw
from munipanel.sources.verification import publish

RESIDENTIAL = "RESIDENCIAL"
CORPORATE = "CORPORATIVO"

COLUMNS = (
    "ano",
    "trimestre",
    "proveedor",
    "cod_depto",
    "departamento",
    "cod_mpio",
    "municipio",
    "segmento",
    "tecnologia",
    "velocidad_bajada",
    "velocidad_subida",
    "num_accesos",
)
UNIQUE_ACCESSES = Table("silver", "unique_accesses", partition_by=(YEAR,))


def access_rules() -> Rules:
    """Return validation rules requiring a non-negative connection count and a positive download speed."""
    return {
        "lines_at_least_0": expr("num_accesos >= 0"),
        "download_speed_above_0": expr("velocidad_bajada > 0"),
    }


def yearly_measures() -> dict[str, Column]:
    """Return the yearly aggregate expressions: total connections and distinct municipalities."""
    return {
        "total_accesos": F.sum("num_accesos"),
        "n_municipios": count_distinct("cod_mpio"),
    }


def parse_accesses(raw_df: DataFrame) -> DataFrame:
    """Cast raw columns, pad codes and normalise names. Columns outside the source schema pass through."""
    parsed_df = raw_df.withColumns(
        {
            "ano": whole_number("ano"),
            "trimestre": whole_number("trimestre"),
            "cod_depto": department_code("cod_departamento"),
            "cod_mpio": municipality_code("cod_municipio"),
            "segmento": upper("segmento"),
            "velocidad_bajada": decimal_number("velocidad_bajada"),
            "velocidad_subida": decimal_number("velocidad_subida"),
            "num_accesos": whole_number("no_de_accesos", "bigint"),
            **{
                name: fold(name)
                for name in ("proveedor", "departamento", "municipio", "tecnologia")
            },
        }
    )
    return parsed_df.select(
        *COLUMNS, *(name for name in raw_df.columns if name not in ACCESS_COLUMNS)
    )


def clean_accesses(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows and drop invalid ones. This is stateless, so it also works on streaming DataFrames."""
    return filter_valid(
        parse_accesses(filter_not_null(raw_df, ["no_de_accesos", "velocidad_bajada"])),
        access_rules(),
    )


def store_accesses(
    lake: Lake, raw_df: DataFrame, *, compact: bool = False
) -> DataFrame:
    """Write the cleaned rows partitioned by year, compacting the output files if `compact` is set.

    Null counts and dropped row counts are collected in the same scan.
    """
    rules = access_rules()
    null_observation = Observation()
    removed_observation = Observation()
    parsed_df = (
        parse_accesses(raw_df)
        .observe(null_observation, *null_counts(COLUMNS))
        .observe(removed_observation, *removed_counts(rules))
    )
    stored_df = publish(
        lake,
        SILVER_ACCESSES,
        filter_valid(parsed_df, rules),
        yearly_measures(),
        compact=compact,
    )
    lake.report("silver_accesses_nulls", [null_observation.get])
    lake.report("silver_accesses_removed", [removed_observation.get])
    return stored_df


def store_unique_accesses(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Deduplicate, clean and write the raw rows, recording each row's occurrence count in `n_copies`.

    Deduplication runs before cleaning because rows that differ only in spelling were reported separately.
    """
    return publish(
        lake, UNIQUE_ACCESSES, clean_accesses(deduplicate_with_counts(raw_df))
    )


def measure_duplicate_inflation(deduplicated_df: DataFrame) -> DataFrame:
    """Compare row counts and connection totals before and after deduplication, per municipality and year.

    `inflation` is the relative increase in total connections caused by duplicates.
    """
    totals_df = (
        filter_not_null(deduplicated_df, PANEL_KEY)
        .groupBy(*PANEL_KEY)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_unique"),
            expr("sum(n_copies * num_accesos) AS total_accesos"),
            F.sum("num_accesos").alias("unique_accesos"),
        )
    )
    return totals_df.withColumn(
        "inflation", expr("try_divide(total_accesos - unique_accesos, unique_accesos)")
    )


def load_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the provider reports in `data_dir` without writing them to the lake."""
    return clean_accesses(read_raw(spark, data_dir, "internet_accesses"))


def silver_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the provider reports."""
    return store_accesses(
        Lake.scratch(spark), read_raw(spark, data_dir, "internet_accesses")
    )


def access_dedup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated provider reports, and measure how much duplicates inflate the totals."""
    raw_df = read_raw(spark, data_dir, "internet_accesses")
    return measure_duplicate_inflation(
        store_unique_accesses(Lake.scratch(spark), raw_df)
    )
