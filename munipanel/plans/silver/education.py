"""School coverage and outcomes per municipality and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from munipanel.functions.parsing import (
    decimal_number,
    department_code,
    municipality_code,
    parse_each,
    percent_fraction,
    whole_number,
)
from munipanel.operators.columns import columns_with_prefix
from munipanel.operators.filters import Rules, filter_valid, removed_counts
from munipanel.plans.catalog import SILVER_EDUCATION
from munipanel.sources.lake import Lake
from munipanel.sources.raw import read_raw
from munipanel.sources.verification import publish

# Columns with these prefixes hold percentages.
PERCENT_PREFIXES = (
    "tasa_",
    "cobertura_",
    "desercion",
    "aprobacion",
    "reprobacion",
    "repitencia",
)


def education_rules() -> Rules:
    """Return validation rules requiring a non-null panel join key and a positive school-age population.

    The rates are only meaningful when that population is positive.
    """
    return {
        "has_key": expr("cod_mpio IS NOT NULL AND ano IS NOT NULL"),
        "population_above_0": expr("poblacion_5_16 > 0"),
    }


def parse_education(raw_df: DataFrame) -> DataFrame:
    """Cast raw columns, pad codes and convert percentages to fractions."""
    parsed_df = raw_df.withColumns(
        {
            "ano": whole_number("ano"),
            "codigo_municipio": municipality_code("codigo_municipio"),
            "codigo_departamento": department_code("codigo_departamento"),
            "poblacion_5_16": whole_number("poblacion_5_16", "bigint"),
            "sedes_conectadas_a_internet": whole_number(
                "sedes_conectadas_a_internet", "bigint"
            ),
            "tamano_promedio_de_grupo": decimal_number("tamano_promedio_de_grupo"),
            **parse_each(
                columns_with_prefix(raw_df, PERCENT_PREFIXES), percent_fraction
            ),
        }
    )
    return parsed_df.withColumnsRenamed(
        {"codigo_municipio": "cod_mpio", "codigo_departamento": "cod_depto"}
    )


def clean_education(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows and drop invalid ones. Duplicate keys are kept and handled when the panel is built."""
    return filter_valid(parse_education(raw_df), education_rules())


def store_education(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Write the cleaned statistics partitioned by year, and report the number of rows dropped by each rule."""
    parsed_df = parse_education(raw_df)
    rules = education_rules()
    lake.report("silver_education_removed", parsed_df.agg(*removed_counts(rules)))
    return publish(lake, SILVER_EDUCATION, filter_valid(parsed_df, rules), compact=True)


def load_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the education statistics in `data_dir` without writing them to the lake."""
    return clean_education(read_raw(spark, data_dir, "education_stats"))


def silver_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the education statistics."""
    return store_education(
        Lake.scratch(spark), read_raw(spark, data_dir, "education_stats")
    )
