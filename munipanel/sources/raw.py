"""Raw input tables and their fixed schemas.

An input directory contains one Parquet file or directory per table, named `<table>.parquet`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from munipanel.functions.expressions import quoted

# Columns of the four open-data exports, in CSV column order.
SUBJECTS = (
    "punt_lectura_critica",
    "punt_matematicas",
    "punt_c_naturales",
    "punt_sociales_ciudadanas",
    "punt_ingles",
)
EXAM_CATEGORIES = (
    "cole_area_ubicacion",
    "cole_bilingue",
    "cole_calendario",
    "cole_caracter",
    "cole_naturaleza",
    "cole_jornada",
    "cole_genero",
    "estu_genero",
    "fami_estratovivienda",
    "fami_tieneinternet",
    "fami_tienecomputador",
)
EXAM_COLUMNS = (
    "estu_consecutivo",
    "periodo",
    "cole_cod_depto_ubicacion",
    "cole_cod_mcpio_ubicacion",
    "cole_depto_ubicacion",
    "cole_mcpio_ubicacion",
    "cole_nombre_establecimiento",
    *EXAM_CATEGORIES,
    "punt_global",
    *SUBJECTS,
)
ACCESS_COLUMNS = (
    "ano",
    "trimestre",
    "proveedor",
    "cod_departamento",
    "departamento",
    "cod_municipio",
    "municipio",
    "segmento",
    "tecnologia",
    "velocidad_bajada",
    "velocidad_subida",
    "no_de_accesos",
)
INDICATORS = tuple(f"i{number}" for number in range(1, 16))
SURVEY_COLUMNS = (
    "cod_mpio",
    "corte",
    "hogar",
    "orden",
    "grupo",
    "nivel",
    "clasificacion",
    "zona",
    "fex",
    *INDICATORS,
)
_LEVELS = ("", "_transicion", "_primaria", "_secundaria", "_media")
COVERAGE_RATES = (
    "tasa_matriculacion_5_16",
    *(
        rate + level
        for rate in ("cobertura_neta", "cobertura_bruta")
        for level in _LEVELS
    ),
)
OUTCOME_RATES = tuple(
    rate + level
    for rate in ("desercion", "aprobacion", "reprobacion", "repitencia")
    for level in _LEVELS
)
EDUCATION_COLUMNS = (
    "ano",
    "codigo_municipio",
    "municipio",
    "codigo_departamento",
    "departamento",
    "codigo_etc",
    "etc",
    "poblacion_5_16",
    *COVERAGE_RATES,
    "tamano_promedio_de_grupo",
    "sedes_conectadas_a_internet",
    *OUTCOME_RATES,
)

DATASET_COLUMNS = {
    "exams": EXAM_COLUMNS,
    "accesses": ACCESS_COLUMNS,
    "survey": SURVEY_COLUMNS,
    "education": EDUCATION_COLUMNS,
}
EXPORTS = ("exam_results", "internet_accesses", "survey_persons", "education_stats")


def build_string_schema(columns: Sequence[str]) -> str:
    """Build an all-string DDL schema, which preserves leading zeros in codes."""
    return ", ".join(f"{quoted(column)} string" for column in columns)


SCHEMAS = {
    "exam_results": build_string_schema(EXAM_COLUMNS),
    "internet_accesses": build_string_schema(ACCESS_COLUMNS),
    "survey_persons": build_string_schema(SURVEY_COLUMNS),
    "education_stats": build_string_schema(EDUCATION_COLUMNS),
    "csv_files": "file_id bigint, dataset string, file_name string, landed_at timestamp_ntz, content string",
    "exam_api_pages": "request_id bigint, page_offset bigint, fetched_at timestamp_ntz, body string",
    "forecast_responses": "response_id bigint, city string, fetched_at timestamp_ntz, body string",
    "employees": "id bigint, edad int, salario double, antiguedad int, dept string, satisfaccion double, abandono int",
}


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from the input directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


class Sources(NamedTuple):
    """The panel's four source DataFrames, raw or cleaned."""

    exams: DataFrame
    accesses: DataFrame
    survey: DataFrame
    education: DataFrame


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the four raw exports from the input directory."""
    return Sources(*(read_raw(spark, data_dir, table) for table in EXPORTS))


def stream_raw(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a raw table's Parquet files from a landing directory."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
