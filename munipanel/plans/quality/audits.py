"""Data quality audits of the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from munipanel.functions.parsing import (
    decimal_number,
    municipality_code,
    percent_fraction,
    whole_number,
)
from munipanel.operators.duplicates import summarise_duplicates_by_hash
from munipanel.operators.filters import audit_filters
from munipanel.operators.joins import union_tables
from munipanel.operators.profiling import audit_parsing, profile_nulls
from munipanel.plans.silver.accesses import access_rules, parse_accesses
from munipanel.plans.silver.education import education_rules, parse_education
from munipanel.plans.silver.exams import exam_rules, parse_exams
from munipanel.plans.silver.survey import person_rules, parse_persons
from munipanel.session import map_concurrently
from munipanel.sources.raw import EXPORTS, read_raw, read_sources

_large_whole_number = partial(whole_number, dtype="bigint")

# Columns where parse failures would affect the panel most, mapped to the parsers used during cleaning.
AUDITED_COLUMN_PARSERS = {
    "exam_results": {
        "punt_global": whole_number,
        "punt_matematicas": decimal_number,
        "punt_ingles": decimal_number,
        "cole_cod_mcpio_ubicacion": municipality_code,
    },
    "internet_accesses": {
        "no_de_accesos": _large_whole_number,
        "velocidad_bajada": decimal_number,
        "velocidad_subida": decimal_number,
        "cod_municipio": municipality_code,
    },
    "survey_persons": {"fex": decimal_number, "cod_mpio": municipality_code},
    "education_stats": {
        "poblacion_5_16": _large_whole_number,
        "cobertura_neta": percent_fraction,
        "desercion": percent_fraction,
    },
}


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped rows per source and rule, using the same validation rules as the cleaning step."""
    raw_sources = read_sources(spark, data_dir)
    audits = {
        "exam_results": audit_filters(parse_exams(raw_sources.exams), exam_rules()),
        "internet_accesses": audit_filters(
            parse_accesses(raw_sources.accesses), access_rules()
        ),
        "survey_persons": audit_filters(
            parse_persons(raw_sources.survey), person_rules()
        ),
        "education_stats": audit_filters(
            parse_education(raw_sources.education), education_rules()
        ),
    }
    return union_tables(audits, "table_name").drop("rule")


def parse_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that become null during parsing, separately from those that were already missing."""
    audits = {
        table: audit_parsing(read_raw(spark, data_dir, table), parsers)
        for table, parsers in AUDITED_COLUMN_PARSERS.items()
    }
    return union_tables(audits, "table_name")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in every column of the four raw sources."""
    return union_tables(
        {table: profile_nulls(read_raw(spark, data_dir, table)) for table in EXPORTS},
        "table_name",
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each raw table."""
    tables = (*EXPORTS, "employees")
    summaries = map_concurrently(
        spark,
        lambda table: summarise_duplicates_by_hash(read_raw(spark, data_dir, table)),
        tables,
    )
    return union_tables(dict(zip(tables, summaries)), "table_name")
