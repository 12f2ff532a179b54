"""Silver exam results: one row per student and exam period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from munipanel.functions.numeric import bucketize
from munipanel.functions.parsing import (
    decimal_number,
    department_code,
    municipality_code,
    parse_each,
    period_year,
    whole_number,
)
from munipanel.functions.text import answer, fold, yes_flag
from munipanel.operators.filters import Rules, filter_valid, filter_not_null
from munipanel.plans.catalog import SILVER_EXAMS
from munipanel.sources.lake import Lake
from munipanel.sources.raw import EXAM_CATEGORIES, SUBJECTS, read_raw
from munipanel.sources.verification import publish

# Bucket boundaries that split the overall score into low, middle and high bands.
BAND_EDGES = (200, 300)
LOW, MIDDLE, HIGH = "BAJO", "MEDIO", "ALTO"
BANDS = (LOW, MIDDLE, HIGH)
HOME_FLAGS = ("tiene_internet_bin", "tiene_computador_bin")

COLUMNS = (
    "periodo",
    "ano",
    "estu_consecutivo",
    "cod_depto",
    "cod_mpio",
    "cole_depto_ubicacion",
    "cole_mcpio_ubicacion",
    *EXAM_CATEGORIES,
    *HOME_FLAGS,
    "punt_global",
    "rango_punt_global",
    *SUBJECTS,
)


def exam_rules() -> Rules:
    """Return validation rules requiring 0 < score < 500. A null or zero score means the student was absent."""
    return {
        "has_score": expr("punt_global IS NOT NULL"),
        "score_above_0": expr("punt_global > 0"),
        "score_below_500": expr("punt_global < 500"),
    }


def parse_exams(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast raw columns, pad codes, normalise names, and add the score band and 0/1 home technology flags."""
    typed_df = raw_df.withColumns(
        {
            "ano": period_year("periodo"),
            "cod_depto": department_code("cole_cod_depto_ubicacion"),
            "cod_mpio": municipality_code("cole_cod_mcpio_ubicacion"),
            "cole_depto_ubicacion": fold("cole_depto_ubicacion"),
            "cole_mcpio_ubicacion": fold("cole_mcpio_ubicacion"),
            "fami_tieneinternet": answer("fami_tieneinternet"),
            "fami_tienecomputador": answer("fami_tienecomputador"),
            "tiene_internet_bin": yes_flag("fami_tieneinternet"),
            "tiene_computador_bin": yes_flag("fami_tienecomputador"),
            "punt_global": whole_number("punt_global"),
            **parse_each(SUBJECTS, decimal_number),
        }
    )
    return typed_df.withColumn(
        "rango_punt_global", bucketize("punt_global", BAND_EDGES, BANDS)
    ).select(*COLUMNS, *keep)


def clean_exams(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse exams and drop invalid rows, passing through the `keep` columns. Stateless, so it supports streaming."""
    # A filter on the raw column is pushed down to the Parquet reader, which skips the early years with no scores.
    return filter_valid(
        parse_exams(filter_not_null(raw_df, ["punt_global"]), keep), exam_rules()
    )


def store_exams(lake: Lake, raw_df: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write the cleaned exams partitioned by year, and report each year's row count and mean score.

    Late-arriving rows make each task write small files to many partitions. `compact` adds a shuffle to avoid this.
    """
    return publish(
        lake,
        SILVER_EXAMS,
        clean_exams(raw_df),
        {"avg_punt_global": avg("punt_global")},
        compact=compact,
    )


def load_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the exams in `data_dir` without writing them."""
    return clean_exams(read_raw(spark, data_dir, "exam_results"))


def silver_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exam results and write the silver table."""
    return store_exams(Lake.scratch(spark), read_raw(spark, data_dir, "exam_results"))
