"""Aggregate exams and provider reports to the panel's grain: one row per municipality and year."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    mode,
    stddev_samp,
)

from munipanel.functions.aggregates import share, sum_if
from munipanel.functions.numeric import round_half_up
from munipanel.operators.filters import filter_not_null
from munipanel.plans.catalog import PANEL_KEY
from munipanel.plans.silver.accesses import CORPORATE, RESIDENTIAL, load_accesses
from munipanel.plans.silver.exams import load_exams
from munipanel.scratch import checkpointed
from munipanel.session import default_setting

MEAN_DECIMALS = 2
SHARE_DECIMALS = 4

SORT_FALLBACK_CONFIG_KEY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
# Each group buffers counts for at most 499 distinct scores (about 20 kB), so a task uses at most about 400 MB.
SORT_FALLBACK_THRESHOLD = 20_000

SUBJECT_MEANS = {
    "avg_punt_lectura": "punt_lectura_critica",
    "avg_punt_matematicas": "punt_matematicas",
    "avg_punt_naturales": "punt_c_naturales",
    "avg_punt_sociales": "punt_sociales_ciudadanas",
    "avg_punt_ingles": "punt_ingles",
}
STUDENT_SHARES = {
    "pct_internet": "tiene_internet_bin = 1",
    "pct_computador": "tiene_computador_bin = 1",
    "pct_rural_colegio": "cole_area_ubicacion = 'RURAL'",
    "pct_colegio_oficial": "cole_naturaleza = 'OFICIAL'",
}


def prefer_hash_aggregation(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that raises the sort fallback threshold so rollups use hash aggregation.

    For a mode or median, a task falls back to sorting its remaining rows after 128 groups by default. This raises
    the limit to `SORT_FALLBACK_THRESHOLD` groups, unless the session already sets its own value.
    """
    return default_setting(spark, SORT_FALLBACK_CONFIG_KEY, SORT_FALLBACK_THRESHOLD)


def aggregate_exams(exams: DataFrame) -> DataFrame:
    """Compute student counts, score statistics, and household and school shares per municipality and year.

    The department is the most frequent spelling rather than a grouping key, so variants never split a group. The
    mode and exact median use per-value counts, which support map-side partial aggregation like the sums. Exams are
    therefore scanned once and shuffled as one row per task, municipality and year. Materialise these two columns
    inside `prefer_hash_aggregation`.
    """
    grouped = filter_not_null(exams, PANEL_KEY).groupBy(*PANEL_KEY)
    return grouped.agg(
        mode("cole_depto_ubicacion", deterministic=True).alias("departamento"),
        count("*").alias("n_estudiantes"),
        round_half_up(avg("punt_global"), MEAN_DECIMALS).alias("avg_punt_global"),
        round_half_up(stddev_samp("punt_global"), MEAN_DECIMALS).alias(
            "sd_punt_global"
        ),
        expr(
            "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY punt_global)) AS med_punt_global"
        ),
        *(
            round_half_up(avg(subject), MEAN_DECIMALS).alias(name)
            for name, subject in SUBJECT_MEANS.items()
        ),
        *(
            F.round(share(expr(condition)), SHARE_DECIMALS).alias(name)
            for name, condition in STUDENT_SHARES.items()
        ),
    )


def aggregate_accesses(accesses: DataFrame) -> DataFrame:
    """Aggregate access lines, providers, technologies and mean speeds per municipality and year, across quarters."""
    return (
        filter_not_null(accesses, PANEL_KEY)
        .groupBy(*PANEL_KEY)
        .agg(
            F.sum("num_accesos").alias("total_accesos"),
            count_distinct("proveedor").alias("n_proveedores"),
            round_half_up(avg("velocidad_bajada"), MEAN_DECIMALS).alias(
                "avg_velocidad_bajada"
            ),
            round_half_up(avg("velocidad_subida"), MEAN_DECIMALS).alias(
                "avg_velocidad_subida"
            ),
            count_distinct("tecnologia").alias("n_tecnologias"),
            sum_if(col("segmento") == RESIDENTIAL, "num_accesos").alias(
                "accesos_residenciales"
            ),
            sum_if(col("segmento") == CORPORATE, "num_accesos").alias(
                "accesos_corporativos"
            ),
        )
    )


def exam_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the exams in `data_dir` by municipality and year."""
    with prefer_hash_aggregation(spark):
        return checkpointed(aggregate_exams(load_exams(spark, data_dir)))


def access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the provider reports in `data_dir` by municipality and year."""
    return aggregate_accesses(load_accesses(spark, data_dir))
