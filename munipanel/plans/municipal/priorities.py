"""Investment priorities: the municipalities in the lowest-scoring cluster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    expr,
    get,
    lit,
)

from munipanel.ml.clustering import CLUSTER
from munipanel.operators.joins import left_join_sources
from munipanel.plans.catalog import MUNICIPALITY, PANEL_KEY, YEAR
from munipanel.plans.gold.panel import (
    DEPRIVATION,
    RURAL,
    SCORE,
    build_panel,
    clean_sources,
    select_latest_year,
    zone,
)
from munipanel.plans.municipal.typologies import (
    CLUSTER_FEATURES,
    cluster_municipalities,
)
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import INDICATORS, Sources, read_sources

PRIORITIES = Table("gold", "priorities")


def top_deprivation() -> Column:
    """Return the indicator with the highest mean in a survey rollup row. Ties resolve to the first indicator."""
    shares = array(*(f"avg_{name}" for name in INDICATORS))
    return get(
        lit(list(INDICATORS)),
        (array_position(shares, array_max(shares)) - 1).cast("int"),
    )


def store_priorities(lake: Lake, panel: DataFrame, silver: Sources) -> DataFrame:
    """Write the municipalities in the lowest-scoring cluster.

    `n_to_connect` is the number of additional students who need home internet for a majority to have it.
    """
    latest = select_latest_year(
        panel, "departamento", "n_estudiantes", "pct_rural_colegio", *CLUSTER_FEATURES
    )
    assignment = cluster_municipalities(latest).assignment
    lowest_cluster = (
        assignment.groupBy(CLUSTER, YEAR)
        .agg(avg(SCORE).alias(SCORE))
        .orderBy(SCORE, CLUSTER)
        .first()
    )
    cluster, year, _ = lowest_cluster or (None, None, None)
    members = latest.join(
        assignment.filter(col(CLUSTER) == cluster).select(MUNICIPALITY),
        MUNICIPALITY,
        "left_semi",
    )
    exams = silver.exams.filter(col(YEAR) == year)
    connected = exams.groupBy(MUNICIPALITY).agg(
        F.sum("tiene_internet_bin").alias("n_connected")
    )
    top_deprivations = silver.survey.select(
        MUNICIPALITY, top_deprivation().alias("top_deprivation")
    )

    is_rural = zone() == RURAL
    shortfall = expr("greatest(n_estudiantes div 2 + 1 - n_connected, 0)")
    priorities = left_join_sources(
        members, [(connected, [MUNICIPALITY]), (top_deprivations, [MUNICIPALITY])]
    ).select(
        *PANEL_KEY,
        "departamento",
        "n_estudiantes",
        SCORE,
        DEPRIVATION,
        is_rural.alias("is_rural"),
        "n_connected",
        shortfall.alias("n_to_connect"),
        (is_rural & (shortfall > 0)).alias("is_priority"),
        "top_deprivation",
    )
    return lake.write(PRIORITIES, priorities)


def priority_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priority municipalities for `data_dir`, with their connectivity shortfall and top deprivation."""
    silver = clean_sources(read_sources(spark, data_dir))
    return store_priorities(Lake.scratch(spark), build_panel(silver), silver)
