"""Poverty microdata, aggregated from person level to municipality level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, upper

from munipanel.functions.aggregates import count_distinct_keys, means, share
from munipanel.functions.numeric import sum_index
from munipanel.functions.parsing import (
    decimal_number,
    municipality_code,
    parse_each,
    whole_number,
)
from munipanel.operators.filters import (
    Rules,
    filter_valid,
    removed_counts,
    filter_not_null,
)
from munipanel.plans.catalog import MUNICIPALITY, SILVER_SURVEY
from munipanel.session import small_tasks
from munipanel.sources.lake import Lake
from munipanel.sources.raw import INDICATORS, read_raw
from munipanel.sources.verification import publish

# Maps each poverty group, from poorest to least poor, to its share column.
GROUP_SHARES = {
    "A": "pct_grupo_a",
    "B": "pct_grupo_b",
    "C": "pct_grupo_c",
    "D": "pct_grupo_d",
}
RURAL_ZONE = 2


def person_rules() -> Rules:
    """Return validation rules requiring a municipality code and a known poverty group."""
    return {
        "has_municipality": expr("cod_mpio IS NOT NULL"),
        "has_group": col("grupo").isin(list(GROUP_SHARES)),
    }


def parse_persons(raw_df: DataFrame) -> DataFrame:
    """Pad the municipality code, upper-case the group, and cast the zone, survey weight and indicators."""
    return raw_df.withColumns(
        {
            "cod_mpio": municipality_code("cod_mpio"),
            "grupo": upper("grupo"),
            "fex": decimal_number("fex"),
            **parse_each(["zona", *INDICATORS], whole_number),
        }
    )


def clean_persons(raw_df: DataFrame) -> DataFrame:
    """Parse person records and drop invalid rows."""
    return filter_valid(
        parse_persons(filter_not_null(raw_df, ["cod_mpio", "grupo"])), person_rules()
    )


def aggregate_persons(persons: DataFrame) -> DataFrame:
    """Aggregate by municipality. `idx_privacion` is the mean number of deprivations per person, out of fifteen.

    Households are counted separately: a distinct count in the main aggregation would shuffle every partial
    aggregate once per household. Each task keeps all of its household keys in memory, so compute `n_hogares`
    inside `small_tasks`.
    """
    indicator_means = {f"avg_{name}": name for name in INDICATORS}
    metrics_df = persons.groupBy(MUNICIPALITY).agg(
        count("*").alias("n_personas"),
        F.sum("fex").alias("fex_total"),
        share(col("zona") == RURAL_ZONE).alias("pct_rural"),
        *(
            share(col("grupo") == group).alias(name)
            for group, name in GROUP_SHARES.items()
        ),
        *means(indicator_means),
    )
    household_counts = persons.groupBy(MUNICIPALITY).agg(
        count_distinct_keys(["corte", "hogar"]).alias("n_hogares")
    )
    return metrics_df.join(household_counts, MUNICIPALITY, "left").select(
        MUNICIPALITY,
        "n_personas",
        "n_hogares",
        "fex_total",
        "pct_rural",
        *GROUP_SHARES.values(),
        *indicator_means,
        sum_index(list(indicator_means)).alias("idx_privacion"),
    )


def store_survey(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Write the municipal poverty metrics, and report how many rows each validation rule rejected."""
    with small_tasks(lake.spark):
        lake.report(
            "silver_survey_removed",
            parse_persons(raw_df).agg(*removed_counts(person_rules())),
        )
        return publish(
            lake, SILVER_SURVEY, aggregate_persons(clean_persons(raw_df)), compact=True
        )


def load_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the person records in `data_dir` without writing them."""
    return clean_persons(read_raw(spark, data_dir, "survey_persons"))


def silver_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the poverty microdata and write the silver table."""
    return store_survey(
        Lake.scratch(spark), read_raw(spark, data_dir, "survey_persons")
    )
