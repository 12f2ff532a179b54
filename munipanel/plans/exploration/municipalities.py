"""Rankings, quantile profiles and trends on the panel. Municipalities are weighted equally, regardless of size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, explode, lit

from munipanel.functions.aggregates import mean_if, means
from munipanel.functions.numeric import STABLE_DECIMALS
from munipanel.operators.comparisons import OVERALL, profile_by_quantile
from munipanel.operators.filters import filter_not_null
from munipanel.operators.profiling import describe
from munipanel.operators.ranking import top_and_bottom_k, top_k, with_rank
from munipanel.plans.catalog import MUNICIPALITY, YEAR
from munipanel.plans.gold.panel import (
    DEPRIVATION,
    INTERNET,
    RURAL,
    SCORE,
    has_enough_students,
    select_latest_year,
    load_panel,
    zone,
)
from munipanel.scratch import checkpointed

KEY_VARIABLES = (
    "n_estudiantes",
    SCORE,
    INTERNET,
    "accesos_per_capita_5_16",
    DEPRIVATION,
    "pct_grupo_a",
    "cobertura_neta",
    "desercion",
)


def top_municipalities(panel: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` municipalities by mean score in the latest year, with no minimum student count."""
    latest = select_latest_year(
        panel,
        "departamento",
        "n_estudiantes",
        SCORE,
        INTERNET,
        DEPRIVATION,
        "total_accesos",
    )
    return top_k(latest, [desc(SCORE), MUNICIPALITY], k)


def top_and_bottom_municipalities(panel: DataFrame, k: int = 10) -> DataFrame:
    """Return the top and bottom `k` municipalities by score in the latest year, among those with enough students."""
    latest = select_latest_year(
        panel,
        "departamento",
        "n_estudiantes",
        SCORE,
        INTERNET,
        "pct_rural_colegio",
        DEPRIVATION,
    )
    return top_and_bottom_k(
        latest.filter(has_enough_students()).drop(YEAR), SCORE, MUNICIPALITY, k
    )


def rank_departments(panel: DataFrame) -> DataFrame:
    """Rank departments by the mean score of their municipalities in the latest year. Ties share a rank."""
    latest = filter_not_null(
        select_latest_year(panel, "departamento", "n_estudiantes", SCORE, INTERNET),
        ["departamento"],
    )
    departments = latest.groupBy("departamento", YEAR).agg(
        count("*").alias("n_municipios"),
        F.sum("n_estudiantes").alias("n_estudiantes"),
        *means({"avg_punt": SCORE, "avg_pct_internet": INTERNET}),
    )
    return with_rank(departments, F.round("avg_punt", STABLE_DECIMALS))


def scores_by_deprivation(panel: DataFrame) -> DataFrame:
    """Compute mean score and home internet access by deprivation quintile, where 1 is the least deprived."""
    outcomes = {
        "avg_privacion": DEPRIVATION,
        "avg_punt": SCORE,
        "avg_pct_internet": INTERNET,
    }
    df = checkpointed(panel.select(*outcomes.values()))
    return profile_by_quantile(df, DEPRIVATION, 5, "quintile", outcomes).drop(
        "lower_edge"
    )


def scores_by_speed(panel: DataFrame) -> DataFrame:
    """Compute the mean score for each quartile of mean download speed."""
    outcomes = {"avg_speed": "avg_velocidad_bajada", "avg_punt": SCORE}
    df = checkpointed(panel.select(*outcomes.values()))
    return profile_by_quantile(
        df, "avg_velocidad_bajada", 4, "quartile", outcomes
    ).drop("lower_edge")


def zone_gaps_by_year(panel: DataFrame) -> DataFrame:
    """Compute mean connectivity and score per year, with the urban-minus-rural gap for each."""
    is_rural = zone() == RURAL

    def urban_rural_gap(column: str) -> Column:
        return mean_if(~is_rural, column) - mean_if(is_rural, column)

    return panel.groupBy(YEAR).agg(
        count("*").alias("n"),
        count_if(is_rural).alias("n_rural"),
        *means({"avg_pct_internet": INTERNET, "avg_punt": SCORE}),
        urban_rural_gap(INTERNET).alias("internet_zone_gap"),
        urban_rural_gap(SCORE).alias("score_zone_gap"),
    )


def zone_levels(panel: DataFrame) -> DataFrame:
    """Compute mean score and home internet access for rural and urban municipalities, per year and overall."""
    year_labels = array(col(YEAR).cast("string"), lit(OVERALL))
    labelled = panel.select(
        zone().alias("zona"), explode(year_labels).alias("year_label"), SCORE, INTERNET
    )
    mean_exprs = means({"avg_punt": SCORE, "avg_pct_internet": INTERNET})
    return labelled.groupBy("zona", "year_label").agg(
        count("*").alias("n"), *mean_exprs
    )


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for the key panel variables."""
    return describe(load_panel(spark, data_dir), KEY_VARIABLES)


def latest_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 municipalities by mean score in the latest year."""
    return top_municipalities(load_panel(spark, data_dir))


def top_bottom_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom 10 municipalities in the latest year, with their context columns."""
    return top_and_bottom_municipalities(load_panel(spark, data_dir))


def department_ranking_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department ranking for the latest year."""
    return rank_departments(load_panel(spark, data_dir))


def deprivation_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean score and connectivity by deprivation quintile."""
    return scores_by_deprivation(load_panel(spark, data_dir))


def speed_quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score by download speed quartile."""
    return scores_by_speed(load_panel(spark, data_dir))


def yearly_connectivity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly urban-rural gaps in connectivity and scores."""
    return zone_gaps_by_year(load_panel(spark, data_dir))


def rural_urban_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-zone means underlying the urban-rural gaps."""
    return zone_levels(load_panel(spark, data_dir))


def deprivation_score_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for score against deprivation, with student count and rural share."""
    columns = [DEPRIVATION, SCORE, "n_estudiantes", "pct_rural_survey"]
    return filter_not_null(load_panel(spark, data_dir), columns).select(
        MUNICIPALITY, YEAR, *columns
    )
