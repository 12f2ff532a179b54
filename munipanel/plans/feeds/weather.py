"""Three-hourly forecasts parsed from landed weather API responses. All times are UTC."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour

from munipanel.functions.aggregates import means
from munipanel.functions.numeric import STABLE_DECIMALS
from munipanel.operators.duplicates import get_latest_per_key
from munipanel.operators.filters import filter_not_null
from munipanel.operators.ranking import with_rank
from munipanel.sources.json_bodies import flatten, parse_bodies
from munipanel.sources.raw import read_raw

VIEW = "forecast_blocks"
# Read all numbers as doubles so that `78` and `78.0` parse to the same value.
RESPONSE_SCHEMA = """struct<list: array<struct<
    dt: double,
    main: struct<temp: double, humidity: double>,
    weather: array<struct<main: string>>,
    wind: struct<speed: double>,
    pop: double
>>>"""
# Unix epoch seconds from the start of year 1 to the end of year 9999.
_VALID_EPOCH_RANGE_SQL = "BETWEEN -62135596800 AND 253402300799"


def parse_forecast_blocks(responses: DataFrame) -> DataFrame:
    """Parse well-formed responses into one typed row per forecast block. Stateless, so it also supports streaming."""
    blocks = flatten(
        parse_bodies(responses, RESPONSE_SCHEMA),
        "body.list",
        keep=["response_id", "city", "fetched_at"],
    )
    # Offset from a TIMESTAMP_NTZ epoch so the result does not depend on the session time zone.
    timestamp_sql = "timestampadd(MICROSECOND, bigint(rint(dt * 1e6)), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return blocks.selectExpr(
        "response_id",
        "item_no",
        "city",
        "fetched_at",
        f"CASE WHEN dt {_VALID_EPOCH_RANGE_SQL} THEN {timestamp_sql} END AS forecast_at",
        "main.temp AS temp",
        "CASE WHEN main.humidity = rint(main.humidity) THEN try_cast(main.humidity AS INT) END AS humidity",
        "wind.speed AS wind_speed",
        "pop AS rain_chance",
        "get(weather, 0).main AS sky",
    )


def newest_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate overlapping responses, keeping the most recently fetched row per city and forecast time."""
    timestamped_blocks = filter_not_null(blocks, ["forecast_at"])
    return get_latest_per_key(
        timestamped_blocks,
        ["city", "forecast_at"],
        ["fetched_at", "response_id", "item_no"],
    )


def summarise_cities(latest_blocks: DataFrame) -> DataFrame:
    """Aggregate forecasts by city and rank by mean chance of rain. Ties share a rank."""
    city_stats = latest_blocks.groupBy("city").agg(
        *_temperature_aggregates(),
        *means(
            {
                "avg_humidity": "humidity",
                "avg_wind": "wind_speed",
                "avg_rain_chance": "rain_chance",
            }
        ),
    )
    return with_rank(
        city_stats, F.round("avg_rain_chance", STABLE_DECIMALS), "rain_place"
    )


def summarise_days(latest_blocks: DataFrame) -> DataFrame:
    """Aggregate forecasts by city and date, including partial days."""
    grouped = latest_blocks.groupBy(
        "city", col("forecast_at").cast("date").alias("forecast_date")
    )
    return grouped.agg(
        *_temperature_aggregates(),
        *means({"avg_humidity": "humidity", "avg_rain_chance": "rain_chance"}),
    )


def summarise_hours(latest_blocks: DataFrame) -> DataFrame:
    """Compute mean temperature and humidity by hour of day across all cities."""
    grouped = latest_blocks.groupBy(hour("forecast_at").alias("hour_utc"))
    return grouped.agg(
        count("*").alias("n_blocks"),
        *means({"avg_temp": "temp", "avg_humidity": "humidity"}),
    )


def _temperature_aggregates() -> list[Column]:
    return [
        count("*").alias("n_blocks"),
        avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    ]


def forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all forecast blocks and register them as the temporary view `forecast_blocks`."""
    blocks = parse_forecast_blocks(read_raw(spark, data_dir, "forecast_responses"))
    blocks.createOrReplaceTempView(VIEW)
    return blocks


def city_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest forecast for each city, ranked by chance of rain."""
    return summarise_cities(newest_blocks(forecast_load(spark, data_dir)))


def city_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest forecasts by city and date."""
    return summarise_days(newest_blocks(forecast_load(spark, data_dir)))


def hourly_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest forecasts by hour of day."""
    return summarise_hours(newest_blocks(forecast_load(spark, data_dir)))
