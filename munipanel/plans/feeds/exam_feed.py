"""Exam records parsed from the landed responses of a paginated open-data API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from munipanel.functions.aggregates import means
from munipanel.functions.parsing import decimal_number, municipality_code, whole_number
from munipanel.functions.text import NO_ANSWER, fold
from munipanel.operators.duplicates import get_latest_per_key
from munipanel.operators.filters import filter_valid
from munipanel.plans.silver.exams import exam_rules
from munipanel.sources.json_bodies import flatten, parse_bodies
from munipanel.sources.raw import read_raw, build_string_schema

VIEW = "exam_feed"
TEXT_COLUMNS = (
    "cole_depto_ubicacion",
    "cole_naturaleza",
    "fami_estratovivienda",
    "fami_tieneinternet",
)
SCORE_MEANS = {
    "avg_global": "punt_global",
    "avg_matematicas": "punt_matematicas",
    "avg_ingles": "punt_ingles",
}
FIELDS = (
    "estu_consecutivo",
    "periodo",
    "cole_cod_mcpio_ubicacion",
    *TEXT_COLUMNS,
    *SCORE_MEANS.values(),
)
DIMENSIONS = (
    "cole_depto_ubicacion",
    "cole_naturaleza",
    "fami_estratovivienda",
    "periodo",
)


def parse_feed_records(requests: DataFrame) -> DataFrame:
    """Parse typed records from the latest valid page per offset. A valid page is a well-formed array of objects."""
    pages = parse_bodies(requests, f"array<struct<{build_string_schema(FIELDS)}>>")
    valid_pages = pages.filter("NOT exists(body, record -> record IS NULL)")
    latest_pages = get_latest_per_key(
        valid_pages, ["page_offset"], ["fetched_at", "request_id"]
    )
    return flatten(latest_pages, "body", keep=["page_offset"]).select(
        "page_offset",
        "item_no",
        "estu_consecutivo",
        "periodo",
        municipality_code("cole_cod_mcpio_ubicacion").alias("cod_mpio"),
        *(fold(name).alias(name) for name in TEXT_COLUMNS),
        whole_number("punt_global").alias("punt_global"),
        decimal_number("punt_matematicas").alias("punt_matematicas"),
        decimal_number("punt_ingles").alias("punt_ingles"),
    )


def score_breakdowns(records: DataFrame) -> DataFrame:
    """Compute the count and mean scores of valid exams for each category of each dimension."""
    valid_records = filter_valid(records, exam_rules()).fillna(
        NO_ANSWER, list(DIMENSIONS)
    )
    unpivoted = valid_records.unpivot(
        list(SCORE_MEANS.values()), list(DIMENSIONS), "dimension", "category"
    )
    return unpivoted.groupBy("dimension", "category").agg(
        count("*").alias("n"), *means(SCORE_MEANS)
    )


def exam_api_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exam feed records and register them as the temporary view `exam_feed`."""
    records = parse_feed_records(read_raw(spark, data_dir, "exam_api_pages"))
    records.createOrReplaceTempView(VIEW)
    return records


def api_score_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feed's scores by department, school type, housing stratum and period."""
    return score_breakdowns(exam_api_load(spark, data_dir))
