"""Test column expressions on hand-picked values."""

import hashlib
import math
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from munipanel.functions.aggregates import (
    count_distinct_keys,
    pearson_corr,
    share,
    steady_mean,
    steady_variance,
    sum_if,
)
from munipanel.functions.expressions import double_literal
from munipanel.functions.hashing import fingerprint, hash_split, in_sample
from munipanel.functions.numeric import (
    bucketize,
    finite_or_null,
    round_half_up,
    safe_ratio,
    sum_index,
)
from munipanel.functions.parsing import (
    decimal_number,
    department_code,
    municipality_code,
    percent_fraction,
    period_year,
    whole_number,
)
from munipanel.functions.slugs import slug, slugify
from munipanel.functions.text import answer, fold, yes_flag
from tests.support import assert_rows, table

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NULL",
    "NaN",
    "1e3",
    "12d",
    "1.024,00",
    "5.",
    ",5",
    "1 2",
    "7\n",
    "\t7",
    "٧",
    "-",
]
UNPARSEABLE_CASES = dict.fromkeys(INVALID_NUMBERS)

TEXT_CASES = {
    "int": (
        whole_number,
        UNPARSEABLE_CASES
        | {"7": 7, " +07 ": 7, "-7": -7, "7,0": None, str(2**31): None, "0" * 30: 0},
    ),
    "bigint": (
        partial(whole_number, dtype="bigint"),
        {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    ),
    "decimal": (
        decimal_number,
        UNPARSEABLE_CASES
        | {"55": 55.0, "55,2": 55.2, " -55.25 ": -55.25, "9" * 400: None},
    ),
    "percent": (
        percent_fraction,
        UNPARSEABLE_CASES
        | {"61.5%": 0.615, "61,5": 0.615, "%0%": 0.0, "120 %": 1.2, "%": None},
    ),
    "municipality": (
        municipality_code,
        UNPARSEABLE_CASES
        | {"5001": "05001", " 0 ": "00000", "123456": None, "+5": None},
    ),
    "department": (department_code, {"5": "05", "11": "11", "011": None}),
    "year": (
        period_year,
        {
            "20194": 2019,
            "2019-2": 2019,
            "0007": 7,
            "201": None,
            " 2019": None,
            None: None,
        },
    ),
    "fold": (
        fold,
        {
            "Bogotá": "BOGOTA",
            "ñame ": "NAME ",
            "GÜICÁN": "GUICAN",
            "ça": "ÇA",
            "": "",
            None: None,
        },
    ),
    "answer": (answer, {"Si": "SI", "Sí": "SÍ", "": "", None: "SIN INFORMACION"}),
    "flag": (yes_flag, {"si": 1, "SI": 1, "Sí": 0, "Si ": 0, "No": 0, None: 0}),
    "flag that keeps nulls": (
        partial(yes_flag, unanswered=None),
        {"si": 1, "No": 0, None: None},
    ),
    "slug": (
        slug,
        {
            "Población 5-16": "POBLACION_5_16",
            "Año": "ANO",
            " a,  b": "_A__B",
            "": "",
            None: None,
        },
    ),
}


@pytest.mark.parametrize("case", TEXT_CASES)
def test_text_parsing_and_normalization(spark, case):
    func, expected = TEXT_CASES[case]
    df = table(spark, "text string", [(text,) for text in expected])
    assert_rows(df.select("text", func("text").alias("value")), expected.items())


def test_parsers_accept_special_characters_in_column_names(spark):
    df = table(spark, "`No. de años` string", [("3",)])
    assert df.select(whole_number("No. de años")).first()[0] == 3


def test_slugify_normalizes_composed_and_decomposed_accents():
    assert slugify("Transición") == slugify("Transición") == "TRANSICION"


def test_bucketize_lower_bound_is_inclusive(spark):
    expected = [
        (None, None),
        (199, "low"),
        (200, "middle"),
        (299, "middle"),
        (300, "high"),
    ]
    df = table(spark, "x int", expected)
    assert_rows(
        df.select("x", bucketize("x", [200, 300], ["low", "middle", "high"])), expected
    )
    with pytest.raises(ValueError, match="need 2 labels"):
        bucketize("x", [1], ["only one"])


def test_ratios_and_indexes_are_null_where_undefined(spark):
    df = table(spark, "a double, b double", [(1, 4), (1, 0), (1, -1), (1, None)])
    assert_rows(
        df.select(safe_ratio("a", "b"), sum_index(["a", "b"])),
        [(0.25, 5.0), (None, 1.0), (None, 0.0), (None, None)],
    )
    edge_cases_df = table(
        spark, "x double", [(math.nan,), (math.inf,), (-math.inf,), (-1.5,)]
    )
    assert_rows(
        edge_cases_df.select(finite_or_null("x")), [(None,), (None,), (None,), (-1.5,)]
    )


def test_round_half_up_tolerates_floating_point_error(spark):
    just_below_tie = math.nextafter(2.675, 0)
    df = table(spark, "x double", [(just_below_tie,), (2.6749,), (-0.125,)])
    assert_rows(df.select(round_half_up(col("x"), 2)), [(2.68,), (2.67,), (-0.13,)])


def test_aggregates_handle_nulls(spark):
    df = table(
        spark,
        "a string, b string, x int",
        [(None, "k", 1), ("k", None, 2), ("k", "k", None), ("k", "k", 4)],
    )
    result_df = df.agg(
        count_distinct_keys(["a", "b"]), share(col("x") > 1), sum_if(col("x") > 9, "x")
    )
    assert_rows(result_df, [(3, 0.5, 0)])


def test_constant_column_has_zero_variance_and_null_correlation(spark):
    df = spark.range(0, 1000, 1, 7).select("id", lit(0.1).alias("x"))
    assert tuple(
        df.agg(steady_mean("x"), steady_variance("x"), pearson_corr("id", "x")).first()
    ) == (0.1, 0.0, None)


def test_correlation_skips_nulls_or_treats_them_as_zero(spark):
    df = table(spark, "x double, y double", [(1, 1), (2, 2), (3, 3), (None, 10)])
    assert_rows(
        df.agg(pearson_corr("x", "y"), pearson_corr("x", "y", nulls_as_zero=True)),
        [(1.0, df.stat.corr("x", "y"))],
    )


def test_splits_and_samples_use_md5_hash_of_key(spark):
    def hash_bucket(key):
        return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 100

    df = spark.range(300).withColumn("name", lit("ñ"))
    expected = [
        (
            n,
            "train" if hash_bucket(f"ñ|{n}") < 80 else "test",
            hash_bucket(f"42|{n}") < 10,
        )
        for n in range(300)
    ]
    assert_rows(
        df.select("id", hash_split(["name", "id"], 80), in_sample(["id"], 10, seed=42)),
        expected,
    )


def test_fingerprint_distinguishes_column_boundaries_and_nulls(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = table(spark, "a string, b string", pairs * 2)
    assert df.select(fingerprint(["a", "b"])).distinct().count() == len(pairs)


def test_double_literals_round_trip_through_sql_parser(spark):
    numbers = [0.1, -1e-300, 1e22, math.inf]
    assert (
        list(spark.range(1).selectExpr(*map(double_literal, numbers)).first())
        == numbers
    )
