"""Test the generic operators against brute-force reference results."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count, desc, expr

from munipanel.operators import duplicates, joins
from munipanel.operators.columns import align_columns_by_position, slugify_columns
from munipanel.operators.comparisons import (
    compare_subset,
    compare_tails,
    flag_quadrant,
    profile_by_quantile,
)
from munipanel.operators.correlation import find_collinear_pairs, correlate
from munipanel.operators.duplicates import (
    deduplicate_consistent_keys,
    get_latest_per_key,
)
from munipanel.operators.filters import (
    audit_filters,
    drop_high_outliers,
    filter_rejected,
    filter_valid,
)
from munipanel.operators.profiling import histogram, preview
from munipanel.operators.quantiles import exact_quantiles, group_median, group_mode
from munipanel.operators.ranking import (
    top_k_per_group,
    with_row_number,
    with_running_totals,
    with_rank,
)
from tests.support import assert_rows, get_physical_plan, table


def test_exact_quantiles_match_sorted_values(spark):
    rng = random.Random(1)
    samplers = {
        "wide": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        "crowded": lambda: 1e9 + rng.random() * 1e-4,
        "hot": lambda: 0.0 if rng.random() < 0.4 else rng.gauss(0, 1),
        "odd": lambda: rng.choice(
            [None, math.nan, math.inf, -math.inf, 5e-324, 0.0, 1.0]
        ),
        "empty": lambda: None,
    }
    columns = {
        name: [sampler() for _ in range(3000)] for name, sampler in samplers.items()
    }
    df = table(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    probabilities = [
        Fraction(0),
        Fraction(7, 100),
        Fraction(1, 3),
        Fraction(1, 2),
        Fraction(4, 5),
        Fraction(1),
    ]

    expected = {}
    for name, values in columns.items():
        sorted_values = sorted(
            value for value in values if value is not None and not math.isnan(value)
        )
        if sorted_values:
            expected[name] = [
                sorted_values[max(math.ceil(p * len(sorted_values)), 1) - 1]
                for p in probabilities
            ]
    assert (
        exact_quantiles(df, list(columns), [float(p) for p in probabilities])
        == expected
    )


def test_group_median_uses_lower_value_and_mode_breaks_ties_by_minimum(spark):
    df = table(
        spark,
        "g int, x int",
        [(1, 4), (1, 1), (1, 9), (1, 2), (1, None), (2, 7), (2, 7), (2, 1), (3, None)],
    )
    assert_rows(group_median(df, ["g"], "x", "median"), [(1, 2), (2, 7)])
    assert_rows(group_mode(df, ["g"], "x", "mode"), [(1, 1), (2, 7)])


def test_row_numbers_ranks_and_running_totals_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    values = [
        (rng.choice(["hot", "hot", "cold", None]), rng.randrange(60), n)
        for n in range(500)
    ]
    df = table(spark, "g string, x int, amount int", values)
    expected_row_numbers = [
        (g, x, n, 1 + sum(h == g and (-y, m) < (-x, n) for h, y, m in values))
        for g, x, n in values
    ]
    expected_ranks = [
        (g, x, n, 1 + sum(y > x for _, y, _ in values) if x else None)
        for g, x, n in values
    ]
    expected_totals = [
        (g, x, n, sum(m for _, y, m in values if y <= x)) for g, x, n in values
    ]
    assert_rows(
        with_row_number(df, [desc("x"), "amount"], by=["g"]), expected_row_numbers
    )
    assert_rows(with_rank(df, expr("nullif(x, 0)")), expected_ranks)
    assert_rows(with_running_totals(df, ["x"], {"so_far": "amount"}), expected_totals)


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("g", col("id") >= 90)
    top_df = top_k_per_group(df, ["g"], [desc("id")], 2)
    assert_rows(top_df, [(89, False, 1), (88, False, 2), (99, True, 1), (98, True, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("fits_in_memory", [True, False])
def test_lookup_join_returns_each_fact_row_once(spark, monkeypatch, fits_in_memory):
    if not fits_in_memory:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
        monkeypatch.setattr(joins, "HOT_KEYS", 2)
    keys = ["hot"] * 100 + [None] * 50 + [f"k{n}" for n in range(40)]
    names_by_key = {"hot": "H", **{f"k{n}": f"K{n}" for n in range(10, 60)}}
    joined_df = joins.lookup_join(
        table(spark, "key string", zip(keys)),
        table(spark, "key string, name string", names_by_key.items()),
        ["key"],
    )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) != fits_in_memory
    assert_rows(joined_df, [(key, names_by_key.get(key)) for key in keys])


def test_row_size_estimate_includes_nested_string_bytes(spark):
    df = table(spark, "a struct<text: string>, b int", [({"text": "ñ" * 5000}, 1)])
    assert df.select(joins.row_bytes(df)).first()[0] > 10_000


def test_correlations_are_pairwise_complete_and_numerically_stable(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=400)
    pdf = pd.DataFrame(
        {
            "a": base,
            "b": base + rng.normal(size=400),
            "far": base * -2 + 1e7,
            "flat": 0.1,
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(absent=np.nan)
    pdf["flat_beside_a"] = np.where(pdf["a"].isna(), base, 3.0)
    records = pdf.astype(object).where(pdf.notna(), None).values
    correlations = correlate(
        table(spark, ", ".join(f"{name} double" for name in pdf), records), list(pdf)
    )
    for (a, b), (n, r) in correlations.items():
        both_non_null = pdf[a].notna() & pdf[b].notna()
        x = pdf[a][both_non_null]
        y = pdf[b][both_non_null]
        assert n == both_non_null.sum()
        assert r == (
            pytest.approx(x.corr(y), abs=1e-8)
            if x.nunique() > 1 and y.nunique() > 1
            else None
        )


def test_collinear_pair_drops_weaker_predictor_or_later_column_on_tie(spark):
    df = spark.range(50).selectExpr(
        "id + sin(id) * 5 AS noisy",
        "id AS sharp",
        "id * 0.3 + 1 AS twin",
        "cos(id) AS other",
        "id + cos(id) AS target",
    )
    pairs = find_collinear_pairs(
        correlate(df, df.columns), df.columns[:-1], "target", 0.85
    )
    assert pairs == {
        ("noisy", "sharp"): "noisy",
        ("noisy", "twin"): "noisy",
        ("sharp", "twin"): "twin",
    }


def test_filter_audit_attributes_each_row_to_first_failed_rule(spark):
    df = table(spark, "a int, b int", [(1, 1), (None, 0), (0, 1), (1, None)])
    rules = {"a": col("a") > 0, "b": col("b") > 0}
    assert_rows(
        audit_filters(df, rules), [(1, "a", 4, 2, 2, 50.0), (2, "b", 2, 1, 1, 25.0)]
    )
    assert_rows(filter_valid(df, rules), [(1, 1)])
    assert_rows(filter_rejected(df, rules), [(None, 0), (0, 1), (1, None)])


def test_drop_high_outliers_keeps_nulls_by_default(spark):
    df = table(spark, "x double", zip([10.0] * 30 + [1000.0, None]))
    assert Counter(row.x for row in drop_high_outliers(df, "x").collect()) == {
        10.0: 30,
        None: 1,
    }
    assert drop_high_outliers(df, "x", keep_nulls=False).count() == 30
    assert drop_high_outliers(df.where("x = 10"), "x").count() == 30


def test_deduplicates_by_key(spark):
    df = table(
        spark,
        "k int, at int, x int",
        [(1, 1, 5), (1, 2, None), (2, 1, None), (2, 1, None)],
    )
    assert_rows(get_latest_per_key(df, ["k"], ["at"]), [(1, 2, None), (2, 1, None)])
    assert_rows(deduplicate_consistent_keys(df.drop("at"), ["k"]), [(2, None)])


def test_duplicate_quantile_boundaries_leave_buckets_empty(spark):
    df = table(spark, "x double", zip([0.0, *[1.0] * 8, 2.0, None]))
    assert_rows(
        profile_by_quantile(df, "x", 4, "bucket", {"mean": "x"}),
        [(1, None, 1, 0.0), (4, 1.0, 9, 10 / 9)],
    )
    assert_rows(compare_tails(df, "x", 0.2, 0.8, []), [(False, 1, 1.0), (True, 9, 1.0)])


def test_compare_subset_complement_matches_except_all(spark):
    values = [(9, 1), (9, 1), (9, 8), (1, 1), (2, 5), (2, 5), (None, 1), (3, None)]
    flagged_df = flag_quadrant(
        table(spark, "x int, y int", values), high_in="x", low_in="y"
    )
    complement_stats = (
        flagged_df.exceptAll(flagged_df.where("in_quadrant"))
        .agg(count("*"), avg("y"))
        .first()
    )
    actual_df = compare_subset(
        flagged_df, "in_quadrant", "side", ("in", "out"), {"mean": "y"}
    )
    assert_rows(actual_df, [("in", 2, 1.0), ("out", *complement_stats)])


def test_histogram_handles_constant_and_all_null_columns(spark):
    df = table(spark, "x int", [(7,), (7,), (None,)])
    assert_rows(histogram(df, "x", 2), [(0, 7.0, 7.5, 2, 7.0), (1, 7.5, 8.0, 0, 7.0)])
    assert_rows(histogram(df.where("x IS NULL"), "x", 2), [])


def test_slugify_align_and_preview_columns(spark):
    df = table(spark, "`Año` string, `Tasa neta` string", [("1", None)])
    assert slugify_columns(df).columns == ["ANO", "TASA_NETA"]
    with pytest.raises(ValueError, match="ANO"):
        slugify_columns(df.toDF("Año", "ano"))
    assert_rows(align_columns_by_position(df, ["a"]), [("1",)])
    assert_rows(align_columns_by_position(df, ["a", "b", "c"]), [("1", None, None)])
    assert_rows(
        preview(df), [("Año", "string", ["1"]), ("Tasa neta", "string", [None])]
    )


def test_hot_key_with_oversized_lookup_row_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    broadcast_dfs = []
    monkeypatch.setattr(joins.F, "broadcast", lambda df: broadcast_dfs.append(df) or df)
    lookup_rows = [("hot", "x" * 500), ("warm", "y")]
    facts_df = table(spark, "key string", [("hot",), ("warm",), ("warm",)])
    assert_rows(
        joins.lookup_join(
            facts_df, table(spark, "key string, name string", lookup_rows), ["key"]
        ),
        [*lookup_rows, lookup_rows[1]],
    )
    assert_rows(broadcast_dfs[-1], lookup_rows[1:])


def test_duplicate_summary_handles_hash_collisions(spark):
    df = table(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), (None, "x"), ("y", ""), ("z", None)],
    )
    assert_rows(duplicates.summarise_duplicates_by_hash(df), [(5, 4, 1, 1, 2)])
