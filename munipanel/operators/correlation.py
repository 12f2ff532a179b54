"""Pearson correlations across many columns, using pairwise-complete observations."""

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit, when

from munipanel.functions.aggregates import pearson_corr
from munipanel.functions.expressions import quoted
from munipanel.operators.columns import to_long
from munipanel.operators.joins import fill_missing_keys
from munipanel.operators.ranking import top_k
from munipanel.summaries import collect_summary, create_summary_df

# Correlations that agree to this many decimals are tied; smaller differences are floating-point summation noise.
TIE_DECIMALS = 12
# Catastrophic cancellation occurs when the centred sum of squares is below this fraction of the raw sum of squares.
_CANCELLATION_THRESHOLD = 1e-4


class Correlation(NamedTuple):
    """Pearson's `r` over `n` rows. `r` is None if there are fewer than two rows or either column is constant."""

    n: int
    r: float | None


Correlations = dict[tuple[str, str], Correlation]


class _Moments:
    """Count, min, max, sums and sums of products of the given columns, grouped by null pattern.

    Within a pattern every pair of columns is either always or never complete, so one scan covers all pairs.
    There are at most 2^columns patterns regardless of the row count.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        values = {name: f"double({quoted(name)})" for name in columns}
        agg_exprs = {
            (func, name): f"{func}({values[name]})"
            for func in ("min", "max", "sum")
            for name in columns
        }
        for a, b in combinations_with_replacement(columns, 2):
            agg_exprs["product", a, b] = f"sum({values[a]} * {values[b]})"
        null_mask = " + ".join(
            f"if({value} IS NULL, {1 << bit}L, 0L)"
            for bit, value in enumerate(values.values())
        )
        summary_df = df.groupBy(expr(null_mask)).agg(
            count("*"), expr(f"array({', '.join(agg_exprs.values())})")
        )
        patterns = collect_summary(summary_df)
        self._counts = np.array([n for _, n, _ in patterns], dtype=np.int64)
        matrix = np.array([stats for _, _, stats in patterns], dtype=float).reshape(
            len(patterns), len(agg_exprs)
        )
        self._figures = dict(zip(agg_exprs, matrix.T))

    def correlation(self, a: str, b: str) -> Correlation:
        """Correlate two columns, passed in their original order. `r` is NaN if the sums lose too much precision."""
        is_complete = ~np.isnan(self._figures["min", a]) & ~np.isnan(
            self._figures["min", b]
        )
        n = int(self._counts[is_complete].sum())

        def get_stat(*key: str) -> np.ndarray:
            return self._figures[key][is_complete]

        def comoment(x: str, y: str) -> float:
            return (
                get_stat("product", x, y).sum()
                - get_stat("sum", x).sum() * get_stat("sum", y).sum() / n
            )

        if n < 2 or any(
            get_stat("min", x).min() == get_stat("max", x).max() for x in (a, b)
        ):
            return Correlation(n, None)
        if not all(
            comoment(x, x) > _CANCELLATION_THRESHOLD * get_stat("product", x, x).sum()
            for x in (a, b)
        ):
            return Correlation(n, math.nan)
        return Correlation(
            n,
            float(
                np.clip(
                    comoment(a, b) / math.sqrt(comoment(a, a) * comoment(b, b)), -1, 1
                )
            ),
        )


def correlate(df: DataFrame, columns: Sequence[str]) -> Correlations:
    """Compute the correlation of every ordered pair of columns from raw sums in one scan.

    Raw sums suffer catastrophic cancellation when the variance is tiny relative to the mean. Only those pairs
    are recomputed in a second scan using running moments.
    """
    moments = _Moments(df, columns)
    correlations = {
        pair: moments.correlation(*pair)
        for pair in combinations_with_replacement(columns, 2)
    }
    unstable_pairs = [
        pair for pair, (_, r) in correlations.items() if r is not None and math.isnan(r)
    ]
    if unstable_pairs:
        for pair, r in zip(
            unstable_pairs,
            df.agg(*(pearson_corr(*pair) for pair in unstable_pairs)).first(),
        ):
            correlations[pair] = correlations[pair]._replace(r=r)
    return {
        (a, b): correlations.get((a, b)) or correlations[b, a]
        for a in columns
        for b in columns
    }


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the result of `correlate` as a DataFrame with one row per ordered pair, including the diagonal."""
    records = (
        {"var_a": a, "var_b": b, **corr._asdict()}
        for (a, b), corr in correlate(df, columns).items()
    )
    return create_summary_df(
        df.sparkSession, records, "var_a string, var_b string, n bigint, r double"
    )


def find_collinear_pairs(
    correlations: Correlations, features: Sequence[str], target: str, threshold: float
) -> dict[tuple[str, str], str]:
    """Map each feature pair with |r| above the threshold to the feature less correlated with the target.

    Ties select the later feature.
    """
    target_corr = {
        name: round(abs(correlations[name, target].r or 0.0), TIE_DECIMALS)
        for name in features
    }
    return {
        (a, b): a if target_corr[a] < target_corr[b] else b
        for a, b in combinations(features, 2)
        if abs(correlations[a, b].r or 0.0) > threshold
    }


def rank_by_correlation(
    df: DataFrame,
    target: str,
    candidates: Sequence[str],
    baseline: str,
    tolerance: float,
) -> DataFrame:
    """Rank candidates by absolute correlation with the target; ties keep the listed order.

    `versus` indicates whether a candidate is stronger (`up`) or weaker (`down`) than the baseline by more than
    the tolerance. `r_zero_filled` is the correlation with nulls treated as 0.
    """
    corr_df = (
        to_long(df, candidates, "variable", keep=[target])
        .groupBy("variable")
        .agg(
            count("value").alias("n"),
            pearson_corr("value", target).alias("r"),
            pearson_corr("value", target, nulls_as_zero=True).alias("r_zero_filled"),
        )
    )
    order = [
        F.round(F.abs("r"), TIE_DECIMALS).desc(),
        array_position(lit(list(candidates)), col("variable")),
    ]
    ranked_df = top_k(
        fill_missing_keys(corr_df, "variable", candidates, ["n"]),
        order,
        len(candidates),
    )
    # The unpartitioned window is safe because there is only one row per candidate.
    delta = F.abs("r") - F.max(when(col("variable") == baseline, F.abs("r"))).over(
        Window.partitionBy()
    )
    versus = (
        when(delta > tolerance, "up")
        .when(delta < -tolerance, "down")
        .when(delta.isNotNull(), "same")
    )
    return ranked_df.select(
        "variable", "n", "r", "r_zero_filled", "place", versus.alias("versus")
    )
