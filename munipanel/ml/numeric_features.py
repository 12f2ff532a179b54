"""Imputation and scaling of numeric features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, expr

from munipanel.functions.aggregates import steady_variance
from munipanel.functions.expressions import double_literal, quoted
from munipanel.ml import FEATURES
from munipanel.operators.quantiles import exact_quantiles, group_mode
from munipanel.scratch import checkpointed

_SMALL_PARTITION_ROWS = 12_000
_MAX_SMALL_PARTITIONS = 16
_LARGE_PARTITION_ROWS = 1_000_000


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact lower median of each column as a `fillna` mapping. All-null columns are omitted."""
    return {
        column: median
        for column, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def fit_mode(df: DataFrame, column: str) -> dict[str, str]:
    """Return the mode of a categorical column as a `fillna` mapping, which is empty if the column is all null."""
    mode = group_mode(df, [], column, "mode").first()[0]
    return {} if mode is None else {column: mode}


def scaled_name(column: str) -> str:
    """Return the name of the standardised version of a column."""
    return f"z_{column}"


@dataclass(frozen=True)
class Standardiser:
    """Feature means and sample standard deviations. Zero-variance features scale to 0, even on unseen data."""

    n_rows: int
    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardiser":
        """Compute the scaling statistics from `df`, normally the training set."""
        n_rows, means, variances = df.agg(
            count("*"), array(*map(avg, columns)), array(*map(steady_variance, columns))
        ).first()
        return cls(
            n_rows,
            dict(zip(columns, means)),
            dict(zip(columns, map(math.sqrt, variances))),
        )

    def informative(self, columns: Sequence[str] | None = None) -> list[str]:
        """Return the non-constant features, or all features if none varies, since a vector cannot be empty."""
        columns = list(self.means if columns is None else columns)
        return [column for column in columns if self.deviations[column]] or columns

    def scaled(self, column: str) -> Column:
        """Return the standardised value of a column."""
        return expr(self._scaled_sql(column, quoted(column)))

    def preparation(self, fill_values: Mapping[str, float]) -> PipelineModel:
        """Build an impute, scale and assemble pipeline from built-in stages, so any session can load a saved model."""
        select_exprs = ["*"]
        for column in self.means:
            imputed = (
                f"coalesce({quoted(column)}, {double_literal(fill_values[column])})"
            )
            select_exprs.append(
                f"{self._scaled_sql(column, imputed)} AS {quoted(scaled_name(column))}"
            )
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT {', '.join(select_exprs)} FROM __THIS__"
                ),
                VectorAssembler(
                    inputCols=[scaled_name(column) for column in self.informative()],
                    outputCol=FEATURES,
                ),
            ]
        )

    def _scaled_sql(self, column: str, value_sql: str) -> str:
        if not self.deviations.get(column):
            return "0D"
        return f"({value_sql} - {double_literal(self.means[column])}) / {double_literal(self.deviations[column])}"


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort by `keys`, then checkpoint. The approximate row count `n_rows` sets the partition count.

    Seeded models draw random numbers per partition, so deterministic partitioning makes training reproducible
    across clusters and file layouts.
    """
    n_partitions = max(
        1,
        min(math.ceil(n_rows / _SMALL_PARTITION_ROWS), _MAX_SMALL_PARTITIONS),
        math.ceil(n_rows / _LARGE_PARTITION_ROWS),
    )
    return checkpointed(df.repartition(n_partitions, *keys).sortWithinPartitions(*keys))
