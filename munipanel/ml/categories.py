"""Numbering categories, and one-hot encoding them."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit

from munipanel.functions.expressions import double_literal, quoted
from munipanel.ml import FEATURES
from munipanel.operators.joins import lookup_join, row_bytes
from munipanel.operators.profiling import count_categories
from munipanel.operators.ranking import with_row_number
from munipanel.scratch import checkpointed
from munipanel.sources.lake import Lake, Table
from munipanel.summaries import collect_summary

_EMPTY_STATS = Row(size=0, n_rows=0, n_null=0, n_bytes=0)


@dataclass(frozen=True)
class CategoryIndex:
    """The non-null values of some columns, numbered from 0 by falling count and then by code point.

    The numbering stays a table, so a column may have any number of values.
    """

    entries: DataFrame
    totals: Mapping[str, Row]

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> "CategoryIndex":
        """Count all columns in one scan. A row may stand for `weight` rows."""
        order = [isnull("category"), desc("n"), "category"]
        entries = checkpointed(
            with_row_number(
                count_categories(rows, columns, weight), order, by=["column_name"]
            )
        )
        return cls.of(entries, columns)

    @classmethod
    def of(cls, entries: DataFrame, columns: Sequence[str]) -> "CategoryIndex":
        """The index with these stored entries. Null has an entry too, but only for its count."""
        summary = entries.groupBy("column_name").agg(
            F.count("category").alias("size"),
            F.sum("n").alias("n_rows"),
            expr("sum(if(category IS NULL, n, 0)) AS n_null"),
            F.sum(row_bytes(entries)).alias("n_bytes"),
        )
        found = {total.column_name: total for total in collect_summary(summary)}
        return cls(entries, {name: found.get(name, _EMPTY_STATS) for name in columns})

    def look_up(
        self, rows: DataFrame, column: str, figures: Mapping[str, str]
    ) -> DataFrame:
        """Add named figures, given as SQL of a value's `place` and count `n`; null for null and unseen values."""
        lookup = self.entries.where(
            (col("column_name") == column) & col("category").isNotNull()
        ).selectExpr(
            f"category AS {quoted(column)}",
            *(f"{sql} AS {quoted(name)}" for name, sql in figures.items()),
        )
        return lookup_join(rows, lookup, [column], self.totals[column].n_bytes)

    def attach(self, rows: DataFrame, column: str) -> DataFrame:
        """Add the number of each value as `<column>_idx`. Null and unseen values share the next number."""
        index = f"{column}_idx"
        return self.look_up(rows, column, {index: "place - 1"}).fillna(
            {index: self.totals[column].size}
        )


@dataclass(frozen=True)
class IndexedPipeline:
    """Stock pipeline stages behind the join that numbers their categories."""

    index: CategoryIndex
    categories: Sequence[str]
    stages: Sequence[Transformer]

    @classmethod
    def load(cls, lake: Lake, name: str) -> "IndexedPipeline":
        """A saved pipeline with its index."""
        stages = lake.load_model(name).stages
        categories = [
            column.removesuffix("_idx") for column in stages[0].getInputCols()
        ]
        return cls(
            CategoryIndex.of(lake.read(_index_table(name)), categories),
            categories,
            stages,
        )

    def save(self, lake: Lake, name: str) -> None:
        """Save the stages, and the index as a table in their folder, so that a new model never meets an old index."""
        lake.save_model(name, PipelineModel(list(self.stages)))
        lake.write(_index_table(name), self.index.entries)

    def then(self, model: Transformer) -> "IndexedPipeline":
        """This preparation followed by a model that was fitted on its output."""
        return IndexedPipeline(self.index, self.categories, [*self.stages, model])

    def transform(self, rows: DataFrame) -> DataFrame:
        """Number the categories of the rows, and pass them through the stages."""
        return PipelineModel(list(self.stages)).transform(
            reduce(self.index.attach, self.categories, rows)
        )


def _index_table(model: str) -> Table:
    return Table("models", f"{model}/categories")


@dataclass(frozen=True)
class SlotEncoder:
    """A sparse encoding: per category one slot for each value and one for null or unseen, then one per 0/1 flag.

    A slot that is set holds 1 over its sample deviation. Nothing is centred, which keeps rows sparse.
    """

    categories: Sequence[str]
    flags: Sequence[str]
    index: CategoryIndex

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        categories: Sequence[str],
        flags: Sequence[str],
        weight: str | None = None,
    ) -> "SlotEncoder":
        """Learn slots and scales from counts alone, in one scan."""
        as_categories = rows.withColumns(
            {flag: expr(f"if({quoted(flag)} = 1, 'set', NULL)") for flag in flags}
        )
        return cls(
            categories,
            flags,
            CategoryIndex.fit(as_categories, [*categories, *flags], weight),
        )

    @property
    def n_slots(self) -> int:
        return self._first_slots()[-1] + len(self.flags)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the ascending `slots` that are set for each row, and their `slot_values`."""
        *firsts, first_flag = self._first_slots()
        slots, scales, indexed = [], [], rows
        for column, first in zip(self.categories, firsts):
            total = self.index.totals[column]
            slot = f"{column}_slot"
            scale = f"{column}_scale"
            indexed = self.index.look_up(
                indexed,
                column,
                {slot: f"{first} + place - 1", scale: self._scale_sql()},
            )
            slots.append(f"coalesce({quoted(slot)}, {first + total.size})")
            scales.append(
                f"coalesce({quoted(scale)}, {double_literal(self._scale(total.n_null))})"
            )
        slots = [f"array({', '.join(slots)})"]
        scales = [f"array({', '.join(scales)})"]
        for slot, flag in enumerate(self.flags, start=first_flag):
            slots.append(f"array_repeat({slot}, {quoted(flag)})")
            scales.append(
                f"array_repeat({double_literal(self._scale(self._times_set(flag)))}, {quoted(flag)})"
            )
        return indexed.selectExpr(
            *map(quoted, rows.columns),
            f"concat({', '.join(slots)}) AS slots",
            f"concat({', '.join(scales)}) AS slot_values",
        )

    def preparation(self) -> IndexedPipeline:
        """The same encoding as a `features` vector, to be saved with a model.

        The values stay in their table, however many there are. Like the model's weights, the scales are one
        number per slot.
        """
        known = (
            self.index.entries.where("category IS NOT NULL")
            .select("column_name", "place", "n")
            .toArrow()
        )
        uses = known.sort_by("place").to_pandas()
        counts = []
        for column in self.categories:
            counts += [
                *uses.n[uses.column_name == column].tolist(),
                self.index.totals[column].n_null,
            ]
        scales = [
            self._scale(count) for count in (*counts, *map(self._times_set, self.flags))
        ]

        # The encoder only has to learn the last index of each column, which one row tells it.
        last_index = {
            f"{column}_idx": lit(self.index.totals[column].size)
            for column in self.categories
        }
        vectors = [f"{column}_hot" for column in self.categories]
        one_hot = OneHotEncoder(
            inputCols=list(last_index), outputCols=vectors, dropLast=False
        )
        stages = [
            one_hot.fit(
                self.index.entries.sparkSession.range(0, 1, 1, 1).withColumns(
                    last_index
                )
            ),
            VectorAssembler(inputCols=[*vectors, *self.flags], outputCol="unscaled"),
            ElementwiseProduct(
                scalingVec=scales, inputCol="unscaled", outputCol=FEATURES
            ),
        ]
        return IndexedPipeline(self.index, self.categories, stages)

    @property
    def _n_rows(self) -> int:
        return self.index.totals[self.categories[0]].n_rows

    def _first_slots(self) -> list[int]:
        return list(
            accumulate(
                (self.index.totals[column].size + 1 for column in self.categories),
                initial=0,
            )
        )

    def _times_set(self, flag: str) -> int:
        return self._n_rows - self.index.totals[flag].n_null

    def _scale(self, n: int) -> float:
        """1 over the sample deviation of a slot that is set in `n` rows."""
        rows = self._n_rows
        return math.sqrt(rows * (rows - 1) / (n * (rows - n))) if 0 < n < rows else 0.0

    def _scale_sql(self) -> str:
        """`_scale` of a column `n`."""
        rows = double_literal(self._n_rows)
        return f"if(n < {rows}, sqrt({rows} * ({rows} - 1) / (n * ({rows} - n))), 0D)"
