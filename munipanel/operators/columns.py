"""Column selection, renaming and casting."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.functions.expressions import quoted
from munipanel.functions.slugs import slugify


def slugify_columns(df: DataFrame) -> DataFrame:
    """Slugify every column name. Raise ValueError if the resulting names collide."""
    slugs = [slugify(name) for name in df.columns]
    duplicates = sorted(slug for slug, count in Counter(slugs).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*slugs)


def columns_with_prefix(df: DataFrame, prefixes: Sequence[str]) -> list[str]:
    """Return the column names that start with any of the prefixes."""
    return [name for name in df.columns if name.startswith(tuple(prefixes))]


def align_columns_by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename string columns by position, dropping extra columns and filling missing ones with null."""
    exprs = [quoted(name) for name in df.columns] + ["string(NULL)"] * len(columns)
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for expr, name in zip(exprs, columns))
    )


def align_columns_by_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the expected columns, matched case-insensitively, followed by any extra columns.

    If any name is missing, match by position when the column counts are equal and raise ValueError otherwise.
    """
    available = {name.lower(): quoted(name) for name in df.columns}
    missing = [name for name in columns if name.lower() not in available]
    if not missing:
        expected_exprs = [
            f"{available.pop(name.lower())} AS {quoted(name)}" for name in columns
        ]
        return df.selectExpr(*expected_exprs, *available.values())
    if len(available) != len(columns):
        raise ValueError(f"no column is named {', '.join(missing)}")
    return df.toDF(*columns)


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double."""
    return df.withColumns({name: F.expr(f"double({quoted(name)})") for name in columns})


def to_long(
    df: DataFrame, columns: Sequence[str], variable_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format, with the column name in `variable_col` and its `value` as a double."""
    return cast_to_double(df, columns).unpivot(
        list(keep), list(columns), variable_col, "value"
    )
