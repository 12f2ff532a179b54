"""Small aids for composing expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import lit


def quoted(name: str) -> str:
    """A column name as an SQL identifier, safe with spaces, dots and accents."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """SQL for exactly this double. A bare `0.1` would be a decimal."""
    return f"double('{float(value)!r}')"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """The columns of a mapping, each under its key."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """True where every condition holds."""
    return reduce(and_, conditions, lit(True))
