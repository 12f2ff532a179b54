"""Text normalization for names and survey answers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, upper

from munipanel.functions.expressions import quoted

NO_ANSWER = "SIN INFORMACION"
YES = "SI"

# Spanish accented letters and their ASCII replacements.
_ACCENTED = "ÁÉÍÓÚÜÑáéíóúüñ"
_UNACCENTED = "AEIOUUNAEIOUUN"


def fold(column: str) -> Column:
    """Uppercase a name and strip its accents, so `Nariño` and `NARINO` produce the same grouping key."""
    col_sql = quoted(column)
    is_ascii = f"octet_length({col_sql}) = length({col_sql})"
    return expr(
        f"upper(CASE WHEN {is_ascii} THEN {col_sql} ELSE translate({col_sql}, '{_ACCENTED}', '{_UNACCENTED}') END)"
    )


def answer(column: str, missing: str = NO_ANSWER) -> Column:
    """Uppercase an answer and fill nulls with the `missing` category."""
    return coalesce(upper(quoted(column)), lit(missing))


def yes_flag(column: str, unanswered: int | None = 0) -> Column:
    """Return 1 for yes (case-insensitive), 0 for any other answer, and `unanswered` for null."""
    return coalesce(expr(f"int(upper({quoted(column)}) = '{YES}')"), lit(unanswered))
