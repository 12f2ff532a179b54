"""Parse raw string columns into typed values.

Malformed values become null instead of raising an error. The rules are stricter than a cast, which would
also accept `NaN`, `1e3` or `12d`. Spaces around a number or code are ignored.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from munipanel.functions.expressions import quoted

MUNICIPALITY_DIGITS = 5
DEPARTMENT_DIGITS = 2

_INTEGER_PATTERN = r"r'\A *[+-]?[0-9]+ *\z'"
# Limit the integer part to 308 digits so the value fits in a double.
_DECIMAL_PATTERN = r"r'\A *[+-]?0*[0-9]{1,308}(?:[.,][0-9]+)? *\z'"
_DIGITS_IN_BIGINT = 18


def whole_number(column: str, dtype: str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it overflows `dtype`."""
    col_sql = quoted(column)
    is_valid = f"{_is_digits_sql(col_sql, _DIGITS_IN_BIGINT)} OR {col_sql} RLIKE {_INTEGER_PATTERN}"
    return F.expr(f"try_cast(if({is_valid}, {col_sql}, NULL) AS {dtype})")


def decimal_number(column: str) -> Column:
    """Parse a double with an optional decimal comma or point, such as `47`, `47,5` or `47.5`."""
    return F.expr(_parse_decimal_sql(quoted(column)))


def percent_fraction(column: str) -> Column:
    """Parse a percentage as a fraction: `61.5%` and `61,5` both become 0.615."""
    return F.expr(_parse_decimal_sql(f"replace({quoted(column)}, '%', '')") + " / 100")


def zero_pad_code(column: str, width: int) -> Column:
    """Zero-pad a code to `width` digits. Longer codes become null, since truncating would identify the wrong place."""
    code_sql = f"trim({quoted(column)})"
    return F.expr(
        f"if({_is_digits_sql(code_sql, width)}, lpad({code_sql}, {width}, '0'), NULL)"
    )


def municipality_code(column: str) -> Column:
    """Parse a municipality code, zero-padded to five digits."""
    return zero_pad_code(column, MUNICIPALITY_DIGITS)


def department_code(column: str) -> Column:
    """Parse a department code, zero-padded to two digits."""
    return zero_pad_code(column, DEPARTMENT_DIGITS)


def period_year(column: str) -> Column:
    """Extract the leading four-digit year from a period code such as `20194`."""
    year_sql = f"substring({quoted(column)}, 1, 4)"
    return F.expr(
        f"if({_is_digits_sql(year_sql, 4, shortest=4)}, int({year_sql}), NULL)"
    )


def parse_each(
    columns: Iterable[str], parser: Callable[[str], Column]
) -> dict[str, Column]:
    """Apply a parser to each column and return a mapping for `withColumns`.

    Spark's codegen inlines a projection into one JVM method, and the JVM does not JIT-compile methods over
    8,000 bytes, which a dozen parsers reach. Subexpression elimination evaluates a repeated expression once in
    its own method, so `greatest(expr, expr)` keeps a wide projection JIT-compiled and several times faster.
    """
    parsed_columns = {column: parser(column) for column in columns}
    return {column: greatest(expr, expr) for column, expr in parsed_columns.items()}


def _is_digits_sql(expr: str, longest: int, shortest: int = 1) -> str:
    """Build a digits-only predicate. It covers nearly all values and is several times faster than a regex."""
    length_sql = f"octet_length({expr})"
    return f"({length_sql} >= {shortest} AND {length_sql} <= {longest} AND trim(LEADING '0123456789' FROM {expr}) = '')"


def _parse_decimal_sql(expr: str) -> str:
    regex_fallback = (
        f"if({expr} RLIKE {_DECIMAL_PATTERN}, double(replace({expr}, ',', '.')), NULL)"
    )
    return f"if({_is_digits_sql(expr, _DIGITS_IN_BIGINT)}, double(bigint({expr})), {regex_fallback})"
