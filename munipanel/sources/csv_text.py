"""Split CSV content in a string column into records with regular expressions, and parse them with Spark.

Fields are comma-separated, and records end with LF or CRLF. A field that starts with a double quote may contain
commas, line breaks and escaped (doubled) quotes. Empty lines are skipped. A stray or unclosed quote may corrupt
its record, but never fails the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    flatten,
    from_csv,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from munipanel.functions.expressions import quoted
from munipanel.sources.raw import build_string_schema

DIALECT = {
    "quote": '"',
    "escape": '"',
    # The default value drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]*+(?=\r?\n)'
_RECORD = rf"(?:\r?\n)*+({_LINE_WITHOUT_QUOTES}|{_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_records(content: Column) -> Column:
    """Split file content into an array of unparsed records, starting with the header."""
    return array_remove(regexp_extract_all(content, lit(_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    return transform(_extract_raw_fields(record), _unquote)


def count_fields(record: Column) -> Column:
    """Count the fields in a record. Records without quotes only need a comma count."""
    n_commas = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(_extract_raw_fields(record))).otherwise(
        n_commas + 1
    )


def header_fields(content: Column) -> Column:
    """Return the fields of a file's first record, or an empty array for an empty file."""
    header = array_remove(array(regexp_extract(content, _RECORD, 1)), "")
    return flatten(transform(header, split_fields))


def explode_records(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each file's `content` into one row per non-header `record`, retaining the `keep` columns."""
    records_df = files_df.select(
        *keep, posexplode(split_records(col("content"))).alias("record_no", "record")
    )
    return records_df.filter("record_no > 0").drop("record_no")


def parse_records(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `record` into string columns by position. Empty or missing fields become null; extra fields are dropped."""
    record = col("record")
    # `from_csv` treats an unquoted U+FFFF noncharacter as the end of the record, so quote every field of such records.
    escaped = transform(
        split_fields(record), lambda field: replace(field, lit('"'), lit('""'))
    )
    all_quoted = concat(lit('"'), array_join(escaped, '","'), lit('"'))
    parsed = from_csv(
        when(record.contains("\uffff"), all_quoted).otherwise(record),
        build_string_schema(columns),
        DIALECT,
    )
    other_columns = [quoted(name) for name in records_df.columns if name != "record"]
    return records_df.withColumn("record", parsed).select(*other_columns, "record.*")


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
