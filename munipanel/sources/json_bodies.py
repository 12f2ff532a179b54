"""Parse raw JSON responses with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    inline,
    json_object_keys,
    lit,
    posexplode,
    size,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_bodies(responses_df: DataFrame, schema: str) -> DataFrame:
    """Parse the `body` column, keeping only complete JSON documents that match the schema.

    On its own, `from_json` returns partial results for truncated input, ignores trailing text and reads an error
    object as a single-element array. The body is therefore wrapped in an envelope: its final field is parsed
    only if the body is complete, and it has exactly two keys only if the body has no trailing content.
    """
    envelope = concat(lit('{"body":'), "body", lit(',"is_whole":true}'))
    parsed = from_json(
        envelope,
        f"body {schema}, is_whole boolean, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    other_columns = [name for name in responses_df.columns if name != "body"]
    # The generator blocks predicate pushdown, so each body is parsed once instead of once per filter.
    parsed_df = responses_df.filter(size(json_object_keys(envelope)) == 2).select(
        *other_columns, inline(array(parsed))
    )
    return parsed_df.filter("is_whole AND unreadable IS NULL").select(
        *other_columns, "body"
    )


def flatten(
    documents_df: DataFrame, array_column: str, keep: Sequence[str]
) -> DataFrame:
    """Explode an array of structs into rows with the `keep` columns, a zero-based `item_no` and the struct fields."""
    items_df = documents_df.select(
        *keep, posexplode(array_column).alias("item_no", "item")
    )
    return items_df.select(*keep, "item_no", "item.*")
