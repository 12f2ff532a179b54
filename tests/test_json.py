"""Test parsing of valid and malformed JSON response bodies. Malformed bodies are synthetic."""

from munipanel.sources.json_bodies import parse_bodies
from tests.support import assert_rows, table


def test_parse_bodies_requires_single_complete_json_value(spark):
    for schema, valid_body in (
        ("array<struct<a int>>", '[{"a":1}]'),
        ("struct<a int>", '{"a":1}'),
    ):
        malformed_bodies = [
            None,
            valid_body[:-1],
            valid_body + valid_body,
            valid_body + ',"error":"timeout"',
            f'{valid_body},"body":{valid_body}',
        ]
        responses_df = table(
            spark,
            "number int, body string",
            enumerate([f" {valid_body}\n", *malformed_bodies]),
        )
        assert_rows(parse_bodies(responses_df, schema).select("number"), [(0,)])
