"""Test helpers for building inputs and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from munipanel import build_session
from munipanel.sources.raw import SCHEMAS
from munipanel.summaries import create_summary_df


def start_session() -> SparkSession:
    """Start a local Spark session in a non-UTC time zone to expose time zone dependencies."""
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Bogota",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("munipanel-tests", "local[*]", config)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and positional rows."""
    column_names = StructType.fromDDL(schema).names
    return create_summary_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def make_raw_table(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named raw table's schema, filling missing fields with null."""
    return create_summary_df(spark, records, SCHEMAS[name])


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each raw table to the folder as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the raw tables in data_dir and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]} and {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _close(
            row, expected_row
        ), f"{row} is not {expected_row}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the DuckDB query."""
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_data_file_sizes(folder: str) -> dict[str, int]:
    """Return the size in bytes of every Parquet file under the folder, keyed by path."""
    return {str(path): path.stat().st_size for path in Path(folder).rglob("*.parquet")}


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _close(found, expected) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(found) == len(expected) and all(map(_close, found, expected))
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
