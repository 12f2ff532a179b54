"""Fixtures shared by all tests."""

import pyarrow.parquet as pq
import pytest

from munipanel import Lake
from munipanel.plans.gold.panel import load_panel
from munipanel.scratch import checkpointed
from munipanel.sources.raw import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import sample_dir, start_session, write_inputs


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    """Return a directory containing the sf0.01 sample with edge-case rows appended to every table."""
    tables = {
        name: pq.read_table(f"{sample_dir('sf0.01')}/{name}.parquet").to_pylist()
        + EDGE_CASE_ROWS[name]
        for name in SCHEMAS
    }
    return write_inputs(tmp_path_factory.mktemp("messy"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def panel(spark):
    """Return the panel built from the largest sample, which has enough rows to validate models."""
    return checkpointed(load_panel(spark, sample_dir("sf0.1")))
