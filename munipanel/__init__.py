"""Build and analyze municipal panel data on school results, connectivity and poverty with Spark."""

from munipanel.session import build_session
from munipanel.sources.lake import Lake, Table

__all__ = ["Lake", "Table", "build_session"]
