"""Helpers for distributing this package to executors and accessing shared storage from Spark tasks."""

import io
import weakref
import zipfile
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from munipanel.scratch import new_scratch_path
from munipanel.sources.storage import Storage

_PACKAGE_DIR = Path(__file__).parent
_shipped_to = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if sc in _shipped_to or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    storage = Storage(spark)
    archive_uri = storage.uri(f"{new_scratch_path(spark)}.zip")
    storage.write_bytes(archive_uri, buffer.getvalue())
    sc.addPyFile(archive_uri)
    _shipped_to.add(sc)


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file in shared storage for writing from within a task."""
    filesystem, path = _resolve(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file in shared storage from within a task. Locally mounted files are memory-mapped and read on demand."""
    filesystem, path = _resolve(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
