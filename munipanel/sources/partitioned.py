"""Write partitioned tables without buffering a task's rows in memory."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from munipanel.session import default_setting

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers within this context, so rows are written directly to their partition's file.

    By default, a task first sorts its rows by partition, which needs many times their on-disk size. With concurrent
    writers, it only sorts the rows remaining once `MAX_OPEN_FILES` files are open. A limit already set on the
    session takes precedence.
    """
    return default_setting(spark, MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
