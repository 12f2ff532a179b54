"""Normalize headers that contain accents and spaces into column names."""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_SEPARATORS = str.maketrans(" -", "__", ",")

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def slugify(header: str) -> str:
    """`Población 5-16` becomes `POBLACION_5_16`, whether its accent is composed or not."""
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", header)
        if unicodedata.category(char) != "Mn"
    )
    return "".join(base_chars).translate(_SEPARATORS).upper()


def slug(column: str) -> Column:
    """Slugify a column. Spark has no Unicode decomposition, so a pandas UDF maps each batch's distinct values."""

    @pandas_udf("string")
    def slugify_batch(headers: pd.Series) -> pd.Series:
        return headers.map(
            {header: slugify(header) for header in headers.dropna().unique()}
        ).astype(object)

    return slugify_batch(column)
