"""Staff feature preparation: train/test split, category indexing and standardisation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from munipanel.functions.hashing import TRAIN, hash_split
from munipanel.functions.numeric import bucketize
from munipanel.ml import FEATURES, LABEL, SPLIT
from munipanel.ml.categories import CategoryIndex
from munipanel.ml.numeric_features import (
    Standardiser,
    scaled_name,
    repartition_deterministically,
)
from munipanel.plans.staff.cleaning import clean_staff
from munipanel.sources.lake import Lake, Table
from munipanel.sources.raw import read_raw

FEATURE_COLUMNS = ("edad", "salario", "antiguedad", "satisfaccion", "dept_idx")
SCALED_FEATURE_COLUMNS = tuple(map(scaled_name, FEATURE_COLUMNS))
TRAIN_PERCENT = 75
# Satisfaction is bucketed into low, middle and high at these edges; values outside the scale get a null bucket.
SATISFACTION_SCALE = (1.0, 5.1)
SATISFACTION_EDGES = (2.5, 3.5)

PREPARED_STAFF = Table("gold", "staff", partition_by=(SPLIT,))


@dataclass(frozen=True)
class PreparedStaff:
    """Employee rows with split, label and feature columns, and the standardiser fitted on the training set."""

    rows: DataFrame
    standardiser: Standardiser

    @property
    def n_train(self) -> int:
        return self.standardiser.n_rows

    def with_features(
        self, feature_columns: Sequence[str] = FEATURE_COLUMNS
    ) -> DataFrame:
        """Return the rows with the scaled `feature_columns` assembled into a `features` vector."""
        input_columns = [
            scaled_name(name) for name in self.standardiser.informative(feature_columns)
        ]
        return VectorAssembler(inputCols=input_columns, outputCol=FEATURES).transform(
            self.rows
        )


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training split, used to fit models and scalers."""
    return df.filter(col(SPLIT) == TRAIN)


def store_prepared_staff(lake: Lake, employees: DataFrame) -> PreparedStaff:
    """Clean the staff table, build its features, and write it partitioned by train/test split."""
    df = clean_staff(lake, employees).withColumnRenamed("abandono", LABEL)
    satisfaction_group = bucketize("satisfaccion", SATISFACTION_EDGES, [0, 1, 2])
    df = df.withColumns(
        {
            SPLIT: hash_split(["id"], TRAIN_PERCENT),
            "satisf_grupo": when(
                col("satisfaccion").between(*SATISFACTION_SCALE), satisfaction_group
            ),
        }
    )
    indexed_df = CategoryIndex.fit(filter_training_rows(df), ["dept"]).attach(
        df, "dept"
    )
    standardiser = Standardiser.fit(filter_training_rows(indexed_df), FEATURE_COLUMNS)
    scaled_df = indexed_df.withColumns(
        {scaled_name(name): standardiser.scaled(name) for name in FEATURE_COLUMNS}
    )
    return PreparedStaff(lake.write(PREPARED_STAFF, scaled_df), standardiser)


def prepare_staff(lake: Lake, employees: DataFrame) -> PreparedStaff:
    """Write the prepared staff table, then repartition it deterministically for reproducible training."""
    staff = store_prepared_staff(lake, employees)
    return PreparedStaff(
        repartition_deterministically(staff.rows, ["id"], staff.n_train),
        staff.standardiser,
    )


def load_staff(spark: SparkSession, data_dir: str) -> PreparedStaff:
    """Read and prepare the staff table in `data_dir`."""
    return prepare_staff(Lake.scratch(spark), read_raw(spark, data_dir, "employees"))


def employee_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's split, label, department index, satisfaction group and standardised features."""
    staff = store_prepared_staff(
        Lake.scratch(spark), read_raw(spark, data_dir, "employees")
    )
    return staff.rows.select(
        "id", SPLIT, LABEL, "dept_idx", "satisf_grupo", *SCALED_FEATURE_COLUMNS
    )
