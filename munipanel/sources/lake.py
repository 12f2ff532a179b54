"""Data lake storage for job outputs: Parquet tables, JSON reports and saved models."""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from munipanel.functions.expressions import quoted
from munipanel.scratch import new_scratch_path
from munipanel.sources.partitioned import unsorted_writes
from munipanel.sources.storage import Storage
from munipanel.summaries import collect_summary

logger = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 50


@dataclass(frozen=True)
class Table:
    """A table definition: layer, name, partition columns and optional unique key."""

    layer: str
    name: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    @property
    def full_name(self) -> str:
        return f"{self.layer}_{self.name}"


def _new_version() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Manifest:
    """Table metadata, written last as a commit marker. A table without a manifest is incomplete.

    The schema is stored because directory names do not preserve the type and position of partition columns, and
    an empty table has no data files to infer it from. `deliveries` lists the IDs of the deliveries appended so far.
    For a staged change, `replaces` is the base version and `adds` indicates whether the change is append-only.
    """

    schema: dict
    version: str = field(default_factory=_new_version)
    replaces: str | None = None
    deliveries: Sequence[str] = ()
    adds: bool = False

    def as_json(self) -> str:
        return json.dumps(asdict(self))


class UnfinishedTableError(RuntimeError):
    """Raised when a table is missing or its write was never committed."""


class Lake:
    """Reads and writes job outputs under one root directory. Each write affects only its own table or model."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.storage = Storage(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory, for runs with no output location."""
        return cls(spark, new_scratch_path(spark))

    def folder(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table.layer}/{table.name}"

    def manifest(self, table: Table) -> Manifest | None:
        """Return the table's manifest, or None if the table has not been committed."""
        try:
            return Manifest(
                **json.loads(self.storage.read_text(self._manifest_file(table)))
            )
        except json.JSONDecodeError:
            return None

    def read(self, table: Table) -> DataFrame:
        """Read a committed table with its original schema and column order."""
        schema = StructType.fromJson(self._finished(table).schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.folder(table))
            .select(*map(quoted, schema.names))
        )

    def data_bytes(self, table: Table) -> int:
        """Return the total size in bytes of a committed table's data files."""
        return self.storage.size(self.folder(table)) - self.storage.size(
            self._manifest_file(table)
        )

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` as Snappy-compressed Parquet and return the stored table."""
        self._overwrite(table, df)
        self.storage.write_text(
            self._manifest_file(table), Manifest(df.schema.jsonValue()).as_json()
        )
        return self.read(table)

    def append(self, table: Table, df: DataFrame, delivery_id: str) -> None:
        """Append rows to a committed table without rewriting existing data. Idempotent per `delivery_id`.

        Rows are fully staged before being moved into the table, so the next run can complete an interrupted move.
        """
        self.finish_replacement(table)
        current = self._finished(table)
        if delivery_id not in current.deliveries:
            delivery_ids = [*current.deliveries, delivery_id]
            self._apply(
                table,
                df,
                Manifest(
                    current.schema,
                    _new_version(),
                    current.version,
                    delivery_ids,
                    adds=True,
                ),
            )

    def replace_partitions(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        version: str | None = None,
    ) -> None:
        """Apply `transform` to the stored table and overwrite only the partitions present in the result.

        New partitions are fully staged before any existing ones are modified, so the next run can complete an
        interrupted overwrite. Passing the current `version` is a no-op, which makes replaying a streaming
        batch idempotent.
        """
        self.finish_replacement(table)
        current = self._finished(table)
        if current.version == version:
            return
        new_manifest = Manifest(
            current.schema,
            version or _new_version(),
            current.version,
            current.deliveries,
        )
        self._apply(table, transform(self.read(table)), new_manifest)

    def finish_replacement(self, table: Table) -> None:
        """Commit the change staged against the table's current version, if any."""
        staging_table = self._pending(table)
        staged_manifest = self.manifest(staging_table)
        if (
            staged_manifest is not None
            and staged_manifest.replaces == self._finished(table).version
        ):
            if staged_manifest.adds:
                self.storage.move_files(
                    self.folder(staging_table), self.folder(table), ".parquet"
                )
            else:
                self._overwrite(table, self.read(staging_table), partitions="dynamic")
            self.storage.replace_text(
                self._manifest_file(table), staged_manifest.as_json()
            )

    def report(self, name: str, summary: DataFrame | Iterable[Mapping]) -> list[dict]:
        """Log a small summary, write it as JSON Lines under `reports/`, and return its records."""
        if isinstance(summary, DataFrame):
            summary = (row.asDict(recursive=True) for row in collect_summary(summary))
        records = [dict(record) for record in summary]
        lines = "".join(
            json.dumps(record, ensure_ascii=False, default=str) + "\n"
            for record in records
        )
        logger.info("%s\n%s", name, lines)
        self.storage.write_text(f"{self.root}/reports/{name}.json", lines)
        return records

    def report_table(self, name: str, summary_df: DataFrame) -> DataFrame:
        """Write a potentially large summary as a table under `reports/` and log its first rows."""
        stored_df = self.write(Table("reports", name), summary_df)
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%s\n%s",
                name,
                "\n".join(str(row.asDict()) for row in stored_df.take(MAX_LOGGED_ROWS)),
            )
        return stored_df

    def read_report(self, name: str) -> list[dict]:
        """Return a report's records, or an empty list if it does not exist. A truncated last line is ignored."""
        *lines, _partial_line = self.storage.read_text(
            f"{self.root}/reports/{name}.json"
        ).split("\n")
        return [json.loads(line) for line in lines]

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a model with its preprocessing stages, overwriting any model with the same name."""
        model.write().overwrite().save(f"{self.root}/models/{name}")

    def load_model(self, name: str) -> PipelineModel:
        """Load a saved pipeline model, which can score rows without separate preprocessing."""
        return PipelineModel.load(f"{self.root}/models/{name}")

    def _apply(self, table: Table, df: DataFrame, new_manifest: Manifest) -> None:
        staging_table = self._pending(table)
        self._overwrite(staging_table, df)
        self.storage.write_text(
            self._manifest_file(staging_table), new_manifest.as_json()
        )
        self.finish_replacement(table)

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("parquet").options(
            path=self.folder(table), compression="snappy"
        )
        return writer.partitionBy(*table.partition_by)

    def _overwrite(
        self, table: Table, df: DataFrame, partitions: str = "static"
    ) -> None:
        with unsorted_writes(df.sparkSession):
            self._writer(table, df).mode("overwrite").option(
                "partitionOverwriteMode", partitions
            ).save()

    def _finished(self, table: Table) -> Manifest:
        manifest = self.manifest(table)
        if manifest is None:
            raise UnfinishedTableError(
                f"{table.full_name} is missing or half-written at {self.folder(table)}"
            )
        return manifest

    def _manifest_file(self, table: Table) -> str:
        return f"{self.folder(table)}/_manifest.json"

    @staticmethod
    def _pending(table: Table) -> Table:
        return Table("pending", table.full_name, table.partition_by)
