"""Warehouse layout: a root directory with a subdirectory for each category of table."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.constraints import enforce_constraints
from starmart.operators.keyed import first_per_key
from starmart.runtime import new_scratch_folder, apply_sql_defaults
from starmart.sinks.csv_export import CsvExport
from starmart.sinks.folders import Folder
from starmart.sinks.tables import Table
from starmart.star import TableSpec

SNAPSHOT_TABLE = "raw_counts"


class Warehouse:
    """A collection of tables stored under ``root``.

    ``star/`` holds dimension and fact tables, ``staging/`` the feed and intermediate tables, ``quarantine/``
    rejected rows and ``exports/`` CSV files. Streaming queries write their tables to ``live/`` and their
    checkpoints to ``streams/``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_sql_defaults(spark)
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the session's shared scratch storage."""
        return cls(spark, new_scratch_folder(spark))

    def table(self, name: str) -> Table:
        return self._open(f"star/{name}")

    def staging(self, name: str = SNAPSHOT_TABLE) -> Table:
        return self._open(f"staging/{name}")

    def live(self, name: str) -> Table:
        return self._open(f"live/{name}")

    def quarantine(self, name: str) -> Table:
        return self._open(f"quarantine/{name}")

    def export(self, name: str, schema: StructType) -> Table:
        relative_path = f"exports/{name}"
        return self._tables.setdefault(
            relative_path, CsvExport(self.spark, f"{self.root}/{relative_path}", schema)
        )

    def stream_folder(self, name: str) -> str:
        """Return a streaming query's checkpoint location, under the same root as its output tables."""
        return f"{self.root}/streams/{name}"

    def table_names(self) -> list[str]:
        """Return the names of the existing dimension and fact tables."""
        names = Folder(self.spark, f"{self.root}/star").names()
        return [name for name in names if self.table(name).exists()]

    def expired_folders(self) -> list[str]:
        """Return leftover directories of overwritten and dropped tables, for the storage retention job to delete."""
        zones = ("star", "staging", "quarantine", "exports", "live")
        paths = [
            f"{zone}/{name}"
            for zone in zones
            for name in Folder(self.spark, f"{self.root}/{zone}").names()
        ]
        tables = [self._open(path) for path in paths]
        tables += [
            table.inner(name) for table in tables for name in table.inner_names()
        ]
        return [folder for table in tables for folder in table.expired_folders()]

    def register_views(self) -> None:
        """Register the current snapshot of each dimension and fact table as a temp view of the same name."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec.name).read()

    def load(self, spec: TableSpec, df: DataFrame, tag: str = "") -> None:
        """Overwrite a table, matching columns by position. A constraint violation leaves the table unchanged."""
        self.table(spec.name).replace(enforce_constraints(df, spec), tag)

    def insert_ignore(
        self, spec: TableSpec, df: DataFrame, order: Sequence[str] | None = None
    ) -> None:
        """Insert rows, matching columns by position and skipping key conflicts. Create the table if needed.

        Existing rows take precedence, and incoming rows are deduplicated by key, keeping the first by ``order``.
        If the table has no key, every row is inserted.
        """
        table = self.table(spec.name)
        new_df = enforce_constraints(df, spec)
        if spec.key:
            new_df = first_per_key(new_df, spec.key, order)
            if table.exists():
                new_df = new_df.join(table.read(), list(spec.key), "left_anti").select(
                    *spec.columns
                )
        table.append(new_df)

    def _open(self, relative_path: str) -> Table:
        if relative_path not in self._tables:
            self._tables.setdefault(
                relative_path, Table(self.spark, f"{self.root}/{relative_path}")
            )
        return self._tables[relative_path]
