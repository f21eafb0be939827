"""Tables in shared storage with atomic writes.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job loses the
table. To avoid this, every load is written to a new numbered directory::

    monthly_district/
        00000001.full.3f9c01aa/_SUCCESS
        00000002.append.77b2e0c4.batch-7/_SUCCESS
        00000003.full.c01d55e2/               <- failed or still running, and ignored

A load is committed once Spark writes its ``_SUCCESS`` marker. The current snapshot consists of the latest
committed ``full`` load and the loads committed after it. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.reshape import empty_dataframe
from starmart.sinks.folders import Folder

# Load types. The first three reset the table, superseding all earlier loads.
_FULL = "full"
_PARTITIONED = "divided"
_DROPPED = "dropped"
_APPEND = "append"
_PARTITION_OVERWRITE = "parts"

_TAG_PATTERN = re.compile(r"[\w-]*", re.ASCII)
_LOAD_NAME_PATTERN = re.compile(r"\d{8}\.\w+\.\w+(\.[\w-]+)?", re.ASCII)

# Load directories created by this run, across all Table instances. No other directory is ever deleted.
_created_in_this_run: set[str] = set()


class _Load(NamedTuple):
    number: str
    kind: str
    token: str
    tag: str = ""

    @property
    def name(self) -> str:
        return ".".join(self).rstrip(".")


class Table:
    """A Parquet table at ``path``.

    A write may include a ``tag`` that identifies the unit of work, such as a streaming micro-batch. The tag is
    committed atomically with the data, so a restarted job can use :meth:`has_load` to skip completed work.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schemas: dict[_Load, StructType | None] = {}
        self._complete: set[_Load] = set()

    def exists(self) -> bool:
        return bool(self._current_loads())

    def inner(self, name: str) -> "Table":
        """Return an independent table nested in a subdirectory of this one."""
        return Table(self.spark, self._folder / name)

    def inner_names(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if not _LOAD_NAME_PATTERN.fullmatch(name)
        ]

    def has_load(self, tag: str) -> bool:
        """Return whether the current snapshot includes a load with this tag."""
        return any(load.tag == tag for load in self._current_loads())

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories of the current snapshot, optionally limited to ``partitions``."""
        return self._data_folders(self._current_loads(), partitions)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later loads are not visible in the returned DataFrame."""
        loads = self._current_loads()
        if not loads:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        schema = self._schemas.get(loads[0]) or self._stored_schema(
            self._folder / loads[0].name
        )
        paths = self._data_folders(loads, partitions)
        return (
            self._reader().schema(schema).load(paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(self._new_load(_FULL, tag, df.schema), self._writer(df))

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df`` without modifying existing files."""
        self._write(self._new_load(_APPEND, tag, df.schema), self._writer(df))

    def append_missing(self, df: DataFrame) -> None:
        """Append only the rows of ``df`` that are not already in the table, so that reruns are idempotent."""
        self.append(df.exceptAll(self.read()) if self.exists() else df)

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from ``df``. If the table already exists, ``df`` is not evaluated."""
        if not self.exists():
            self.replace(df)

    def replace_parts(
        self, df: DataFrame, column: str, partitions: Collection[str] | None = None
    ) -> None:
        """Write ``df`` partitioned by ``column``, overwriting ``partitions`` or, by default, the whole table.

        Partition values become directory names and must be path-safe, such as ``2024-03``; they are not read back.
        A listed partition with no rows in ``df`` is emptied, and the other partitions keep their files.
        """
        load = self._new_load(
            _PARTITIONED if partitions is None else _PARTITION_OVERWRITE,
            "",
            df.drop(column).schema,
        )
        for partition in partitions or ():
            self._folder.make_folder(f"{load.name}/part={partition}")
        self._write(
            load,
            self._writer(df.withColumnRenamed(column, "part"))
            .partitionBy("part")
            .mode("append"),
        )

    def drop(self) -> None:
        """Drop the table if it exists, and :meth:`prune` its data."""
        if self.exists():
            self._folder.make_empty_file(
                f"{self._new_load(_DROPPED, '', None).name}/_SUCCESS"
            )
            self.prune()

    def prune(self) -> None:
        """Delete the expired loads written by this run.

        Directories written by other runs may still have readers and are left to the operator's
        retention policy; :meth:`expired_folders` lists them.
        """
        for load in self._expired_loads():
            if self._folder / load.name in _created_in_this_run:
                self._folder.remove(load.name)
                _created_in_this_run.discard(self._folder / load.name)
                self._schemas.pop(load, None)

    def expired_folders(self) -> list[str]:
        """Return the directories of overwritten or dropped loads, and of failed loads that have been superseded."""
        return [self._folder / load.name for load in self._expired_loads()]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet").option("recursiveFileLookup", True)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _stored_schema(self, path: str) -> StructType:
        return self._reader().load(path).schema

    def _write(self, load: _Load, writer: DataFrameWriter) -> None:
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            self._folder / load.name
        )

    def _new_load(self, kind: str, tag: str, schema: StructType | None) -> _Load:
        if not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        next_number = (
            max((int(load.number) for load in self._complete_loads()), default=0) + 1
        )
        load = _Load(f"{next_number:08d}", kind, uuid.uuid4().hex[:8], tag)
        self._schemas[load] = schema
        _created_in_this_run.add(self._folder / load.name)
        return load

    def _all_loads(self) -> list[_Load]:
        return [
            _Load(*name.split("."))
            for name in self._folder.names()
            if _LOAD_NAME_PATTERN.fullmatch(name)
        ]

    def _complete_loads(self) -> list[_Load]:
        # Commits are final, so cache them to avoid rechecking _SUCCESS markers in long-running streams.
        self._complete = {
            load
            for load in self._all_loads()
            if load in self._complete or self._folder.has(f"{load.name}/_SUCCESS")
        }
        return sorted(self._complete)

    def _current_loads(self) -> list[_Load]:
        loads = self._complete_loads()
        return [
            load for load in loads[_last_reset_index(loads) :] if load.kind != _DROPPED
        ]

    def _expired_loads(self) -> list[_Load]:
        committed_loads = self._complete_loads()
        active_loads = set(committed_loads[_last_reset_index(committed_loads) :])
        latest_number = committed_loads[-1].number if committed_loads else ""
        return [
            load
            for load in self._all_loads()
            if load.number <= latest_number and load not in active_loads
        ]

    def _data_folders(
        self, loads: list[_Load], partitions: Collection[str] | None
    ) -> list[str]:
        latest_paths = {}
        for load in loads:
            if load.kind in (_PARTITIONED, _PARTITION_OVERWRITE):
                partition_dirs = [
                    name
                    for name in self._folder.names(load.name)
                    if name.startswith("part=")
                ]
                latest_paths |= {
                    name.removeprefix("part="): f"{load.name}/{name}"
                    for name in partition_dirs
                }
            elif partitions is None:
                latest_paths[load.name] = load.name
            else:
                raise ValueError(
                    f"the table at {self._folder.path} is not divided into parts"
                )
        return [
            self._folder / path
            for key, path in latest_paths.items()
            if partitions is None or key in partitions
        ]


def _last_reset_index(loads: list[_Load]) -> int:
    return max(
        (
            index
            for index, load in enumerate(loads)
            if load.kind in (_FULL, _PARTITIONED, _DROPPED)
        ),
        default=0,
    )
