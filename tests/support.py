"""Test helpers for building small input tables and comparing results with DuckDB."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.feed import COUNT_COLUMNS
from starmart.sinks.tables import Table
from starmart.sources.api import SERVICE_KEYS
from starmart.sources.datasets import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Spark settings that spread even a small table across many shuffle partitions.
MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_report(
    tanggal: str | None = "2024-03-01",
    kode_kab: int | None = 101,
    kode_prov: int | None = 1,
    **overrides,
) -> dict:
    """Build a feed row with counts defaulting to 0."""
    location = {
        "kode_kab": kode_kab,
        "kode_prov": kode_prov,
        "nama_kab": f"District {kode_kab}",
        "nama_prov": "North",
    }
    return dict.fromkeys(COUNT_COLUMNS, 0) | location | {"tanggal": tanggal} | overrides


def update(update_id: int, received_at: str, *key, **overrides) -> dict:
    return {
        "update_id": update_id,
        "received_at": datetime.fromisoformat(received_at),
    } | make_report(*key, **overrides)


def make_response(
    response_id: int,
    body: str | None,
    status_code: int | None = 200,
    url: str = "",
    fetched_at: str = "2024-03-02",
) -> dict:
    """Build a landed API response row. The URL defaults to one derived from ``response_id``."""
    return {
        "response_id": response_id,
        "url": url or f"https://counts.example.invalid/{response_id}",
        "fetched_at": datetime.fromisoformat(fetched_at),
        "status_code": status_code,
        "body": body,
    }


def make_response_body(*records) -> str:
    """Build a JSON response body, mapping feed columns to API field names and leaving anything else unchanged."""
    content = [
        (
            {SERVICE_KEYS.get(key, key): value for key, value in record.items()}
            if isinstance(record, dict)
            else record
        )
        for record in records
    ]
    return json.dumps({"message": "ok", "data": {"content": content}})


def make_csv_file(file_id: int, *lines: str, end: str = "\n") -> dict:
    return {
        "file_id": file_id,
        "file_name": f"counts_{file_id}.csv",
        "csv_text": end.join(lines),
    }


def mutate_text(text: str, alphabet: str) -> list[str]:
    """Return every single-character substitution, insertion and deletion of ``text``, plus all its prefixes."""
    edits = [
        text[:i] + replacement + text[i + num_deleted :]
        for i in range(len(text) + 1)
        for replacement in ["", *alphabet]
        for num_deleted in (0, 1)
    ]
    return edits + [text[:length] for length in range(len(text))]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the input table ``table_name``."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def make_dataframe(
    spark: SparkSession, rows: list[dict], table_name: str = "staged_counts"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_input_file(folder: Path, table_name: str, rows: list[dict]) -> str:
    """Write ``rows`` to a new Parquet file in ``folder`` using the schema of the input table ``table_name``."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_file_mtimes(table: Table) -> dict[str, int]:
    """Return the modification time of each of the table's data files."""
    return {
        str(file): file.stat().st_mtime_ns
        for folder in table.folders()
        for file in Path(folder).glob("part-*")
    }


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class Shuffle(NamedTuple):
    columns: list[str]
    rows: int
    partitions: int


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute ``df`` and return the columns and metrics of each shuffle since its last checkpoint."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(index) for index in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(
                Shuffle(
                    list(node.schema().fieldNames()), row_count, node.numPartitions()
                )
            )
    return shuffles


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that column names, types and rows match DuckDB's, ignoring row order. Floats have a 1e-9 tolerance."""
    actual, expected = df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_columns])
        for table in (actual, expected)
    )
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        actual_counts, expected_counts = (
            Counter(zip(*table.select(exact_columns).to_pydict().values()))
            for table in (actual, expected)
        )
        raise AssertionError(
            f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
        )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )
