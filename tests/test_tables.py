"""Tests that table writes are atomic and never delete files written by another run."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import LongType

from starmart.sinks.tables import Table
from starmart.star import PROVINCE, Field, TableSpec
from tests.support import get_file_mtimes, rows_of


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path))


def test_replace_and_append_persist_across_runs(spark, table, tmp_path):
    table.replace(spark.range(5))
    table.replace(table.read().filter("id < 2"))
    table.append(spark.range(1), tag="late")
    reopened = Table(spark, str(tmp_path))
    assert rows_of(reopened.read()) == [(0,), (0,), (1,)]
    assert reopened.has_load("late") and not reopened.has_load("other")


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_partial_write_failure_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        write(
            table,
            spark.range(80, numPartitions=16).selectExpr(
                "IF(id = 79, raise_error('lost'), id) AS id"
            ),
            "try",
        )
    assert rows_of(table.read()) == [(0,), (1,)]
    assert not table.has_load("try") and table.expired_folders() == []
    table.append(spark.range(1))
    assert [folder.rpartition(".")[2] for folder in table.expired_folders()] == ["try"]


def test_create_if_absent_does_not_evaluate_input_when_table_exists(spark, table):
    table.create_if_absent(spark.range(1))
    table.create_if_absent(
        spark.range(1).selectExpr("bigint(raise_error('computed')) AS id")
    )
    assert rows_of(table.read()) == [(0,)]


def test_drop_deletes_only_files_written_by_current_run(spark, table, tmp_path):
    previous_run_path = tmp_path / "00000001.full.0a1b2c3d"
    spark.range(1).write.parquet(str(previous_run_path))
    (tmp_path / "notes.txt").write_text("not a load")
    table.append(spark.range(1))
    previous_run_folder, current_run_folder = table.folders()
    Table(spark, str(tmp_path)).drop()
    assert not table.exists() and not Path(current_run_folder).exists()
    assert Path(previous_run_folder).exists() and (tmp_path / "notes.txt").exists()
    assert table.expired_folders() == [previous_run_folder]
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_parts_overwrites_or_clears_only_target_partitions(
    spark, table, tmp_path
):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "n int, label string")
    table.replace_parts(df, "label")
    unaffected_folders = table.folders(["c"])
    table.replace_parts(
        spark.createDataFrame([(10, "a"), (40, "d")], df.schema),
        "label",
        ["a", "b", "d"],
    )
    assert rows_of(Table(spark, str(tmp_path)).read()) == [(3,), (10,), (40,)]
    assert rows_of(table.read(["a", "b", "unknown"])) == [(10,)]
    assert table.folders(["c"]) == unaffected_folders


def test_table_path_supports_special_characters(spark, tmp_path):
    table = Table(spark, str(tmp_path / "counts, 2024 é"))
    table.replace(spark.range(1))
    table.append(spark.range(1))
    assert table.read().count() == 2


def test_rejects_path_traversal_in_tag(spark, table):
    with pytest.raises(ValueError, match="tag"):
        table.replace(spark.range(1), tag="../elsewhere")


@pytest.mark.parametrize(
    "row, reason",
    [
        ((None, "A"), "null_key"),
        ((2, None), "null_name"),
        ((2, "x" * 256), "name_too_long"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(spark, warehouse, row, reason):
    warehouse.load(
        PROVINCE.table, spark.createDataFrame([(1, "North")], "code int, name string")
    )
    with pytest.raises(PySparkException, match=f"cannot load province_table: {reason}"):
        warehouse.load(
            PROVINCE.table,
            spark.createDataFrame([(3, "East"), row], "code int, name string"),
        )
    assert rows_of(warehouse.read(PROVINCE.table)) == [(1, "North")]
    assert warehouse.read(PROVINCE.table).schema == PROVINCE.table.schema


def test_insert_ignore_preserves_existing_rows_and_files(spark, warehouse):
    warehouse.insert_ignore(PROVINCE.table, spark.createDataFrame([(1, "Stored")]))
    mtimes_before = get_file_mtimes(warehouse.table(PROVINCE.table.name))
    warehouse.insert_ignore(
        PROVINCE.table,
        spark.createDataFrame([(1, "Other"), (2, "Second"), (2, "First")]),
    )
    assert rows_of(warehouse.read(PROVINCE.table)) == [(1, "Stored"), (2, "First")]
    assert (
        mtimes_before.items()
        <= get_file_mtimes(warehouse.table(PROVINCE.table.name)).items()
    )


def test_insert_ignore_appends_all_rows_when_table_has_no_key(spark, warehouse):
    log_spec = TableSpec("log", (Field("n", LongType()),))
    warehouse.insert_ignore(log_spec, spark.range(1))
    warehouse.insert_ignore(log_spec, spark.range(1))
    warehouse.register_views()
    assert rows_of(spark.sql("SELECT n FROM log")) == [(0,), (0,)]
