"""Tests for the query plan properties that let jobs scale to a large, skewed feed."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from starmart import runtime
from starmart.operators.facts import fact_totals
from starmart.operators.keyed import first_per_key, join_lookup, top_per_key
from starmart.plans import handoff, ingest
from starmart.sources import api
from starmart.sources.csv_files import parse_record_lines
from starmart.sources.datasets import read_dataset
from starmart.star import MONTHLY_PROVINCE
from tests.support import make_csv_file, final_plan, make_dataframe, settings

# Thresholds that make a few megabytes behave like a table that is too large to broadcast.
SMALL_CLUSTER = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(300_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_joining_hot_key_to_its_own_aggregate_uses_skew_join(spark, skewed, how):
    with settings(spark, SMALL_CLUSTER):
        joined_df = join_lookup(skewed, skewed.groupBy("k").count(), ["k"], how)
        assert "skew=true" in final_plan(
            joined_df.agg(F.max(F.hash(*joined_df.columns)))
        )


def test_hot_keys_are_reduced_before_shuffle(skewed):
    top_plan = final_plan(
        top_per_key(skewed, ["k"], [F.col("v")], 3, "n").agg(F.max("v"))
    )
    assert "Partial" in top_plan.partition("Exchange hashpartitioning")[2]
    first_plan = final_plan(first_per_key(skewed, ["k"]).agg(F.max("v")))
    assert "partial_min_by" in first_plan.partition("Exchange hashpartitioning")[2]


def test_fact_totals_prunes_columns_and_aggregates_before_unpivot(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(
            fact_totals(
                read_dataset(spark, sample_dir, "staged_counts"), MONTHLY_PROVINCE
            )
        )
    assert plan.count("Exchange") == 1 and plan.index("Generate stack") < plan.index(
        "Exchange"
    )
    assert "PushedFilters: [IsNotNull(kode_prov)]" in plan and "nama_kab" not in plan
    assert plan.count("try_cast(tanggal") == 1 and "Python" not in plan


def test_filters_do_not_reparse_response_body(spark, sample_dir):
    usable_df = api.filter_usable_responses(
        api.decode_responses(read_dataset(spark, sample_dir, "api_responses"))
    )
    operators = final_plan(
        api.flatten_records(usable_df).selectExpr(*api.feed_columns())
    ).splitlines()
    assert sum('{"parts"' in operator for operator in operators) == 1


def test_loads_do_not_cache_records_or_lines(spark, sample_dir, warehouse, monkeypatch):
    responses_df = read_dataset(spark, sample_dir, "api_responses")
    checkpoint = DataFrame.checkpoint
    checkpointed_columns = set()
    monkeypatch.setattr(DataFrame, "persist", pytest.fail)
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: checkpointed_columns.update(df.columns) or checkpoint(df),
    )
    ingest.stage_responses(responses_df, warehouse)
    handoff.load_files_strict(read_dataset(spark, sample_dir, "csv_files"), warehouse)
    assert checkpointed_columns == {*responses_df.columns, "outcome"}


def test_large_file_is_parsed_in_parallel(spark):
    lines_df = parse_record_lines(
        make_dataframe(
            spark, [make_csv_file(1, "kode_kab", *map(str, range(60_000)))], "csv_files"
        )
    )
    partition_sizes = [
        size for _, size in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_scratch_folder_is_under_session_checkpoint_dir():
    assert runtime.new_scratch_folder(
        fake_cluster_session("hdfs://shared/work/")
    ).startswith("hdfs://shared/work/starmart-")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(fake_cluster_session(None))


def test_session_config_overrides_sql_defaults(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "8m"}):
        assert (
            runtime.apply_sql_defaults(spark).conf.get(
                "spark.sql.files.openCostInBytes"
            )
            == "8m"
        )


def fake_cluster_session(checkpoint_dir: str | None):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )
