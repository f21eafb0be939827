"""DataFrame helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import sieve
from starmart.llm.text import BLOCK_BYTES
from starmart.runtime import write_and_reload, apply_sql_defaults
from starmart.sources.datasets import dataset_path

# With a few numeric columns, this many rows take tens of megabytes as a hash table.
BROADCAST_ROWS = 500_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return apply_sql_defaults(spark).read.parquet(dataset_path(data_dir, name))


def in_small_batches(rows: DataFrame) -> DataFrame:
    """Limit Arrow batches to two text blocks in the session of ``rows``, unless a limit is already configured.

    Each task holds several copies of its batch off-heap. The setting is not restored, since ``rows`` is lazy.
    """
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, 2 * BLOCK_BYTES)
    return rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize narrow, fixed-size rows and add a broadcast hint if there are at most ``BROADCAST_ROWS``.

    A wide table joined to them then avoids a shuffle. Above the threshold, both sides are shuffled.
    """
    rows = write_and_reload(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def join_with_minimal_shuffle(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to a ``lookup`` table of narrow, fixed-size rows, shuffling as few wide rows as possible.

    ``how`` is inner, left, left_semi or left_anti, and the columns of ``rows`` come first. A small lookup table
    is broadcast. For a larger one, only the rows that pass a bounded Bloom filter of its keys are shuffled. All
    rows are shuffled only if the keys would saturate that filter. The result is the same in each case.
    """
    lookup = write_and_reload(lookup)
    lookup_count = lookup.count()

    def join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, left[key] == right[key], how).select(
            left["*"], *(right[name] for name in lookup_columns)
        )

    lookup_columns = lookup.drop(key).columns if how in ("inner", "left") else []
    if lookup_count <= BROADCAST_ROWS:
        return join_on_key(rows, F.broadcast(lookup))
    if lookup_count > sieve.MOST_KEYS:
        return join_on_key(rows, lookup)
    candidates, unmatched = sieve.split_by_bloom_filter(rows, lookup, key, lookup_count)
    if how in ("inner", "left_semi"):
        return join_on_key(candidates, lookup)
    return join_on_key(candidates, lookup).union(
        unmatched.select("*", *(F.lit(None) for _ in lookup_columns))
    )


def collect_most_frequent(counts: DataFrame, key: str, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows of a materialized table by ``count``, breaking ties by ascending ``key``.

    Rows are pre-filtered by a minimum count taken from a histogram. Otherwise every task would send ``limit``
    rows to a single task.
    """
    histogram = counts.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count"), F.count("*")
    )
    min_count, cumulative_rows = 0, 0
    for _, min_count, bucket_size in sorted(histogram.collect(), reverse=True):
        cumulative_rows += bucket_size
        if cumulative_rows >= limit:
            break
    return (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), key)
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` (0 or 1) for at most ``max_rows`` labelled documents, sampled by id hash.

    Null labels are skipped. Texts are deduplicated, keeping the highest label when labels conflict.
    """
    valid_labels = labels.filter(F.col(label).isNotNull()).select(
        "doc_id", (F.col(label).cast("int") > 0).alias("label")
    )
    # Downsample to about twice the sample size first, so a large label table is not sent to the single limit task.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = (
        valid_labels.filter(sample_key * valid_labels.count() <= 2 * max_rows + 100)
        .orderBy(sample_key, "label")
        .limit(max_rows)
    )
    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("text").agg(F.max("label").cast("int").alias("label"))
