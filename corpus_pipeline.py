"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels and
the benchmark. The four filter stages return the retained documents with all their columns. The last stage
returns the position of each document chunk in the packed sequences.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.quality import drop_low_quality, fit_quality
from starmart.llm.queries import sequence_layout
from starmart.llm.tables import in_small_batches, read_table
from starmart.llm.toxicity import drop_toxic, fit_toxicity
from starmart.runtime import build_session, write_and_reload


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        in_small_batches(docs), fit_toxicity(*_load_labelled_documents(spark, sf_dir))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being low quality exceeds 0.5.

    The prediction uses the document's text and the other documents with the same source and language.
    """
    return drop_low_quality(
        in_small_batches(docs),
        fit_quality(*_load_labelled_documents(spark, sf_dir)),
        host="source",
        path="lang",
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking pairs with five-word shingle similarity >= 0.8."""
    return drop_near_duplicates(in_small_batches(docs), percent=80, shingle_words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        in_small_batches(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into as few sequences as possible."""
    return sequence_layout(in_small_batches(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir))
    return docs


def _load_labelled_documents(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the original documents and labels for training, including documents dropped by earlier stages."""
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a folder's documents."
    )
    parser.add_argument("data")
    parser.add_argument("output")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
