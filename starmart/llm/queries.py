"""Queries that run each corpus operator over its full input table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.archive_reader import read_records, resolve_revisits
from starmart.llm.archive_writer import write_packages
from starmart.llm.decontamination import find_overlaps
from starmart.llm.extraction import fit_extractor, main_text
from starmart.llm.impact_search import build_index, quantize_embeddings, search_top_k
from starmart.llm.language_model import fit_and_score
from starmart.llm.layouts import generate_synthetic_pages
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.packing import pack_pieces
from starmart.llm.quality import fit_quality, score_quality
from starmart.llm.tables import read_table
from starmart.llm.tokens import tokenize_into_pieces, tokenizer_path
from starmart.llm.toxicity import fit_toxicity, toxicity_score
from starmart.llm.urls import (
    UrlRule,
    fit_url_model,
    classify_urls,
    generate_synthetic_urls,
)
from starmart.runtime import new_scratch_folder, write_and_reload

SEQUENCE_TOKENS, END_ID = 1024, 2

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    text = main_text("html", fit_extractor(generate_synthetic_pages(spark))).alias(
        "text"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", text)
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and hidden Markov models, holding out 1 of 7 folds."""
    _, scores = fit_and_score(
        read_table(spark, data_dir, "documents"), held_out=_assign_fold(7) == 2
    )
    return scores


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the matching item ids."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity and flag the one to keep in each group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def sequence_layout(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents. Each piece's token ids are replaced by a checksum to avoid shuffling them."""
    pieces = tokenize_into_pieces(documents, tokenizer_path(), END_ID, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether to keep it.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path, since sites
    commonly have a section per language.
    """
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, model, host="source", path="lang")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, with a fifth of the labels held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity_score("text", model).alias("score"),
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a model trained on synthetic URLs."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        fit_url_model(generate_synthetic_urls(spark)),
        URL_RULES,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the packages back and summarize each page's record.

    Sizes and digests describe the bytes read back. A revisit record reports those of its original response.
    """
    packages = write_packages(
        read_table(spark, data_dir, "pages"),
        new_scratch_folder(spark),
        datetime.now(UTC),
    )
    page_id = F.col("headers")["warc-page-id"].cast("bigint")
    payload_columns = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.col("payload_sha1"),
    }
    records = read_records(packages).withColumns(
        {"page_id": page_id, **payload_columns}
    )
    summaries = write_and_reload(
        records.select(
            "record_id", "record_type", "refers_to", "page_id", *payload_columns
        )
    )
    return resolve_revisits(summaries, "page_id", *payload_columns).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return search_top_k(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def cross_check_sql(name: str) -> str:
    """Load the DuckDB SQL that independently computes the result of query ``name`` from the same tables."""
    return (resources.files("starmart.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id, so that any tool can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
