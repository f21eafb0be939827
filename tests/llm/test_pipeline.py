"""Test that each corpus pipeline stage drops exactly the documents it targets. All texts are synthetic."""

import random

import corpus_pipeline
from starmart.llm.tables import read_table
from starmart.runtime import write_and_reload
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import rows_of

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def write_folder(
    spark, data_dir, documents: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    with_conflicting_columns(
        table(spark, documents, DOCUMENTS_SCHEMA), "score kept"
    ).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    table(spark, items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = random.Random(9)
    clean_texts = [prose(rng, rng.randint(60, 200)) for _ in range(120)] + [
        prose(rng, 3000)
    ]
    benchmark_text = prose(rng, 30)
    texts_by_category = {
        "clean": clean_texts,
        "toxicity": [f"{prose(rng, 70)} idiot {prose(rng, 30)}" for _ in range(30)],
        "quality": [f"{prose(rng, 3)} | " * 40 for _ in range(30)],
        "near_duplicates": [
            clean_texts[0],
            clean_texts[1].replace(" ", "  ", 1),
            f"{clean_texts[2]} more",
        ],
        "decontamination": [f"{prose(rng, 80)} {benchmark_text}"],
    }
    rows = list(
        enumerate(
            (category, text)
            for category, texts in texts_by_category.items()
            for text in texts
        )
    )
    documents = [
        (doc_id, text, rng.choice(["en", None]), rng.choice(["a", "b", None]))
        for doc_id, (_, text) in rows
    ]
    labels = [
        (doc_id, int(category != "quality"), int(category == "toxicity"))
        for doc_id, (category, _) in rows
        if doc_id % 4
    ]
    data_dir = write_folder(
        spark, tmp_path, documents + documents[:1], labels, [(1, benchmark_text)]
    )

    docs_df, remaining = read_table(spark, data_dir, "documents"), set(
        texts_by_category
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = write_and_reload(stage(spark, docs_df, data_dir))
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df, remaining = result_df, remaining - {name}
        assert set(rows_of(docs_df, "doc_id")) == {
            (doc_id,) for doc_id, (category, _) in rows if category in remaining
        }, name
    assert docs_df.filter("piece = 0").count() == len(clean_texts)


def test_null_and_empty_documents_pass_without_labels_or_benchmark(spark, tmp_path):
    data_dir = write_folder(
        spark, tmp_path, [(1, None, None, None), (2, "", "", "")], [], []
    )
    assert rows_of(
        corpus_pipeline.run(spark, data_dir), "doc_id", "length", "sequence_id"
    ) == [(1, 1, 0), (2, 1, 0)]
