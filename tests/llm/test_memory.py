"""Test that per-task memory usage stays bounded. All texts are synthetic."""

import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import tokens
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import settings

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_tokenizer_peak_memory_does_not_grow_with_batch_size(spark, monkeypatch):
    docs_df = make_documents(spark, ["a"])
    text = prose(random.Random(1), 4000)
    monkeypatch.setattr(type(docs_df), "mapInArrow", lambda df, func, schema: func)
    tokenize_batches = tokens.tokenize_into_pieces(docs_df, tokens.tokenizer_path(), 2)

    def measure_peak_bytes(num_docs: int) -> int:
        batch = pa.record_batch({"doc_id": range(num_docs), "text": [text] * num_docs})
        tracemalloc.start()
        try:
            assert (
                sum(
                    len(pieces["doc_id"].unique())
                    for pieces in tokenize_batches([batch])
                )
                == num_docs
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(1500) < 1.2 * measure_peak_bytes(300)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_stay_correct_across_cache_hits_and_evictions(monkeypatch, name):
    monkeypatch.setattr(tokens, "_KNOWN_BYTES", 20_000)
    encoder = tokens._CachingEncoder(
        Path(tokens.tokenizer_path(name)).read_text(encoding="utf-8")
    )
    rng, cache_sizes = random.Random(2), []
    batches = [[prose(rng, 50) for _ in range(4)] for _ in range(20)]
    for texts in [[None], batches[0], *batches, [""], EDGE_CASE_TEXTS, batches[0]]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected
        cache_sizes.append(len(encoder.known))
    assert 0 < cache_sizes[1] == cache_sizes[2] == cache_sizes[-1] < cache_sizes[3]


@pytest.mark.parametrize(("chosen", "mebibytes"), [(None, 4), ("1m", 1)])
def test_pipeline_defaults_to_small_arrow_batches_and_respects_configured_size(
    spark, chosen, mebibytes
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(2000, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), 10_000, "ba de ")
    )
    with settings(spark, {BATCH_SETTING: chosen or "64m"}):
        if chosen is None:
            spark.conf.unset(BATCH_SETTING)
        corpus_pipeline.pack(spark, make_documents(spark, ["a b c"]), "")
        max_batch_bytes = (
            texts_df.mapInArrow(get_batch_sizes, "size long")
            .agg(F.max("size"))
            .first()[0]
        )
    assert max_batch_bytes == pytest.approx(mebibytes << 20, rel=0.05)
