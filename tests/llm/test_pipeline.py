"""The corpus pipeline end to end on the small tables."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_columns_and_drop_copies(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] < counts[0]
    encoded = corpus_pipeline.run(spark, sf0001)
    assert encoded.columns == ["doc_id", "ids", "decoded"] and encoded.select("doc_id").distinct().count() <= counts[-1]
