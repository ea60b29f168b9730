"""The five stages over stored documents, each on what the one before kept."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumns({name: docs.doc_id for name in ("_id", "_source", "_block", "_word1", "copies")})
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        counts.append(docs.count())
        assert name == "packing" or docs.columns == before
    everything, good, unique, clean, mixed, packed = counts
    assert everything > good > unique == clean < mixed <= packed


def test_mixing_keeps_documents_without_id_or_source(spark):
    texts = [(i if i % 3 else None, "word " * (5 + i % 7), f"s{i % 2}" if i % 5 else None) for i in range(300)]
    docs = spark.createDataFrame([*texts, (None, " ", "s0"), (None, None, None), (900, "", "s1")], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert any(row.doc_id is None for row in rows) and any(row.source is None for row in rows)
    assert all((row.text or "").strip() for row in rows)
    assert len(rows) > 300
