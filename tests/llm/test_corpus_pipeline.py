"""The whole pipeline over the smallest tables, and over odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from fxpanes.llm.bpe_codec import codec, vocabulary_path


def test_stages_keep_clean_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    tokens = corpus_pipeline.run(spark, small_tables)
    assert tokens.columns == ["doc_id", "n_tokens", "ids"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = {r.doc_id: codec(vocabulary_path()).decode(np.frombuffer(r.ids, "<u4")) for r in tokens.collect()}
    assert 100 < len(kept) < len(texts) and len(set(kept.values())) == len(kept)
    assert sum(kept[i] == texts[i] for i in kept) > 0.9 * len(kept)


def test_odd_rows_pass_every_stage(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").limit(60).withColumn("row", F.lit(1))
    null = spark.range(3).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema))
    docs = docs.union(docs.limit(5)).union(null)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small_tables)
        assert result.columns == docs.columns and result.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), small_tables).count() == 0, name
    assert corpus_pipeline.encode_texts(spark, docs, small_tables).count() == docs.count()
