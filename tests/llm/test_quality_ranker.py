"""The ranking separates held-out documents and copes with odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fxpanes.llm.quality_ranker import trained, with_quality


def test_held_out_accuracy(spark, tables_root):
    folder = tables_root / "sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("lang", "source")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    held = F.col("doc_id") % 3 == 0
    scored = with_quality(docs, trained(docs, labels.filter(~held)))
    rows = scored.join(labels.filter(held), "doc_id").select("score", "quality").collect()
    right = [(r.score >= 0.5) == (r.quality == 1) for r in rows]
    assert len(rows) > 100 and sum(right) / len(right) > 0.97


def test_odd_rows(spark):
    rng = random.Random(0)
    prose = lambda: " ".join(rng.choice(["the", "river", "ran", "quietly", "past", "old", "mills"]) for _ in range(40)) + "."
    rows = [(i, prose() if i % 2 else prose().upper().replace(" ", "!! ## ")) for i in range(60)]
    odd = [(100, None), (101, ""), (102, " "), (103, "x" * 300_000), (104, "\x00"), (1, rows[1][1]), (None, "a b")]
    docs = spark.createDataFrame([(i, t, 5.0) for i, t in rows + odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2, 3) for i in range(40)] + [(41, None, 0), (999, 1, 0)], "doc_id long, quality int, text int")
    result = with_quality(docs, trained(docs, labels))
    assert result.columns == docs.columns
    scores = {r.doc_id: r.score for r in result.collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and result.count() == docs.count()
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(40, 60))
    assert scores[100] == scores[101]
    assert with_quality(docs, trained(docs, labels.limit(0))).count() == docs.count()
    assert with_quality(docs.limit(0), trained(docs, labels)).count() == 0
