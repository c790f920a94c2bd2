"""Gradients are right, held-out toxic documents are found, odd texts get scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fxpanes.llm.toxicity_network import RUNS, Network, gathered, trained, with_toxicity


def test_gradients_equal_differences():
    draw = np.random.default_rng(1)
    network = Network()
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    x, real = gathered(draw.normal(size=(90, len(RUNS) + 1)), np.array([0, 40, 60]), np.array([32, 60, 90]))
    toxic = np.array([1, 0, 1])
    loss = lambda: np.log1p(np.exp(-(2 * toxic - 1) * network._forward(x, real))).mean()
    slopes = network.gradients(x, real, toxic)
    for name, weights in network.weights.items():
        place = tuple(draw.integers(size) for size in weights.shape)
        kept, losses = weights[place], []
        for change in (0.01, -0.01):
            weights[place] = kept + change
            losses.append(loss())
        weights[place] = kept
        assert abs((losses[0] - losses[1]) / 0.02 - slopes[name][place]) < 1e-4


def test_held_out_documents(spark, tables_root):
    folder = tables_root / "sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held = F.col("doc_id") % 3 == 0
    scored = with_toxicity(docs, trained(docs, labels.filter(~held)))
    rows = scored.join(labels.filter(held), "doc_id").select("toxicity", "toxic").collect()
    caught = [r.toxicity >= 0.7 for r in rows if r.toxic]
    flagged = [r.toxicity >= 0.7 for r in rows if not r.toxic]
    assert len(caught) > 50 and sum(caught) / len(caught) > 0.9 and sum(flagged) / len(flagged) < 0.02


def test_odd_rows(spark):
    # Made-up sentences in which one invented insult marks the toxic ones.
    calm = "the river ran past the old mill and the children sang a song number {}"
    rows = [(i, calm.format(i) + (" you zorgwit" if i % 2 else "")) for i in range(80)]
    odd = [(100, None), (101, ""), (102, " .. "), (103, "x" * 300_000), (104, calm * 900 + " ZORGWITS!"), (1, rows[1][1])]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows + odd], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(61, None), (999, 1)], "doc_id long, toxic int")
    result = with_toxicity(docs, trained(docs, labels))
    scores = {r.doc_id: r.toxicity for r in result.collect()}
    assert result.columns == docs.columns and result.count() == docs.count()
    assert all((scores[i] >= 0.7) == (i % 2 == 1) for i in range(60, 80))
    assert scores[104] >= 0.7 and max(scores[i] for i in (100, 101, 102)) < 0.1
    assert with_toxicity(docs, trained(docs, labels.limit(0))).count() == docs.count()
    assert with_toxicity(docs.limit(0), trained(docs, labels)).count() == 0
