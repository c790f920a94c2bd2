"""Bounded samples of labelled documents for training on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text, label`` of up to ``rows`` labelled documents, chosen by a hash of their ids."""
    known = labels.select(F.col("doc_id").cast("bigint"), F.col(label).cast("int").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")  # at most ``rows`` rows are sent
