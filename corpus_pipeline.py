"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes the session, the documents that the stage before kept, and the
folder of the other tables. All stages but the last return documents with the
columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanes.llm.bpe_codec import encoded, vocabulary_path
from fxpanes.llm.decontamination import without_contaminated
from fxpanes.llm.jaccard_join import one_of_each_class
from fxpanes.llm.quality_ranker import trained, with_quality
from fxpanes.llm.queries import training_labels
from fxpanes.llm.secret_scan import redacted
from fxpanes.runtime import written
from fxpanes.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    scored = with_quality(docs, trained(docs, training_labels(spark, sf_dir)))
    return scored.filter(F.col("score") >= 0.5).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word n-grams, similarity 0.8."""
    return one_of_each_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat ten words in a row of a benchmark item."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count their characters anew."""
    return redacted(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: the texts as token ids, four bytes each."""
    tokens = encoded(docs, vocabulary_path())
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", hide_secrets),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each one's result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
