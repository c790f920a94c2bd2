"""The corpus operators applied to the tables of one folder.

Each job takes a session and the folder that holds ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages``, runs over whole tables and returns one row
per document or page, or a ranked list. Long results such as token
ids are given as digests, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanes.llm import quality_ranker, toxicity_network
from fxpanes.llm.bpe_codec import decoded, encoded, vocabulary_path
from fxpanes.llm.decontamination import contamination
from fxpanes.llm.jaccard_join import near_duplicate_classes
from fxpanes.llm.license_scan import license_notices
from fxpanes.llm.main_text import with_main_text
from fxpanes.llm.phrase_mining import phrase_collocations
from fxpanes.llm.secret_scan import KINDS, span_list, with_secrets
from fxpanes.llm.slot_sharding import sharded
from fxpanes.llm.topk_search import largest_inner_products
from fxpanes.sources.tables import read_table

#: From this toxicity on a document counts as toxic.
TOXIC_FROM = 0.7


def held_out() -> Column:
    """Whether a document's labels are kept from training: about every third, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Labels of the documents that are not held out."""
    return read_table(spark, tables, "labels").filter(~held_out())


def shard_documents(spark: SparkSession, tables: str, shards: int = 16, map_folder: str | None = None) -> DataFrame:
    """Documents dealt out to shards of nearly equal bytes.

    With ``map_folder`` a later run keeps most documents where the last one put them.

    ``slot`` is the document's number within its shard, ``virtual_slot`` the
    fixed slot that its id hashes to. The sizes decide which shard holds a slot,
    so ``grown_shard``, which a law by key would give, is null.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharded(sizes, shards, map_folder=map_folder).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans."""
    found = with_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    known = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(span_list(known), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )


def rank_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, from preferences among those not held out."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    ranker = quality_ranker.trained(documents, training_labels(spark, tables))
    return quality_ranker.with_quality(documents, ranker).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def find_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the words and items it shares with the benchmark, in windows of ten words."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def link_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents linked by a similarity of 0.9 or more of their three-word n-grams."""
    return near_duplicate_classes(read_table(spark, tables, "documents"), size=3, percent=90)


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from those not held out."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    scorer = toxicity_network.trained(documents, training_labels(spark, tables))
    return toxicity_network.with_toxicity(documents, scorer).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest others, by inner product in 256ths, of every vector whose id is divisible by 50."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = read_table(spark, tables, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    return largest_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))


def round_trip_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``tokenizers`` is the folder of vocabulary files, by default TOKENIZER_DIR.
    """
    path = vocabulary_path(tokenizers)
    return decoded(encoded(read_table(spark, tables, "documents"), path), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Places of license phrases in every document, and the licenses that its notices name."""
    return license_notices(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page, with its number of characters."""
    pages = with_main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def mine_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language whose words keep together the most."""
    return phrase_collocations(read_table(spark, tables, "documents").select("lang", "text"))
