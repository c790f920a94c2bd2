"""Find license notices in texts: by fixed phrases, and by an exact containment join with templates.

A text block matches a template if it contains at least ``CONTAINED`` of the
template's distinct words, in any order. Blocks are lines and sentences of any
length and, because notices are wrapped and may span sentences, all runs of
words that are at most ``SPARE`` words longer than the template, wherever lines
and sentences end. The join finds every such block without comparing all blocks
with all templates. Template words are ordered by how many documents hold them,
rare ones first. A matching block must contain one of a template's first words,
so few that the rest alone could not reach the threshold. Lines and sentences
with such a word are joined on it, must be long enough, must have enough words
after the shared one, and are then compared in full. Runs are compared only
around such a word, and only if the words around it could reach the threshold.

Everything here is Spark SQL expressions; no Python runs in the tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanes.llm.placing import named_once
from fxpanes.runtime import written

#: Phrases that name a license when their words stand next to each other.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Words of the notices by which public licenses are known.
TEMPLATES = [
    ("mit", "under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "apache license version 2"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("mpl-2", "mozilla public license version 2"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
]

#: Share of a template's distinct words that a block must contain.
CONTAINED = 0.9

#: Words that a run may have beyond the template's: a comment mark on each line, or "as published by ...".
SPARE = 10

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_GAP = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"
_BLOCK_END = r"\n+|(?<=[.!?])\s+"


def _any_of(words: list[str]) -> str:
    """Pattern for any of some words or phrases as whole words, A-Z in either case."""
    return rf"(?<!{_WORD})(?i:{'|'.join(w.replace(' ', _GAP) for w in words)})(?!{_WORD})"


def _lowered(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD + "+")).cast("bigint")


def _named(label: str) -> Column:
    """The label if one of the phrases found is its own."""
    own = _any_of([PHRASES[label]])
    return F.when(F.exists("found", lambda match: match.rlike(own)), label)


def _rare_first(texts: DataFrame, words: list[str]) -> list[str]:
    """The template words, those in the fewest documents first."""
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_any_of(words)), F.lit(0)), _lowered))
    counted = texts.select(F.explode(found).alias("word")).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in counted.collect()}  # a row for each template word at most
    return sorted(words, key=lambda word: (counts.get(word, 0), word))


def _prefixes(spark: SparkSession, order: list[str]) -> tuple[DataFrame, list[str]]:
    """For each template its words in order, the number needed, and a row for each word of its prefix."""
    rows, first = [], set()
    for label, text in TEMPLATES:
        words = sorted(set(text.split()), key=order.index)
        needed = math.ceil(CONTAINED * len(words))
        for place, word in enumerate(words[: len(words) - needed + 1]):
            first.add(word)
            rows.append(F.struct(
                F.lit(word).alias("word"), F.lit(label).alias("label"), F.lit(place).alias("place"),
                F.lit(needed).alias("needed"), F.array(*map(F.lit, words)).alias("words"),
                F.lit(len(text.split()) + SPARE).alias("run"),
            ))
    return spark.range(1).select(F.inline(F.array(*rows))), sorted(first)


def _around(text: Column, first: list[str]) -> Column:
    """The surroundings of each first word: the number of words before it, these, the word and those after it.

    They hold all words that a run with the first word can reach, as one text with spaces.
    Equal surroundings are kept once, so a long text that repeats itself stays small.
    """
    reach = max(len(template.split()) for _, template in TEMPLATES) + SPARE - 1

    def places(words: Column) -> Column:
        def place(word: Column, at: Column) -> Column:
            n_before = F.least(at, F.lit(reach))
            near = F.slice(words, at - n_before + 1, n_before + 1 + reach)
            return F.when(word.isin(first), F.concat_ws(" ", n_before.cast("string"), F.array_join(near, " ")))

        return F.array_distinct(F.array_compact(F.transform(words, place)))

    return named_once(F.split(_lowered(text), _GAP), places)


def _matching_runs(read: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``row, label, share`` for runs of words that match a template."""
    held = lambda words: F.size(F.array_intersect("words", words))
    before = F.slice("before", F.greatest(F.size("before") - F.col("run") + 2, F.lit(1)), F.col("run") - 1)
    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("run") + 1, F.lit(1)))
    places = (
        read.select("row", F.explode("around").alias("around"))
        .select("row", F.split("around", " ").alias("around"))
        .select("row", "around", F.get("around", F.lit(0)).cast("int").alias("n_before"))
        .select(
            "row",
            F.get("around", F.col("n_before") + 1).alias("word"),
            F.slice("around", F.lit(2), F.col("n_before")).alias("before"),
            F.slice("around", F.col("n_before") + 2, F.size("around")).alias("after"),
        )
    )
    return (
        places.join(prefixes, "word")
        .withColumn("near", F.concat(before, F.slice("after", F.lit(1), F.col("run"))))
        .filter(held(F.col("near")) >= F.col("needed"))
        .withColumn("both", F.array_max(F.transform(starts, lambda start: held(F.slice("near", start, F.col("run"))))))
        .filter("both >= needed")
        .select("row", "label", (F.col("both") / F.size("words")).alias("share"))
    )


def license_notices(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents (doc_id, text)``: the licenses that its text names.

    Returns ``doc_id, n_words, n_phrases, first_word, last_word, phrase_labels,
    labels, score``: the number of words, of places of the fixed phrases, the
    words at which the first and last of them start (from 0, null without any),
    the labels of those phrases, these and the labels of all matching templates
    (sorted arrays), and the largest share of a template that one matching block
    contains, 1 for a phrase and 0 if nothing matches.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lowered. Null and empty texts have no words. Repeated rows are read one by
    one; other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = _rare_first(texts.select("text"), sorted({word for _, text in TEMPLATES for word in text.split()}))
    prefixes, first = _prefixes(spark, order)

    phrase, text = _any_of(list(PHRASES.values())), F.col("text")
    has_phrase, has_first = text.rlike(phrase), text.rlike(_any_of(first))
    blocks = F.filter(F.split(text, _BLOCK_END), lambda block: block.rlike(_any_of(first)))
    read = (
        texts.withColumn("n_words", _n_words(text))
        .withColumn("found", F.when(has_phrase, F.regexp_extract_all(text, F.lit(phrase), F.lit(0))))
        .withColumn("between", F.when(has_phrase, F.split(text, phrase, -1)))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_words",
            F.coalesce(F.size("found"), F.lit(0)).cast("bigint").alias("n_phrases"),
            _n_words(F.get("between", F.lit(0))).alias("first_word"),
            (
                F.col("n_words") - _n_words(F.element_at("between", -1)) - _n_words(F.element_at("found", -1))
            ).alias("last_word"),
            F.array_compact(F.array(*(_named(label) for label in sorted(PHRASES)))).alias("phrase_labels"),
            F.when(has_first, blocks).alias("blocks"),
            F.when(has_first, _around(text, first)).alias("around"),
        )
    )
    read = written(read.withColumn("n_phrases", F.greatest("n_phrases", F.lit(0))), "license-blocks")

    ordered = F.array(*map(F.lit, order))
    own = F.array_intersect(ordered, F.split(_lowered(F.col("block")), _GAP))
    held = read.select("row", F.explode("blocks").alias("block")).select("row", own.alias("own"))
    shared = held.select("row", "own", F.posexplode("own").alias("at", "word")).join(prefixes, "word")
    both = F.size(F.array_intersect("words", "own"))
    matched = (
        shared.filter(F.size("own") >= F.col("needed"))
        .filter(F.least(F.size("words") - F.col("place"), F.size("own") - F.col("at")) >= F.col("needed"))
        .withColumn("both", both)
        .filter("both >= needed")
        .select("row", "label", (F.col("both") / F.size("words")).alias("share"))
        .union(_matching_runs(read, prefixes))
        .groupBy("row")
        .agg(F.collect_set("label").alias("matched"), F.max("share").alias("share"))
    )
    return read.join(matched, "row", "left").select(
        "doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels",
        F.array_sort(F.array_union("phrase_labels", F.coalesce("matched", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
