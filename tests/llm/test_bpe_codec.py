"""Token ids equal those of the tokenizers library, and decoding gives the text back."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fxpanes.llm.bpe_codec import Codec, decoded, encoded, vocabulary_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def odd_texts():
    """Texts without splits, with special tokens and with damaged spacing; made up for the test."""
    rng = random.Random(3)
    run = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    return [
        "", " ", "\n\n  x", "It's 5 o'clock\r\n\t ok", "a<|endoftext|>b <|endoftext|>", "\x00\x7f� é 漢字🙂",
        run("ab", 900), " " + run("theraion", 3001), run("漢字仮名🙂", 700), " " * 1203 + "x", run("-=_", 1000) + "'s",
        "see " + run("0123456789", 999) + "<|endoftext|>" + run("ACGT", 2000) + " end.", "e" * 5000, run("ß\n ", 3000),
        *(f"a{space}{word}{long * 5000}" for space in ["\n\n", " \n\n", "  ", "\n"] for word in ["", "b", "b\n\n", "\x1f"] for long in "x7-"),
        "\n" * 5000 + "x" * 5000 + "\n\n" + "7" * 5000 + "\n\n",
    ]


def test_long_runs_equal_the_library(library):
    codec = Codec(vocabulary_path(), leaf=64)
    for text in odd_texts():
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:40]
        assert codec.decode(ids) == text == library.decode(ids.tolist(), skip_special_tokens=False)


def test_table_round_trip(spark, small_tables, library):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t, 0) for i, t in enumerate([*odd_texts(), None, None])], "doc_id long, text string, ids int")
    docs = docs.union(odd.select("doc_id", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decoded(encoded(docs, vocabulary_path()), vocabulary_path()).collect()
    assert {r.doc_id: r.text for r in rows} == texts and len(rows) == docs.count()
    for row in rows:
        expected = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
    assert encoded(docs.limit(0), vocabulary_path()).count() == 0
