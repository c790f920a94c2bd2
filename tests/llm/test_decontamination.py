"""Benchmark passages are found exactly as a word-by-word search finds them."""

from __future__ import annotations

import random
import re

from fxpanes.llm.decontamination import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items, window):
    """Hit words and item ids by comparing every window at every place."""
    words, hit, ids = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit.update(range(j, j + size))
                    ids.add(item)
    return len(words), len(hit), sorted(str(i) for i in ids if i is not None)


def made_up_rows(seed: int):
    """Random words from a small vocabulary, so that passages repeat; made up for the test."""
    rng = random.Random(seed)
    vocabulary = ["The", "été", "x1", "of", "ÉTÉ", "a", "zz", "Quick", "fox", "7"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))
    items = [(i, text(rng.randrange(1, 9))) for i in range(12)] + [(3, None), (20, ""), (21, " .,! "), (None, "Fox fox fox")]
    items += [(2, items[2][1]), (30, "unseen words that no document holds")]
    documents = [(i, text(rng.randrange(0, 60))) for i in range(60)]
    documents += [(100, None), (101, ""), (102, "..."), (5, text(40)), (5, text(40)), (103, "fox " * 5000)]
    documents += [(104 + i, "Start. " + (t or "").upper() + " end") for i, t in items if i is not None]
    return documents, items


def test_equals_the_search_of_every_window(spark):
    documents, items = made_up_rows(1)
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in documents], "doc_id long, text string, row string, token int")
    bench = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, n int")
    result = contamination(docs, bench, window=4)
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in result.collect())
    expected, clean = [], []
    for doc_id, text in documents:
        n, hit, ids = searched(text, items, 4)
        expected.append((doc_id, n, hit, ids, hit > 0))
        clean += [] if hit else [(doc_id, text, "x", 1)]
    assert got == sorted(expected)

    kept = without_contaminated(docs, bench, window=4)
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, clean))


def test_long_texts_that_repeat_benchmark_words(spark):
    # Made up: every word of the first text and every second one of the other begin a window.
    docs = spark.createDataFrame(
        [(1, "fox " * 400_000), (2, "the Quick fox ran " * 100_000 + "the quick fox")], "doc_id long, text string"
    )
    items = spark.createDataFrame([(1, "fox " * 12), (2, "the quick"), (3, "quick fox ran the quick")], "item_id int, text string")
    rows = sorted(tuple(r) for r in contamination(docs, items).collect())
    assert rows == [(1, 400_000, 400_000, ["1"], True), (2, 400_003, 400_002, ["2", "3"], True)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, bench).collect()] == [(1, 3, 0, [], False)]
    assert contamination(docs.limit(0), spark.createDataFrame([(1, "one")], bench.schema)).count() == 0


def test_rows_stay_or_go_by_themselves(spark):
    items = spark.createDataFrame([(1, "the quick brown fox")], "item_id int, text string")
    rows = [(1, "see The Quick brown fox run"), (1, "clean"), (None, "the quick brown fox"), (None, None), (2, "clean")]
    kept = without_contaminated(spark.createDataFrame(rows, "doc_id int, text string"), items)
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [rows[1], rows[3], rows[4]]))
