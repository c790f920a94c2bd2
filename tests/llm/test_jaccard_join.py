"""Near-duplicate classes equal those of comparing all pairs."""

from __future__ import annotations

import random
import re

from fxpanes.llm.components import components
from fxpanes.llm.jaccard_join import near_duplicate_classes, one_of_each_class


def grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs_classes(rows, size, percent):
    """Component of each id by a plain search over all pairs of sets."""
    sets = [(i, grams(t, size)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(s), find(i)) for i, s in sets)


def made_up_copies(seed: int):
    """Groups of copies with more and more words replaced, sharing one passage; made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6)))
    passage = [word() for _ in range(30)]
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(3, 150))] + passage
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += ["", None, " \n", "one", "One", "one two", "one  two\t", "w " * 300, "w " * 400, rows[0], rows[0].upper()]
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


def test_equals_all_pairs(spark):
    rows = made_up_copies(7)
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, gram string, n int")
    for size, percent in ((3, 90), (5, 80)):
        expected = all_pairs_classes(rows, size, percent)
        got = near_duplicate_classes(docs, size, percent)
        assert sorted(tuple(r) for r in got.collect()) == expected
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, c in expected if i == c]


def test_rows_stay_or_go_by_themselves(spark):
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"else{i}" for i in range(60))
    rows = [(1, text), (1, other), (None, text), (None, "alone"), (2, text), (2, text), (3, None), (None, "")]
    kept = one_of_each_class(spark.createDataFrame(rows, "row int, text string").coalesce(1))
    assert kept.columns == ["row", "text"]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [rows[0], rows[1], rows[3], rows[6], rows[7]]))


def test_pages_of_one_template(spark):
    """Texts that share most words, but too few to be linked, next to some that share enough; made up for the test."""
    rng = random.Random(9)
    template = [f"shared{i}" for i in range(92)]
    rows = [(i, " ".join(template + [f"own{rng.randrange(10**9)}" for _ in range(4 if i < 8 else 10)])) for i in range(60)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == all_pairs_classes(rows, 5, 80)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(docs).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 70)] + [(200, i) for i in range(100, 160)] + [(300, 300), (5, 4), (90, 91)]
    got = components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(71)} | {i: 100 for i in [*range(100, 160), 200]} | {90: 90, 91: 90}
    assert {r.node: r.component for r in got.collect()} == expected
    assert got.count() == len(expected)
