"""Phrases against plain counting, with samples that miss most of them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fxpanes.llm import phrase_mining
from fxpanes.llm.phrase_mining import phrase_collocations


def expected(rows: list[tuple], min_count: int, overlap: int = 80, top: int = 2000) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    totals: Counter = Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        kept = []
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        covered = {
            p[k : k + size]
            for p in frequent
            for size in range(2, len(p))
            for k in range(len(p) - size + 1)
            if 100 * f[p] >= overlap * f[p[k : k + size]]
        }
        for p in frequent:
            if p not in covered:
                a = f[p]
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("sampled", [1, 8, 1_000_000])
def test_phrases_equal_plain_counting(spark, monkeypatch, sampled):
    monkeypatch.setattr(phrase_mining, "SAMPLED", sampled)
    chance = random.Random(5)
    words = ["New", "york", "city", "the", "of", "été", "a\0b", "x"]
    texts = ["".join(w + chance.choice("    \t \n.,") for w in chance.choices(words, [9, 8, 7, 5, 4, 2, 1, 1], k=60)) for _ in range(150)]
    rows = [(chance.choice(["en", "en", "fr", None]), text) for text in texts] + [("en", None), (None, ""), ("de", " "), *[("fr", texts[0])] * 40]
    frame = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int")
    result = phrase_collocations(frame, min_count=30, top=25).collect()
    assert sorted(map(tuple, result)) == expected(rows, 30, top=25)


def test_phrases_of_documents(spark, small_tables):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    rows = [tuple(r) for r in documents.select("lang", "text").collect()]
    assert sorted(map(tuple, phrase_collocations(documents).collect())) == expected(rows, 30)


def test_no_documents(spark):
    assert phrase_collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
