"""Secrets are found where a plain search finds them, and random tokens are told from regular ones.

All passwords, keys and tokens here are made up for the test.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from fxpanes.llm.secret_scan import randomness, redacted, span_list, with_secrets

FORMS = [
    ("assign", re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]


def searched(text):
    found = [
        (m.start(), k, m.end(), kind)
        for k, (kind, pattern, group, least) in enumerate(FORMS)
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def texts():
    rng = random.Random(4)
    run = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    parts = ["token", "=", " : ", "'", '"', "PassWd", "api_key", "apikey", "AKIA", "é🙂", " ", "\n", "secret", "toſken", "ab.c"]
    pick = lambda: rng.choice(parts) if rng.random() < 0.8 else run("0123456789abcdef", rng.choice([5, 6, 23, 24, 40]))
    rows = ["".join(pick() for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    return rows + ["", None, "token=token:abcdef", "AKIA" + "Z9" * 8, "x" * 200_000 + " secret=abcdef", "AKIAAKIA" + "Q" * 11]


def test_known_forms_equal_a_plain_search(spark):
    rows = [(i, t, "own") for i, t in enumerate(texts())] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    got = with_secrets(docs).select("text", span_list(known).alias("spans")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.spans == searched(row.text), row.text[:200]


def test_random_tokens(spark):
    rng = random.Random(5)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    drawn = ["".join(rng.choice(base64) for _ in range(43)) + "=" for _ in range(150)]
    drawn = [t for t in drawn if re.search("[0-9]", t) and not re.search("[0-9a-f]{24}", t)]
    regular = [f"/var/lib/application-data/cache-{i:04d}/index" for i in range(150)]
    rows = [(t, f"see {t} here") for t in drawn + regular]
    found = with_secrets(spark.createDataFrame(rows, "token string, text string")).collect()
    flagged = {r.token for r in found if any(s.kind == 3 for s in r.secrets)}
    assert len(flagged & set(drawn)) > 0.95 * len(drawn) and len(flagged & set(regular)) < 8
    chances = spark.createDataFrame([(t,) for t in drawn], "t string").select(randomness(F.col("t"))).collect()
    assert sum(r[0] < 0.05 for r in chances) < 0.15 * len(drawn)


def flagged(spark, tokens):
    """The tokens reported in a corpus that also holds as many regular ones."""
    regular = [f"/var/lib/application-data/cache-{i:04d}/index" for i in range(len(tokens))]
    rows = [(t, f"see {t} here") for t in tokens + regular]
    found = with_secrets(spark.createDataFrame(rows, "token string, text string").coalesce(1)).collect()
    return {r.token for r in found if r.secrets}


def test_random_tokens_of_one_case(spark):
    rng = random.Random(6)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    run = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    kinds = [[run(letters, 38) + "27" for _ in range(150)] for letters in [lower + digits, (lower + digits).upper(), lower + "234567"]]
    kinds.append(["-".join(run(digits + "abcdef", n) for n in (8, 4, 4, 4, 12)) for _ in range(150)])
    found = flagged(spark, [*sum(kinds, []), "2021-03-01-0000-0001-0002-0003-0004", "-" * 34 + "1a"])
    assert all(len(found & set(kind)) > 0.95 * len(kind) for kind in kinds)
    assert len(found - set(sum(kinds, []))) == 0


def test_random_letters(spark):
    rng = random.Random(7)
    lower = "abcdefghijklmnopqrstuvwxyz"
    tokens = ["".join(rng.choice(lower + lower.upper()) for _ in range(32)) for _ in range(150)]
    words = ["Donaudampfschifffahrtsgesellschaft", "internationalizations", "getDocumentationForTheGivenInterface"]
    found = flagged(spark, tokens + words)
    assert len(found & set(tokens)) > 0.95 * len(tokens) and not found & set(words)


def test_ordinary_addresses_are_no_secrets(spark):
    rng = random.Random(8)
    words = "org config model build java news docs user guide getItem images Index release python data archive api v2 item42 blog".split()
    paths = ["/".join(rng.choices(words, k=rng.randint(4, 7))) + f"-{rng.randint(1990, 2030)}" for _ in range(2000)]
    found = flagged(spark, [p for p in paths if len(p) >= 20])
    assert len(found & set(paths)) < 0.005 * len(paths)


def test_redaction(spark):
    rows = [("a password=hunter2x, é token: 'abcdef12' z", 1), (None, 2), ("", 3), ("clean text", 4)]
    docs = spark.createDataFrame(rows, "text string, secrets int")
    assert [tuple(r) for r in redacted(docs).orderBy("secrets").collect()] == [
        ("a [SECRET], é [SECRET]' z", 1), (None, 2), ("", 3), ("clean text", 4),
    ]
    assert redacted(docs.limit(0)).count() == 0
