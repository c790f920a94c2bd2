"""License phrases and notices equal those of a plain search over all blocks and templates."""

from __future__ import annotations

import random
import re

from fxpanes.llm.license_scan import CONTAINED, PHRASES, SPARE, TEMPLATES, license_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


def searched(text):
    text = text or ""
    words, places, phrases = words_of(text), [], set()
    for label, phrase in PHRASES.items():
        own = phrase.split()
        for i in range(len(words)):
            if words[i : i + len(own)] == own:
                places.append(i)
                phrases.add(label)
    labels, share = set(phrases), 1.0 if places else 0.0
    blocks = [set(words_of(block)) for block in re.split(r"\n+|(?<=[.!?])[ \t\n\x0b\f\r]+", text)]
    for label, template in TEMPLATES:
        own = set(template.split())
        run = len(template.split()) + SPARE
        near = [i for i, word in enumerate(words) if word in own]
        for block in blocks + [set(words[i : i + run]) for i in near]:
            part = len(own & block) / len(own)
            if part >= CONTAINED:
                labels.add(label)
                share = max(share, part)
    ends = (min(places), max(places)) if places else (None, None)
    return (len(words), len(places), *ends, sorted(phrases), sorted(labels), share)


def test_equals_a_plain_search(spark):
    rng = random.Random(8)
    notices = [t for _, t in TEMPLATES] + list(PHRASES.values())

    def damaged(notice):
        words = [w if rng.random() < 0.97 else "été" for w in notice.split()]
        if rng.random() < 0.3:
            rng.shuffle(words)
        return "".join(rng.choice([w, w.upper(), w.title()]) + rng.choice([" ", " ", ", ", "-"]) for w in words)

    filler = lambda: " ".join(rng.choice(["the", "file", "license", "Ünder", "mit", "2"]) for _ in range(rng.randrange(0, 9)))
    rows = ["".join(rng.choice([filler, lambda: damaged(rng.choice(notices))])() + rng.choice([". ", "\n", " "]) for _ in range(5)) for _ in range(300)]
    rows += ["", None, "cc by nc", "cc by ncé", "word " * 50_000 + "Apache License, Version 2.0.", "CC BY-NC CC BY-NC", rows[0]]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(rows)], "doc_id long, text string, word string")
    got = {r[0]: tuple(r)[1:] for r in license_notices(docs).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        assert got[i] == searched(text), text
    assert license_notices(docs.limit(0)).count() == 0


WRAPPED = {
    "mit": """
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction.""",
    "bsd": """
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:""",
    "apache-2": """
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/""",
    "gpl-2": """
dnl it under the terms of the GNU General Public License as published by
dnl the Free Software Foundation; either version 2 of the License, or""",
}


def test_wrapped_notices(spark):
    rows = [(label, "x = 1\n" * 50 + text + "\ny = 2" * 50) for label, text in WRAPPED.items()]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score >= CONTAINED) for r in license_notices(docs).collect()}
    assert got == {i: ([label], True) for i, (label, _) in enumerate(rows)}
