"""Prompts hold the common turns once, and spans cover the assistant's words. All chats are made up for the test."""

from __future__ import annotations

import random

from fxpanes.llm.preference_format import preference_examples


def plain(chosen, rejected):
    common = 0
    while common < min(len(chosen), len(rejected)) and chosen[common] == rejected[common]:
        common += 1

    def render(turns):
        text, learned = "", []
        for role, said in turns:
            text += f"<|{role}|>\n"
            start = len(text)
            text += f"{said}<|end|>\n"
            if role == "assistant":
                learned.append((start, len(text)))
        return text, learned

    return (common, render(chosen[:common])[0], *render(chosen[common:]), *render(rejected[common:]))


def test_equals_plain_rendering(spark):
    rng = random.Random(9)
    chat = lambda n: [(("user", "assistant")[i % 2], rng.choice(["Hi", "é 🙂", "", "Tell me <|end|>"])) for i in range(n)]
    pairs = {}
    for pair in range(80):
        start = chat(rng.randrange(0, 6))
        pairs[pair] = (start + chat(rng.randrange(0, 4)), start + chat(rng.randrange(0, 4)))
    pairs[100] = (chat(5), [])
    pairs[101] = ([("system", "x" * 100_000), ("user", "a")],) * 2
    rows = [
        (pair, side == 0, turn, role, said, 1)
        for pair, sides in pairs.items()
        for side, turns in enumerate(sides)
        for turn, (role, said) in enumerate(turns)
    ]
    rows += rows[:40] + [(None, True, 0, "user", "x", 1), (5, None, 0, "user", "x", 1), (5, True, None, "user", "x", 1)]
    table = spark.createDataFrame(rows, "pair_id long, preferred boolean, turn int, role string, text string, prompt int")
    got = {r[0]: r[1:] for r in preference_examples(table).collect()}
    expected = {pair: plain(*sides) for pair, sides in pairs.items() if sides[0] or sides[1]}
    assert set(got) == set(expected)
    for pair, row in got.items():
        spans = lambda learned: [tuple(s) for s in learned]
        assert (row[0], row[1], row[2], spans(row[3]), row[4], spans(row[5])) == expected[pair]
    assert preference_examples(table.limit(0)).count() == 0


def test_null_words(spark):
    rows = [(1, True, 0, None, None), (1, False, 0, None, None), (1, True, 1, "assistant", None)]
    row = preference_examples(spark.createDataFrame(rows, "pair_id int, preferred boolean, turn int, role string, text string")).first()
    assert (row.common_turns, row.prompt, row.rejected) == (1, "<||>\n<|end|>\n", "")
    assert row.chosen == "<|assistant|>\n<|end|>\n"


def test_different_turns_with_one_number(spark):
    rows = [
        (1, True, 0, "user", "b"), (1, True, 0, "user", "a"), (1, True, 0, "user", "a"), (1, True, 1, "assistant", "c"),
        (1, False, 0, "user", "a"), (1, False, 0, "user", "d"),
    ]
    row = preference_examples(spark.createDataFrame(rows, "pair_id int, preferred boolean, turn int, role string, text string")).first()
    assert (row.common_turns, row.prompt) == (1, "<|user|>\na<|end|>\n")
    assert row.chosen == "<|user|>\nb<|end|>\n<|assistant|>\nc<|end|>\n"
    assert row.rejected == "<|user|>\nd<|end|>\n"
