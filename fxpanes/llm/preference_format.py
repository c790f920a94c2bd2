"""Turn pairs of a preferred and a rejected conversation into training examples.

Both conversations of a pair start alike. The longest common run of turns is
rendered once, as the prompt; what follows in each becomes its completion. Only
what the assistant says there is to be learned, so each completion comes with
the spans that a training loss should cover.

Everything here is Spark SQL expressions; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpanes.llm.placing import named_once, starts

HEAD, TAIL = "<|{role}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _rendered(turns: Column) -> Column:
    """``text`` of the turns in order, and ``learned``: spans of the assistant's words with their end mark."""
    before, after = HEAD.split("{role}")
    pieces = F.transform(
        turns,
        lambda turn: F.struct(
            F.concat(F.lit(before), turn["role"], F.lit(after)).alias("head"),
            F.concat(turn["text"], F.lit(TAIL)).alias("said"),
            (turn["role"] == LEARNED_ROLE).alias("learned"),
        ),
    )

    def joined(named: Column) -> Column:
        begins = starts(F.transform(named, lambda piece: F.length(piece["head"]) + F.length(piece["said"])))

        def span(piece: Column, begin: Column) -> Column:
            said = begin + F.length(piece["head"])
            return F.when(piece["learned"], F.struct(said.alias("start"), (said + F.length(piece["said"])).alias("end")))

        text = F.array_join(F.transform(named, lambda piece: F.concat(piece["head"], piece["said"])), "")
        return F.struct(text.alias("text"), F.array_compact(F.zip_with(named, begins, span)).alias("learned"))

    return named_once(pieces, joined)


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair from ``turns (pair_id, preferred, turn, role, text)``.

    ``preferred`` is true for turns of the preferred conversation and false for
    those of the rejected one; ``turn`` orders them. Returns ``pair_id,
    common_turns, prompt, chosen, chosen_learned, rejected, rejected_learned``.
    Spans count characters of their completion from 0, ends are exclusive.

    Turns are alike if role and text are. A null role or text counts as empty;
    different turns with one number follow each other by role and text, exact
    repeats count once; turns without pair, side or number are left out. If one conversation continues the other, or one
    is missing, the shorter completion is empty; equal conversations leave both
    empty. Other columns are ignored; an empty table gives an empty result.
    """
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    of_side = lambda preferred: F.array_sort(F.collect_set(F.when(preferred, said)))
    by_turn = (
        turns.dropna(subset=["pair_id", "preferred", "turn"])
        .groupBy("pair_id", "turn")
        .agg(of_side(F.col("preferred")).alias("x"), of_side(~F.col("preferred")).alias("y"))
        .select("pair_id", "turn", F.posexplode(F.arrays_zip("x", "y")).alias("place", "said"))
        .select("pair_id", F.struct("turn", "place").alias("turn"), "said.x", "said.y")
    )
    parted = F.when(~F.col("x").eqNullSafe(F.col("y")), F.col("turn"))
    pairs = by_turn.groupBy("pair_id").agg(
        F.min(parted).alias("parted"), F.array_sort(F.collect_list(F.struct("turn", "x", "y"))).alias("turns")
    )
    is_common = lambda t: F.col("parted").isNull() | (t["turn"] < F.col("parted"))
    side = lambda name: F.transform(F.filter("turns", lambda t: ~is_common(t) & t[name].isNotNull()), lambda t: t[name])
    common = F.transform(F.filter("turns", is_common), lambda t: t["x"])
    return pairs.select(
        "pair_id", F.size(common).alias("common_turns"), _rendered(common).alias("p"), _rendered(side("x")).alias("c"), _rendered(side("y")).alias("r")
    ).select(
        "pair_id",
        "common_turns",
        F.col("p.text").alias("prompt"),
        F.col("c.text").alias("chosen"),
        F.col("c.learned").alias("chosen_learned"),
        F.col("r.text").alias("rejected"),
        F.col("r.learned").alias("rejected_learned"),
    )
