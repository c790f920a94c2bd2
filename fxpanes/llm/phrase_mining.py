"""Find phrases whose words occur together far more often than apart (Toivonen's sampling method).

Counting every run of one to four words of a large corpus would shuffle mostly
runs that are rare. So a sample proposes the frequent ones first. One pass over
all texts then counts exactly the proposed phrases and their negative border:
phrases not proposed themselves, though both of their parts that lack one end word
are. If none of the border proves frequent, every frequent phrase has been
counted. Else the frequent ones join the proposals, and another pass counts what
they add, until nothing is added. The sample decides how much is counted in
which pass, never what is found.

Phrases are counted as 64-bit hashes. Tasks know the proposals as a bitmap of
fixed size; a phrase that passes it by chance is counted for nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpanes.llm.words import SPACED, Words, mix, shingles, slices, split_words
from fxpanes.runtime import written

LONGEST = 4
#: One document in so many is in the sample.
SAMPLED = 8
#: Phrases that a task adds up before it hands their counts over.
HELD = 1 << 20

#: Bytes that end a piece of text, and with it every phrase.
ENDS = np.zeros(256, bool)
ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
#: Within a piece only spaces and tabs part words.
IN_PIECE = np.where(ENDS, 0, SPACED).astype(np.uint8)


class Proposals:
    """The proposed phrases as a bitmap of 4 MiB, whatever their number."""

    BITS = 25

    def __init__(self, keys: DataFrame):
        place = F.shiftrightunsigned("key", 64 - self.BITS).alias("place")
        bits = F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")
        rows = keys.select(place).groupBy(F.shiftright("place", 6).alias("at")).agg(bits).toArrow()
        self.bits = np.zeros((1 << self.BITS) // 64, np.uint64)
        self.bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - self.BITS)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


class Phrases(NamedTuple):
    """All phrases of a batch of texts; entry ``k`` of ``keys`` and ``firsts`` is for those of ``k + 1`` words."""

    words: Words
    text: np.ndarray  # of each word
    keys: list[np.ndarray]
    firsts: list[np.ndarray]  # each phrase's first word


def _phrases(batch: pa.RecordBatch) -> Phrases:
    """The phrases of a batch with the columns ``language`` (a hash) and ``text``."""
    words = split_words(batch.column("text"), IN_PIECE)
    texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    ends = np.zeros(len(words.lowered) + 1, np.int64)
    if len(words.lowered):
        np.cumsum(ENDS[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]], out=ends[1:])
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    piece = ends[words.starts] + text
    language = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)[text]
    keys, firsts = [], []
    for size in range(1, LONGEST + 1):
        n = max(0, len(piece) - size + 1)
        first = np.flatnonzero(piece[:n] == piece[size - 1 : size - 1 + n])
        keys.append(mix(shingles(words.hashes, size)[first] ^ language[first]))
        firsts.append(first)
    return Phrases(words, text, keys, firsts)


def _countable(phrases: Phrases, proposed: Proposals) -> list[np.ndarray]:
    """By length, which phrases are proposed or border on proposals: both parts without an end word are proposed."""
    out = [np.ones(len(phrases.keys[0]), bool)]
    for keys, firsts, longer in zip(phrases.keys, phrases.firsts, phrases.firsts[1:]):
        part = np.zeros(len(phrases.text) + 1, bool)
        part[firsts] = proposed.has(keys)
        out.append(part[longer] & part[longer + 1])
    return out


def _counts(texts: DataFrame, proposed: Proposals | None = None, counted: Proposals | None = None) -> DataFrame:
    """``key, size, n`` of all phrases, or of those that ``proposed`` makes countable and ``counted`` did not.

    Unless ``counted`` is given, rows of size 0 hold the number of words by language.
    """

    def added(held: list[np.ndarray], size: int) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([keys.view(np.int64), np.full(len(keys), size, np.int32), n], ["key", "size", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in range(LONGEST + 1)]
        for batch in slices(batches, "text"):
            phrases = _phrases(batch)
            found = phrases.keys
            if proposed is not None:
                wanted = _countable(phrases, proposed)
                if counted is not None:
                    wanted = [now & ~before for now, before in zip(wanted, _countable(phrases, counted))]
                found = [keys[own] for keys, own in zip(found, wanted)]
            if counted is None:
                language = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
                found = [language[phrases.text], *found]
            for size, keys in enumerate(found, LONGEST + 1 - len(found)):
                held[size].append(keys)
                if sum(map(len, held[size])) > HELD:
                    yield added(held[size], size)
                    held[size] = []
        for size, keys in enumerate(held):
            if keys:
                yield added(keys, size)

    return texts.mapInArrow(count, "key bigint, size int, n bigint").groupBy("key", "size").agg(F.sum("n").alias("n"))


def _frequent(texts: DataFrame, min_count: int) -> DataFrame:
    """``key, size, n`` of every phrase that occurs ``min_count`` times or more, and of size 0 the words by language."""
    sample = _sample(texts, SAMPLED)
    # Half of what a phrase that is just frequent enough has in the sample on average.
    proposed, counted = Proposals(_counts(sample).filter(F.col("n") * 2 * SAMPLED >= min_count)), None
    frequent = None
    while True:
        found = _counts(texts, proposed, counted).filter((F.col("n") >= min_count) | (F.col("size") == 0))
        found = written(found, "frequent-phrases")
        frequent = found if frequent is None else frequent.union(found)
        more = Proposals(found.filter((F.col("size") > 0) & (F.col("size") < LONGEST)))
        more.bits |= proposed.bits
        if (more.bits == proposed.bits).all():
            return frequent
        proposed, counted = more, proposed


def _sample(texts: DataFrame, one_in: int) -> DataFrame:
    """About one text in so many, the same ones each time."""
    return texts if one_in == 1 else texts.filter(F.crc32(F.col("text").cast("binary")) % one_in == 0)


def _spelt_out(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, lang, phrase`` for the ``keys``.

    Every task spells all phrases that it meets. So small samples go first, and all
    texts are searched only for what they lack.
    """
    spelt = None
    for one_in in (SAMPLED**2, SAMPLED, 1):
        found = written(_spelt_in(_sample(texts, one_in), keys).join(keys, "key", "left_semi"), "spelt-phrases")
        keys = keys.join(found, "key", "left_anti")
        spelt = found if spelt is None else spelt.union(found)
    return spelt


def _spelt_in(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, lang, phrase`` for those of the ``keys`` that the texts hold, and a few more by chance."""
    wanted = Proposals(keys)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in slices(batches, "text"):
            words, text, keys, firsts = _phrases(batch)
            spelling: dict[int, str] = {}
            found, places, spelt = [], [], []
            for size, (own, first) in enumerate(zip(keys, firsts), 1):
                own, at = np.unique(own, return_index=True)
                new = wanted.has(own) & ~np.isin(own, seen, assume_unique=True)
                found.append(own[new])
                places.append(first[at[new]])
                for word in places[-1].tolist():
                    for k in range(word, word + size):
                        if k not in spelling:
                            raw = words.lowered[words.starts[k] : words.ends[k]].tobytes()
                            spelling[k] = raw.replace(b"\xff", b"\0").decode("utf-8", "replace")
                    spelt.append(" ".join([spelling[k] for k in range(word, word + size)]))
            new = np.concatenate(found)
            seen = np.union1d(seen, new)
            lang = batch.column("lang").take(pa.array(text[np.concatenate(places)]))
            yield pa.record_batch([pa.array(new.view(np.int64)), lang, pa.array(spelt, pa.string())], ["key", "lang", "phrase"])

    spelt = texts.mapInArrow(spell, "key bigint, lang string, phrase string")
    return spelt.groupBy("key").agg(F.first("lang").alias("lang"), F.first("phrase").alias("phrase"))


def phrase_collocations(documents: DataFrame, min_count: int = 30, overlap: int = 80, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to four words in each language.

    Texts of ``documents (lang, text)`` end a phrase at ``. , ; : ! ?`` and at line
    ends; words are runs of anything but spaces and tabs, A-Z lowered. ``a`` counts
    all places of a phrase, at least ``min_count``, and ``n`` the language's words.
    A phrase is cut in two where ``score``, 2,000,000 * a / (l + r) rounded down, is
    lowest; ``l`` and ``r`` count the parts. A phrase that lies inside a longer one
    which has ``overlap`` hundredths of its places or more is left out. Equal scores
    are ranked by ``a``, then by the phrase's bytes.

    Null texts are empty, a null language is ``und``, repeated rows count each time,
    other columns are ignored, and an empty table gives an empty one.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    texts = texts.select("lang", "text", F.xxhash64("lang").alias("language"))
    frequent = written(_frequent(texts, min_count), "phrase-counts")
    totals = frequent.filter("size = 0").select(F.col("key").alias("language"), F.col("n"))
    phrases = frequent.filter("size > 0").withColumnRenamed("n", "a")
    phrases = written(phrases.join(_spelt_out(texts, phrases.select("key")), "key").drop("key"), "phrases")

    words = phrases.withColumn("words", F.split("phrase", " ")).filter("size > 1")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    counts = phrases.select("lang", "phrase", "a")
    cuts = words.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))

    inside = words.filter("size > 2").select(
        "lang",
        "a",
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),"
                " k -> array_join(slice(words, k, n), ' '))))"
            )
        ).alias("phrase"),
    )
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer_a"))
    covered = F.col("longer_a").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * overlap
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.join(longer, ["lang", "phrase"], "left")
        .filter(F.col("longer_a").isNull() | ~covered)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .withColumn("language", F.xxhash64("lang"))
        .join(totals, "language")
        .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
    )
