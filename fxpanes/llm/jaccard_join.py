"""Link documents whose sets of word n-grams are nearly equal, without comparing all pairs.

The join works on sets of 64-bit n-gram hashes:

1. Equal sets become one class at once; only one member goes on.
2. All n-grams are put in one order, rare ones first. Two sets similar enough
   must share an n-gram among the first few of each (the prefix), so only
   prefixes are joined.
3. A pair must pass the length filter (similar sizes), the positional filter
   (enough n-grams left after the shared one) and the suffix filter (the
   counts of n-grams per range of hashes still allow the overlap).
4. Pairs that pass are verified once on the whole sets.

Groups of copies are not expanded into all pairs. Every prefix n-gram first
links its holders with one of them, the one whose prefix it leads the most;
only holders that are still in different components are then paired, and of these
only those whose place for the n-gram leaves room for a partner.

The order by rarity comes from counts of all documents' n-grams in a table of
fixed size. It decides how many pairs are looked at, never which are found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpanes.llm.components import components
from fxpanes.llm.row_numbers import numbered
from fxpanes.llm.words import SPACED, HashFilter, mix, shingles, slices, split_words
from fxpanes.runtime import written

#: Counters of the rarity table, and the parts in which tasks hand them over.
COUNTER_BITS = 20
PARTS = 128
#: Ranges of hashes whose n-grams the suffix filter counts.
RANGES = 64


def gram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    words = split_words(texts, SPACED)
    out = []
    for low, high in zip(words.bounds, words.bounds[1:]):
        own = words.hashes[low:high]
        out.append(np.unique(shingles(own, min(size, len(own)))) if len(own) else own)
    return out


def _rarity_levels(texts: DataFrame, size: int) -> np.ndarray:
    """A byte for each counter: about how many documents hold the n-grams that share it."""
    shift, per_part = np.uint64(64 - COUNTER_BITS), (1 << COUNTER_BITS) // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in slices(batches, "text"):
            found = np.concatenate(gram_sets(batch.column("text"), size))
            np.add.at(counts, found >> shift, np.uint32(1))
        for part, chunk in enumerate(counts.reshape(PARTS, per_part)):
            if chunk.any():
                yield pa.record_batch({"part": [part], "counts": [chunk.tobytes()]})

    def add(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(per_part, np.float64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        levels = np.minimum(255, 8 * np.log2(1 + total)).astype(np.uint8)
        yield pa.record_batch({"part": [key[0].as_py()], "levels": [levels.tobytes()]})

    parts = texts.mapInArrow(count, "part bigint, counts binary").groupBy("part")
    out = np.zeros((PARTS, per_part), np.uint8)
    for row in parts.applyInArrow(add, "part bigint, levels binary").collect():  # PARTS rows at most
        out[row.part] = np.frombuffer(row.levels, np.uint8)
    return out.reshape(-1)


def _prefixes(documents: DataFrame, levels: np.ndarray, size: int, percent: int) -> DataFrame:
    """For each document the size and digest of its set, its prefix and its counts by range."""
    shift = np.uint64(64 - COUNTER_BITS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, digests, prefixes, spreads = [], [], [], []
            for grams in gram_sets(batch.column("text"), size):
                n = len(grams)
                first = n - -(-percent * n // 100) + 1 if n else 0
                rare = np.lexsort((grams, levels[grams >> shift]))[:first]
                sizes.append(n)
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                prefixes.append(grams[rare].view(np.int64))
                spreads.append(np.bincount((mix(grams) >> np.uint64(58)).astype(np.int64), minlength=RANGES))
            columns = [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(prefixes, pa.list_(pa.int64())),
                pa.array(spreads, pa.list_(pa.int64())).cast(pa.list_(pa.int32())),
            ]
            yield pa.record_batch(columns, ["doc_id", "n", "digest", "prefix", "spread"])

    return documents.mapInArrow(
        scan, "doc_id bigint, n bigint, digest binary, prefix array<bigint>, spread array<int>"
    )


def _may_match(left: str, right: str, percent: int) -> Column:
    """Length and positional filter for two holders of one n-gram."""
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    rest = F.least(n - F.col(f"{left}.place"), m - F.col(f"{right}.place"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * rest >= percent * (n + m))


def _largest_partner(percent: int) -> Column:
    """The largest set that a ``holder`` can be linked with through the n-gram at its place.

    What two texts of one template share comes late in both prefixes. Then no
    partner is left that is large enough, and such holders need no pairing at all.
    """
    n, place = F.col("holder.n"), F.col("holder.place")
    return ((100 + percent) * (n - place) - percent * n) / percent


def _verified(pairs: DataFrame, documents: DataFrame, spreads: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the ``pairs (a, b)`` whose whole sets are similar enough."""
    own = lambda side: spreads.select(*(F.col(c).alias(f"{c}_{side}" if c != "doc_id" else side) for c in spreads.columns))
    shared = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    pairs = written(
        pairs.join(own("a"), "a")
        .join(own("b"), "b")
        .filter((100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b")))
        .select("a", "b"),
        "similar-pairs",
    )
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    wanted = HashFilter(ends.select(F.xxhash64("doc_id").alias("key")), "key")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            for part in slices([batch.filter(pa.array(wanted(keys)))], "text"):
                grams = [g.tobytes() for g in gram_sets(part.column("text"), size)]
                yield pa.record_batch([part.column("doc_id"), pa.array(grams, pa.binary())], ["doc_id", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    grams = written(keyed.mapInArrow(sets, "doc_id bigint, grams binary"), "gram-sets")
    both = pairs.join(grams.toDF("a", "left"), "a").join(grams.toDF("b", "right"), "b")
    return written(both.mapInArrow(compare, "a bigint, b bigint"), "verified-pairs")


def near_duplicate_classes(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents (doc_id, text)``.

    Two documents are linked when the sets of their ``size``-word n-grams have a
    Jaccard similarity of ``percent`` hundredths or more; ``component_id`` is the
    smallest ``doc_id`` reachable over links. Words are runs of anything but
    ASCII white space, A-Z lowered. A text with fewer words than ``size`` is one
    n-gram; null, empty and blank texts have none and are linked with nothing.

    ``doc_id`` should be unique: rows that repeat it keep their own n-gram
    counts and share one component. Other columns are ignored; an empty table
    gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    levels = _rarity_levels(documents.select("text"), size)
    sets = written(_prefixes(documents, levels, size, percent), "gram-prefixes")

    # What groups by digest or n-gram is written before it is joined, so that the join deals
    # rows out anew and can split a digest or n-gram that many share.
    heads = written(sets.filter("n > 0").groupBy("digest").agg(F.min("doc_id").alias("head")), "set-heads")
    equal = written(sets.select("doc_id", "digest").join(heads, "digest").select("doc_id", "head"), "equal-sets")
    single = equal.filter("doc_id = head").select("doc_id").distinct()
    grams = (
        sets.join(single, "doc_id", "left_semi")
        .select("doc_id", "n", F.posexplode("prefix").alias("place", "gram"))
        .select("gram", F.struct("place", "n", "doc_id").alias("holder"))
    )
    lead = grams.groupBy("gram").agg(F.min("holder").alias("lead"), F.count("*").alias("holders")).filter("holders > 1")
    lead = written(lead.select("gram", "lead"), "gram-leads")
    shared = written(grams.join(lead, "gram"), "shared-grams")

    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    spreads = sets.select("doc_id", "n", "spread")
    checked = written(
        shared.filter(F.col("holder.doc_id") != F.col("lead.doc_id"))
        .filter(_may_match("holder", "lead", percent))
        .select(*pair(F.col("holder.doc_id"), F.col("lead.doc_id")))
        .distinct(),
        "lead-pairs",
    )
    links = _verified(checked, documents, spreads, size, percent)

    known = written(components(links), "components")
    placed = (
        shared.select("gram", "holder", F.col("holder.doc_id").alias("node"))
        .join(known, "node", "left")
        .select("gram", "holder", F.coalesce("component", "node").alias("component"))
    )
    apart = placed.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    apart = written(apart.select("gram"), "grams-apart")
    placed = written(placed.join(apart, "gram", "left_semi"), "parted-grams")
    side = lambda s, least: placed.filter(_largest_partner(percent) >= least).select(
        "gram", F.col("holder").alias(s), F.col("component").alias(f"in_{s}")
    )
    n = F.col("holder.n")
    smaller, larger = side("x", n), side("y", percent * n / 100)
    rest = (
        smaller.join(larger, "gram")
        .filter((F.col("in_x") != F.col("in_y")) & (F.col("x.n") <= F.col("y.n")) & _may_match("x", "y", percent))
        .select(*pair(F.col("x.doc_id"), F.col("y.doc_id")))
        .distinct()
        .join(checked, ["a", "b"], "left_anti")
    )
    links = links.union(_verified(rest, documents, spreads, size, percent))
    links = links.union(equal.select(F.col("head").alias("a"), F.col("doc_id").alias("b")))
    final = components(links)
    return sets.join(final, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each_class(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each class of near copies, all columns kept.

    Rows are judged one by one: repeated rows are copies of each other, and ids may
    repeat or be null. Texts without words are in no class, so all of them stay. An
    empty table gives an empty one.
    """
    rows, row = numbered(documents)
    classes = near_duplicate_classes(rows.select(F.col(row).alias("doc_id"), "text"), size, percent)
    copies = classes.filter("doc_id <> component_id").select(F.col("doc_id").alias(row))
    return rows.join(copies, row, "left_anti").select(documents.columns)
