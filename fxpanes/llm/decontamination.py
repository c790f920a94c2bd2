"""Find benchmark passages inside documents, exactly, by a prefix-filtered join.

Every benchmark item is cut into windows of ``window`` consecutive words; an
item with fewer words is one window. A document contains a window only if it
contains each of the window's shingles, so it is enough to look for the one
that the corpus holds least often: the window's prefix in the global order by
rarity. Places where such a shingle occurs are joined with the windows it
stands for, must leave room for the whole window before and after it, and are
then compared word by word.

What goes to all tasks is a bitmap of fixed size. The join itself is left to
Catalyst, so a benchmark of any size works.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpanes.llm.row_numbers import numbered
from fxpanes.llm.words import ALPHANUMERIC, HashFilter, Words, shingles, slices, split_words
from fxpanes.runtime import written

#: Words in the shingles that are ordered by rarity; shorter windows use what they have.
SHINGLE = 3

_WINDOWS = "item_id string, words array<string>, size int, token bigint, token_size int, offset int"
_PLACES = "array<struct<token: bigint, token_size: int, before: int, around: array<string>, starts: array<int>>>"


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """A row for each shingle of each window of the items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            rows = []
            for item, low, high in zip(batch.column("item_id").to_pylist(), words.bounds, words.bounds[1:]):
                size = int(min(window, high - low))
                token_size = min(SHINGLE, size)
                tokens = shingles(words.hashes[low:high], token_size).view(np.int64) if size else []
                text = [words.text(i) for i in range(low, high)]
                for start in range(len(text) - size + 1 if size else 0):
                    for offset in range(size - token_size + 1):
                        token = int(tokens[start + offset])
                        rows.append((item, text[start : start + size], size, token, token_size, offset))
            yield _batch(rows, ["item_id", "words", "size", "token", "token_size", "offset"], _WINDOW_TYPES)

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return items.mapInArrow(cut, _WINDOWS)


_WINDOW_TYPES = [pa.string(), pa.list_(pa.string()), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
_PLACE_TYPE = pa.list_(
    pa.struct(
        [
            ("token", pa.int64()),
            ("token_size", pa.int32()),
            ("before", pa.int32()),
            ("around", pa.list_(pa.string())),
            ("starts", pa.list_(pa.int32())),
        ]
    )
)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def _matches(words: Words, wanted: HashFilter, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shingle size the places, within one text, of shingles that pass the filter."""
    text_of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    for size in sizes:
        tokens = shingles(words.hashes, size)
        places = np.flatnonzero(wanted(tokens))
        places = places[text_of[places] == text_of[places + size - 1]]
        yield size, places, tokens[places].view(np.int64)


def _token_counts(texts: DataFrame, wanted: HashFilter, sizes: list[int]) -> DataFrame:
    """How often the whole corpus holds each wanted shingle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            for _, _, found in _matches(words, wanted, sizes):
                tokens, counts = np.unique(found, return_counts=True)
                yield pa.record_batch({"token": tokens, "n": counts.astype(np.int64)})

    return texts.mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def _spaced(words: Words) -> tuple[bytes, np.ndarray]:
    """All words with one space after each, and where each begins."""
    begins = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    text = np.full(begins[-1], ord(" "), np.uint8)
    inside = np.ones(len(text), bool)
    inside[begins[1:] - 1] = False
    text[inside] = words.lowered[words.lowered != 0]
    return text.tobytes(), begins


def _places(documents: DataFrame, wanted: HashFilter, sizes: list[int], window: int) -> DataFrame:
    """Each document's word count and the places of wanted shingles with the words around them.

    Places of one document with the same words around them share one entry, so a
    long text that repeats itself stays small. A shingle shorter than ``SHINGLE``
    is a whole window and needs no words around it.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            text = None
            for size, places, tokens in _matches(words, wanted, sizes):
                if not len(places):
                    continue
                if text is None:
                    text, begins = _spaced(words)
                owners = np.searchsorted(words.bounds, places, "right") - 1
                first, last = words.bounds[owners], words.bounds[owners + 1]
                reach = window - size if size == SHINGLE else 0
                low, high = np.maximum(first, places - reach), np.minimum(last, places + size + reach)
                columns = (owners, places - low, begins[low], begins[high] - 1, tokens, places - first)
                same: dict[tuple[int, int, bytes], list[int]] = {}
                for owner, before, begin, end, token, start in zip(*(column.tolist() for column in columns)):
                    around = text[begin:end]
                    starts = same.get((owner, before, around))
                    if starts is None:
                        starts = same[owner, before, around] = []
                        place = {"token": token, "token_size": size, "before": before, "starts": starts}
                        found[owner].append(place | {"around": around.decode("utf-8", "replace").split(" ")})
                    starts.append(start)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(found, _PLACE_TYPE)],
                ["doc_id", "n_words", "places"],
            )

    return documents.mapInArrow(scan, f"doc_id bigint, n_words bigint, places {_PLACES}")


def _rarest_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each window with its rarest shingle; windows with a shingle that never occurs are dropped."""
    rarity = F.struct("n", "token", "offset", "token_size")
    return (
        windows.join(counts, "token", "left")
        .groupBy("item_id", "words", "size")
        .agg(F.min(rarity).alias("rarest"), F.bool_and(F.col("n").isNotNull()).alias("possible"))
        .filter("possible")
        .select("item_id", "words", "size", "rarest.token", "rarest.token_size", "rarest.offset")
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: how much of it repeats benchmark items.

    Returns ``doc_id, n_words, n_hit, item_ids, contaminated``: the number of
    words, of words inside any occurrence of a benchmark window, and the sorted
    ids (as strings) of the items with such windows. Words are runs of ASCII
    letters, digits and non-ASCII characters, A-Z lowered.

    Texts that are null, empty or without words have no words and no hits;
    such items have no windows, and an item without id adds hits but no id.
    Repeated rows are judged one by one, repeated items count once per id.
    Columns other than ``doc_id``, ``item_id`` and ``text`` are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    windows = written(_benchmark_windows(benchmark, window), "benchmark-windows")
    sizes = sorted(row.token_size for row in windows.select("token_size").distinct().collect())
    counts = _token_counts(documents.select("text"), HashFilter(windows, "token"), sizes)
    prefixes = written(_rarest_shingles(windows, counts), "benchmark-prefixes")
    scanned = _places(documents, HashFilter(prefixes, "token"), sizes, window)
    # The row number is fixed by writing it; ids may repeat.
    scanned = written(scanned.withColumn("row", F.monotonically_increasing_id()), "benchmark-places")

    hits = (
        scanned.select("row", F.explode("places").alias("place"))
        .select("row", "place.*")
        .join(prefixes, ["token", "token_size"])
        .filter(F.col("before") >= F.col("offset"))
        .filter(F.slice("around", F.col("before") - F.col("offset") + 1, F.col("size")) == F.col("words"))
        .select("row", "item_id", "offset", "size", F.explode("starts").alias("start"))
        .withColumn("start", F.col("start") - F.col("offset"))
        .withColumn("end", F.col("start") + F.col("size"))
    )
    # Words of a span that no span before it has covered.
    earlier = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.max("end").over(earlier))
    hit = hits.withColumn("new", F.greatest(F.lit(0), new)).groupBy("row").agg(
        F.sum("new").alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return scanned.join(hit, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (n_hit > 0).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows that share no window with the benchmark, all columns kept; ids may repeat or be null."""
    rows, row = numbered(documents)
    found = contamination(rows.select(F.col(row).alias("doc_id"), "text"), benchmark, window)
    flagged = found.filter("contaminated").select(F.col("doc_id").alias(row))
    return rows.join(flagged, row, "left_anti").select(documents.columns)
