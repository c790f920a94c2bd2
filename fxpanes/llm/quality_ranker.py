"""Score documents by quality with a Bradley-Terry model of preferences.

Every pair of a good and a poor document is a preference. The model gives each
document a worth, a weighted sum of features of its whole text, and the chance
that one is preferred is the logistic function of the difference in worth. The
weights minimise the logistic loss on feature differences. A document passes
when its worth lies above a quantile of the training documents' worths: the
share of poor ones among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanes.llm.labelled import labelled_sample
from fxpanes.llm.words import SPACED, slices, split_words, text_slices

#: Classes of bytes whose share of a text is a feature.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"",
    b"!?",
    b"|",
    b"#$%&*+=@^~\\/<>_",
    b"()[]{}-`",
    bytes(range(128, 256)),
]
N_FEATURES = 2 * len(BYTE_CLASSES) + 7


def features(texts: pa.Array) -> np.ndarray:
    """A row of features for each text: shares of byte classes, and repetition and length of words."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    n = len(texts)
    if not n:
        return np.zeros((0, N_FEATURES))
    classes = np.full(256, len(BYTE_CLASSES), np.int64)
    for k, members in enumerate(BYTE_CLASSES):
        classes[list(members)] = k
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    sizes = np.diff(offsets)
    width = len(BYTE_CLASSES) + 1
    counts = np.bincount(np.repeat(np.arange(n) * width, sizes) + classes[data], minlength=n * width)
    shares = counts.reshape(n, width)[:, :-1] / np.maximum(sizes, 1)[:, None]

    words = split_words(texts, SPACED)
    rest = np.zeros((n, 7))
    lengths = words.ends - words.starts
    for i, (low, high) in enumerate(zip(words.bounds, words.bounds[1:])):
        own, count = words.hashes[low:high], high - low
        if count:
            distinct = len(np.unique(own))
            again = np.count_nonzero(own[1:] == own[:-1]) / count
            pairs = own[1:] * np.uint64(3) + own[:-1]
            rest[i] = (
                1,
                np.log1p(count),
                np.log(distinct / count),
                np.log((len(np.unique(pairs)) + 1) / count),
                np.sqrt(again),
                lengths[low:high].mean() / 10,
                np.log1p(lengths[low:high].max()),
            )
    return np.hstack([shares, np.sqrt(shares), rest])


class Ranker(NamedTuple):
    """Weights of scaled features, and the worth from which documents pass."""

    weights: np.ndarray
    threshold: float
    spread: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Worths as scores from 0 to 1, where documents at the threshold get 0.5."""
        return 1 / (1 + np.exp(-np.clip((rows @ self.weights - self.threshold) / self.spread, -30, 30)))


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = 60_000, penalty: float = 1e-4, seed: int = 0) -> Ranker:
    """Learn weights from preferences between good and poor rows, by Newton's method."""
    x, y = rows[good], rows[~good]
    if not len(x) or not len(y):
        return Ranker(np.zeros(rows.shape[1]), 0.0 if len(y) else -1.0, 1.0)
    scale = 1 / np.maximum(rows.std(0), 1e-6)
    draw = np.random.default_rng(seed)
    differences = (x[draw.integers(len(x), size=pairs)] - y[draw.integers(len(y), size=pairs)]) * scale
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
        slope = differences.T @ (chance - 1) / pairs + penalty * weights
        curve = (differences * (chance * (1 - chance))[:, None]).T @ differences / pairs
        weights -= np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
    weights *= scale
    worths = rows @ weights
    threshold = float(np.quantile(worths, len(y) / len(rows)))
    return Ranker(weights, threshold, max(float(worths.std()) / 4, 1e-9))


def trained(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> Ranker:
    """Fit on ``labels (doc_id, quality)``, 1 for good and 0 for poor documents.

    At most ``sample`` labelled rows are used, chosen by a hash of their ids; the
    driver receives their features only. Rows without label or document are
    skipped. Without labels of both kinds all documents score alike.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = pa.array(list(features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.record_batch({"features": rows, "label": batch.column("label")})

    found = labelled_sample(documents, labels, "quality", sample).mapInArrow(
        measure, "features array<double>, label int"
    )
    table = found.toArrow()
    rows = table.column("features").combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    good = table.column("label").to_numpy() == 1
    order = np.lexsort((*rows.T, good))  # tasks may end in any order
    return fit(rows[order], good[order])


def with_quality(documents: DataFrame, ranker: Ranker, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` from 0 to 1, higher for better ones; documents from 0.5 on pass.

    Null texts score as empty ones. All rows and other columns are kept; a
    column named ``score`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [ranker.score(features(part)) for part in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return documents.withColumn("score", score(F.col(text).cast("string")))
