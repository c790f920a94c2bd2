"""Score toxicity with a small bidirectional recurrent network over words and their characters.

Each word enters the network as a few numbers: the evidence for toxicity of
the word itself and the strongest evidence among its runs of characters, so
inflected or joined forms of an insult speak too. Evidence is a smoothed log
ratio of toxic and clean training documents that hold the word or run. A gated
recurrent network reads every window of words in both directions, attention
pools its states, and the most toxic of all overlapping windows speaks for the
document.

Training runs in numpy on a bounded sample. Scoring runs in the tasks, on whole
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanes.llm.labelled import labelled_sample
from fxpanes.llm.words import ALPHANUMERIC, Words, split_words, text_slices

#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 32, 16
#: Lengths in bytes of the character runs; each length and whole words have a table of evidence.
RUNS = (4, 5)
TABLE_BITS = 18
HIDDEN = 8


def _places(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For whole words and each run length: table places, and the word that each belongs to."""
    yield (words.hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64), np.arange(len(words.hashes))
    data = words.lowered.astype(np.uint64)
    rest = np.zeros(len(data), np.int64)  # bytes left in the word from here on
    lengths = words.ends - words.starts
    word_of = np.repeat(np.arange(len(lengths)), lengths)
    inside = words.lowered != 0
    rest[inside] = np.repeat(words.ends, lengths) - np.flatnonzero(inside)
    owner = np.zeros(len(data), np.int64)
    owner[inside] = word_of
    for size in RUNS:
        starts = np.flatnonzero(rest >= size)
        code = np.zeros(len(starts), np.uint64)
        for k in range(size):
            code = code * np.uint64(0x100000001B3) + data[starts + k]
        code = (code + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        yield (code >> np.uint64(64 - TABLE_BITS)).astype(np.int64), owner[starts]


def _inputs(words: Words, tables: np.ndarray) -> np.ndarray:
    """The network's input for each word: evidence of the word and of its strongest run by length."""
    out = np.zeros((len(words.hashes), len(RUNS) + 1), np.float32)
    for k, (places, owners) in enumerate(_places(words)):
        if len(places):
            first = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
            out[owners[first], k] = np.maximum.reduceat(tables[k][places], first)
    return out


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of every overlapping window, and the text it belongs to."""
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP)), 0)
    texts = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[texts] + number * STEP
    return starts, np.minimum(starts + WINDOW, bounds[texts + 1]), texts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Gated recurrent units in both directions, attention over their states, one logit."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        inputs, gates = len(RUNS) + 2, 3 * HIDDEN
        self.weights = {
            f"{name}{side}": draw.normal(0, 0.3, shape).astype(np.float32)
            for side in "fb"
            for name, shape in (("in", (inputs, gates)), ("state", (HIDDEN, gates)))
        } | {"look": draw.normal(0, 0.3, 2 * HIDDEN).astype(np.float32), "out": draw.normal(0, 0.3, 2 * HIDDEN + 1).astype(np.float32)}

    def _read(self, x: np.ndarray, real: np.ndarray, side: str, steps: list | None) -> np.ndarray:
        """States after each word; padding leaves the state as it is. All arrays go word by word first."""
        gates = x @ self.weights[f"in{side}"]
        recur, h = self.weights[f"state{side}"], np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((WINDOW, x.shape[1], HIDDEN), np.float32)
        for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
            own = h @ recur
            both = _sigmoid(gates[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            keep, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
            if steps is not None:
                steps.append((t, h, own, keep, reset, new))
            h = h + real[t, :, None] * (1 - keep) * (new - h)
            states[t] = h
        return states

    def _forward(self, x: np.ndarray, real: np.ndarray, tape: dict | None = None) -> np.ndarray:
        steps = {side: None if tape is None else [] for side in "fb"}
        states = np.concatenate([self._read(x, real, side, steps[side]) for side in "fb"], axis=2)
        look = states @ self.weights["look"] - 1e9 * (1 - real)
        share = np.exp(look - look.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if tape is not None:
            tape |= {"states": states, "share": share, "pooled": pooled, "steps": steps}
        return pooled @ self.weights["out"][:-1] + self.weights["out"][-1]

    def gradients(self, x: np.ndarray, real: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss, by backpropagation through time."""
        tape: dict = {}
        slope = ((_sigmoid(self._forward(x, real, tape)) - toxic) / len(toxic)).astype(np.float32)
        states, share, pooled = tape["states"], tape["share"], tape["pooled"]
        out = {"out": np.append(slope @ pooled, slope.sum())}
        d_pooled = slope[:, None] * self.weights["out"][:-1]
        along = np.einsum("bh,tbh->tb", d_pooled, states)
        d_look = share * (along - (share * along).sum(0))
        out["look"] = np.einsum("tb,tbh->h", d_look, states)
        d_states = share[:, :, None] * d_pooled + d_look[:, :, None] * self.weights["look"]
        for side, part in (("f", slice(HIDDEN)), ("b", slice(HIDDEN, None))):
            recur, d_h = self.weights[f"state{side}"], np.zeros((len(toxic), HIDDEN), np.float32)
            d_recur, d_gates = np.zeros_like(recur), np.empty((WINDOW, len(toxic), 3 * HIDDEN), np.float32)
            for t, h, own, keep, reset, new in reversed(tape["steps"][side]):
                d_h = d_h + d_states[t, :, part]
                moved = d_h * real[t, :, None]
                d_new = moved * (1 - keep) * (1 - new**2)
                d_keep = moved * (h - new) * keep * (1 - keep)
                d_reset = d_new * own[:, 2 * HIDDEN :] * reset * (1 - reset)
                d_gates[t] = np.hstack([d_keep, d_reset, d_new])
                d_own = np.hstack([d_keep, d_reset, d_new * reset])
                d_recur += h.T @ d_own
                d_h = d_h - moved * (1 - keep) + d_own @ recur.T
            out[f"state{side}"] = d_recur
            out[f"in{side}"] = np.einsum("tbi,tbg->ig", x, d_gates)
        return out

    def logits(self, inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray, batch: int = 1024) -> np.ndarray:
        """A logit for each window of words."""
        parts = [self._forward(*gathered(inputs, starts[i : i + batch], ends[i : i + batch])) for i in range(0, len(starts), batch)]
        return np.concatenate([np.zeros(0, np.float32), *parts])


def gathered(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of windows with a constant added, zero where a window is shorter, and a mask of real words."""
    at = starts + np.arange(WINDOW)[:, None]
    real = (at < ends).astype(np.float32)
    x = inputs[np.minimum(at, len(inputs) - 1)] * real[:, :, None]
    return np.concatenate([x, real[:, :, None]], axis=2), real


class Scorer(NamedTuple):
    """Evidence tables, the network, and the logistic curve from its logit to a score."""

    tables: np.ndarray
    network: Network
    slope: float
    middle: float

    def score(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, ALPHANUMERIC)
        starts, ends, owners = _windows(words.bounds)
        most = np.full(len(texts), -30.0)
        if len(starts):
            np.maximum.at(most, owners, self.network.logits(_inputs(words, self.tables), starts, ends))
        return _sigmoid(self.slope * (most - self.middle))


def _evidence(holders: np.ndarray, sizes: np.ndarray, prior: float = 2.0) -> np.ndarray:
    """Log ratio of toxic and clean documents that hold a word or run; near 0 where few do."""
    toxic, clean = (holders[kind] * (sizes.max() / max(1, sizes[kind])) for kind in (1, 0))
    return np.log((toxic + prior) / (clean + prior)).astype(np.float32)


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 4, folds: int = 4, seed: int = 0) -> Scorer:
    """Train on texts marked toxic or not.

    The evidence that a training text is read with comes from the other folds,
    as it will for texts never seen. Each round picks the window that now speaks
    for each document and trains on those.
    """
    draw = np.random.default_rng(seed)
    toxic = toxic.astype(int)
    fold = draw.permutation(len(texts)) % folds
    holders = np.zeros((folds, 2, len(RUNS) + 1, 1 << TABLE_BITS), np.float32)
    parts, first = [], 0
    for part in text_slices(texts):  # so that work arrays stay small
        words = split_words(part, ALPHANUMERIC)
        text_of = first + np.repeat(np.arange(len(part)), np.diff(words.bounds))
        for k, (places, owners) in enumerate(_places(words)):
            held = np.unique(text_of[owners] << TABLE_BITS | places)
            owner, place = held >> TABLE_BITS, held & ((1 << TABLE_BITS) - 1)
            np.add.at(holders, (fold[owner], toxic[owner], k, place), 1)
        parts.append((words, fold[text_of]))
        first += len(part)
    sizes = np.array([[np.sum((fold == f) & (toxic == kind)) for kind in (0, 1)] for f in range(folds)])
    others = [_evidence(holders.sum(0) - holders[f], sizes.sum(0) - sizes[f]) for f in range(folds)]
    inputs = [np.zeros((0, len(RUNS) + 1), np.float32)]
    for words, folds_of in parts:
        own = np.zeros((len(words.hashes), len(RUNS) + 1), np.float32)
        for f in range(folds):
            own[folds_of == f] = _inputs(words, others[f])[folds_of == f]
        inputs.append(own)
    inputs = np.concatenate(inputs)
    counts = np.concatenate([np.zeros(1, np.int64), *(np.diff(words.bounds) for words, _ in parts)])
    bounds = np.cumsum(counts)
    del parts

    network = Network(seed)
    starts, ends, owners = _windows(bounds)
    best = np.zeros(len(texts), np.int64)
    full = np.flatnonzero(np.diff(bounds))
    strength = np.array([inputs[a:b].sum(1).max() for a, b in zip(starts, ends)], np.float32)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in network.weights.items()}
    step = 0
    for turn in range(rounds + 1):
        order = np.lexsort((strength, owners))
        best[owners[order]] = order  # the last, strongest window stays
        if turn == rounds or not len(full):
            break
        for _ in range(max(2, 6_000 // max(1, len(full)))):
            shuffled = draw.permutation(full)
            for part in np.array_split(shuffled, -(-len(full) // 128)):
                chosen, step = best[part], step + 1
                slopes = network.gradients(*gathered(inputs, starts[chosen], ends[chosen]), toxic[part])
                for name, slope in slopes.items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    size = 0.01 / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                    network.weights[name] -= (size * mean).astype(np.float32)
        strength = network.logits(inputs, starts, ends)
    return Scorer(_evidence(holders.sum(0), sizes.sum(0)), network, *_curve(strength[best[full]], toxic[full]))


def _curve(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve: the middle parts toxic from clean documents with fewest errors."""
    if not toxic.any() or toxic.all():
        return 1.0, 0.0 if toxic.any() else 30.0
    order = np.argsort(logits, kind="stable")
    below = np.concatenate([[0], np.cumsum(toxic[order])])  # toxic documents missed by each cut
    above = np.concatenate([np.cumsum(1 - toxic[order][::-1])[::-1], [0]])
    errors = below / toxic.sum() + above / (1 - toxic).sum()
    cut = int(np.median(np.flatnonzero(errors == errors.min())))
    edges = np.concatenate([[logits.min()], logits[order], [logits.max()]])
    return 1.0, float(edges[cut : cut + 2].mean())


def trained(documents: DataFrame, labels: DataFrame, sample: int = 2_000, longest: int = 20_000) -> Scorer:
    """Train on ``labels (doc_id, toxic)``, 1 for toxic and 0 for clean documents.

    Up to ``sample`` documents of each kind are used, chosen by a hash of their
    ids among those of ``longest`` bytes or less, so the driver holds at most
    ``2 * sample * longest`` bytes of text. Rows without label or document are
    skipped. Without labels of both kinds all documents score alike.
    """
    short = documents.filter(F.octet_length("text") <= longest)
    kinds = [labelled_sample(short, labels.filter(F.col("toxic") == kind), "toxic", sample) for kind in (0, 1)]
    table = kinds[0].union(kinds[1]).orderBy(F.xxhash64("text"), "text", "label").toArrow()
    return fit(table.column("text").combine_chunks(), table.column("label").to_numpy() == 1)


def with_toxicity(documents: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity`` from 0 to 1, higher for toxic ones.

    Every window of the whole text is read. Null, empty and wordless texts get
    the lowest score. All rows and other columns are kept; a column named
    ``toxicity`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [scorer.score(part).astype(np.float64) for part in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return documents.withColumn("toxicity", score(F.col(text).cast("string")))
