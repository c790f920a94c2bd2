"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A column of texts arrives from Spark as one Arrow buffer. Its bytes are
lowered and split in whole-array steps, so a task spends tens of nanoseconds
a word, and memory follows the slice in work, not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1


def _table(is_word) -> np.ndarray:
    """For each byte the byte it stands for in a word, A-Z lowered; 0 parts words."""
    table = np.zeros(256, np.uint8)
    for byte in range(1, 256):
        if is_word(byte):
            table[byte] = byte + 32 if 65 <= byte <= 90 else byte
    return table


#: Words are runs of anything but ASCII white space. A zero byte belongs to
#: such words, so it is mapped to a byte that UTF-8 never uses.
SPACED = _table(lambda byte: byte != 32 and not 9 <= byte <= 13)
SPACED[0] = 255
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = _table(lambda byte: byte >= 128 or chr(byte).isalnum())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_LENGTH = SLICE_BYTES * 2
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_LENGTH, n + 1)
    if not _POWERS or len(_POWERS[0][0]) < size:
        _POWERS[0] = (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
    return _POWERS[0]


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    lowered: np.ndarray

    def text(self, word: int) -> str:
        return self.lowered[self.starts[word] : self.ends[word]].tobytes().decode("utf-8", "replace")


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Lowered words of each text; null and empty texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    if first == last:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8))
    lowered = table[np.frombuffer(texts.buffers()[2], np.uint8)[first:last]]
    offsets = offsets - first
    inside = np.zeros(len(lowered) + 1, bool)
    inside[:-1] = lowered != 0
    opens, closes = inside[:-1].copy(), inside[:-1].copy()
    parted = np.zeros(len(lowered) + 1, bool)
    parted[offsets] = True
    opens[1:] &= ~inside[:-2] | parted[1:-1]
    closes &= ~inside[1:] | parted[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(_hashes(lowered, starts, ends), starts, ends, np.searchsorted(starts, offsets), lowered)


def _hashes(lowered: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word, from running sums over blocks of whole words."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        high = int(ends[to - 1])
        up, down = _power_tables(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[lowered[low:high]] * up[: high - low], out=sums[1:])
        begin, end = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[end] - sums[begin]) * down[begin])
        at = to
    return out


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out + np.uint64(size))


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs holding about ``SLICE_BYTES``, one text at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield texts.slice(low, high - low)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows holding about ``SLICE_BYTES`` of text."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(column)):
            yield batch.slice(at, len(texts))
            at += len(texts)


class HashFilter:
    """A bitmap of fixed size that tells which hashes surely lack a partner.

    It holds one bit for each value of a hash's top ``BITS`` bits, so what is
    sent to the tasks is one mebibyte whatever the number of hashes. Hashes
    that pass by chance cost time only: an exact join follows.
    """

    BITS = 23

    def __init__(self, frame, column: str):
        from pyspark.sql import functions as F

        places = frame.select(F.shiftrightunsigned(column, 64 - self.BITS).alias("place")).distinct().toArrow()
        bits = np.zeros(1 << self.BITS, bool)
        bits[places.column("place").drop_null().to_numpy()] = True
        self.packed = np.packbits(bits, bitorder="little")

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        places = hashes >> np.uint64(64 - self.BITS)
        return (self.packed[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
