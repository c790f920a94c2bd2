"""Encode texts as byte-pair tokens and decode them again, whatever their length.

The vocabulary comes from the JSON file of a byte-level BPE tokenizer. Most
texts fall into short words that are encoded on their own. A long run without
any split (base64 data, a line of dashes, a script without spaces) is encoded
as a tree: its leaves in parallel, then the token lists are concatenated
pairwise. A join may have cut a token, so the tokens around it are encoded
again in a window that grows until its first and last token equal those of the
two sides. Byte-pair encoding is right exactly if it is right for each two
neighbouring tokens, so the joined list is what encoding the whole run gives.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a byte-level tokenizer splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

VOCABULARY = "byte_bpe_50k.json"


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from 256 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """A tokenizer whose special tokens in a text are taken as such."""

    def __init__(self, path: str, leaf: int = 4096):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        byte = _byte_characters()
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        ranks = {
            bytes(byte[c] for c in token): rank
            for token, rank in described["model"]["vocab"].items()
            if token not in special
        }
        self.leaf = leaf
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special
        )
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.unsplit = regex.compile(rf"\S{{{leaf}}}|\s{{{leaf}}}")
        self.split = regex.compile(SPLIT)
        self.space = regex.compile(r"\s+")

    def encode(self, text: str) -> np.ndarray:
        if self.unsplit.search(text) is None:
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")
        parts, at = [], 0
        for match in self.special.finditer(text):
            parts += [*self._encode_ordinary(text[at : match.start()]), self._short(match[0])]
            at = match.end()
        parts += self._encode_ordinary(text[at:])
        return np.concatenate([np.zeros(0, "<u4"), *parts])

    def _short(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def _encode_ordinary(self, text: str) -> list[np.ndarray]:
        """Token lists of a text without special tokens; its long words go through the tree."""
        parts, at, last = [], 0, 0
        for match in self.split.finditer(text):
            if match.end() - match.start() > self.leaf:
                # White space right before is a piece of its own; at the end of a text it would join the piece before it.
                cut = last if self.space.fullmatch(text, last, match.start()) else match.start()
                parts += [self._short(text[at:cut]), self._short(text[cut : match.start()]), self._encode_run(match[0])]
                at = match.end()
            last = max(at, match.start())
        return [*parts, self._short(text[at:])]

    def _encode_run(self, run: str) -> np.ndarray:
        leaves = [run[i : i + self.leaf] for i in range(0, len(run), self.leaf)]
        level = [np.array(ids, "<u4") for ids in self.encoding.encode_ordinary_batch(leaves)]
        while len(level) > 1:
            joined = [self._join(x, y) for x, y in zip(level[::2], level[1::2])]
            level = joined + level[len(joined) * 2 :]
        return level[0]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of two neighbouring parts of one run as if encoded together."""
        size = 4
        while True:
            x, y = left[-size:], right[:size]
            try:
                window = self.encoding.decode_bytes([*x.tolist(), *y.tolist()]).decode("utf-8")
            except UnicodeDecodeError:  # the window's edge cuts a character
                size += 1
                continue
            middle = np.array(self.encoding.encode_ordinary(window), "<u4")
            if (len(x) == len(left) or middle[0] == x[0]) and (len(y) == len(right) or middle[-1] == y[-1]):
                return np.concatenate([left[: len(left) - len(x)], middle, right[len(y) :]])
            size *= 2

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` for each row of ``documents (doc_id, text)``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the
    form in which training reads them. Null texts count as empty and have no
    tokens. ``path`` must lead to the vocabulary file on every executor. Rows
    are encoded one by one, so repeated rows and other columns don't matter.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(path)
        for batch in batches:
            ids = [tokenizer.encode(text.as_py() or "").tobytes() for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id bigint, ids binary")


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, text``: the texts that the rows of ``encoded`` stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(path)
        for batch in batches:
            texts = [tokenizer.decode(np.frombuffer(ids.as_buffer(), "<u4")) for ids in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, text string")
