"""Exact search for the vectors with the largest inner products, block by block.

Vectors are kept in blocks of neighbouring ids. A block knows the largest and
smallest value of each component, so their products with a query's components,
summed, bound every score inside. Each query takes blocks from the highest
bound down and stops when the next bound lies below its k-th best score so far.

Blocks are dealt out to shelves. Each shelf is read by one task that holds its
few blocks in memory, while all queries pass by in chunks; the best of each
shelf are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxpanes.runtime import written

BLOCK_ROWS = 1024
SHELF_BLOCKS = 8
QUERY_ROWS = 256

#: Sums up to this size are exact in floating point, where products are fastest.
_EXACT = 2.0**53


def _packed(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Runs of ``rows`` vectors as one row: ids and values as binary matrices."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, rows):
                part = batch.slice(low, rows)
                matrix = np.zeros((part.num_rows, width), "<i8")
                for row, values in zip(matrix, part.column("vector")):
                    row[: len(values)] = values.values.to_numpy()
                ids = part.column("vec_id").to_numpy().astype("<i8")
                yield pa.record_batch({"ids": [ids.tobytes()], "matrix": [matrix.tobytes()]})

    return vectors.mapInArrow(pack, "ids binary, matrix binary")


def _largest(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties by smaller id."""
    if len(scores) > k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class _Shelf:
    """A few blocks with their bounds."""

    def __init__(self, blocks: list[tuple[np.ndarray, np.ndarray]]):
        self.blocks = blocks
        self.tops = np.array([matrix.max(0) for _, matrix in blocks])
        self.bottoms = np.array([matrix.min(0) for _, matrix in blocks])
        self.reach = float(np.abs([self.tops, self.bottoms]).max(initial=0))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query its best ids and scores on this shelf."""
        exact = np.abs(queries).max(initial=0) * self.reach * max(1, queries.shape[1]) < _EXACT
        kind = np.float64 if exact else np.int64
        queries = queries.astype(kind)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        bounds = up @ self.tops.astype(kind).T + down @ self.bottoms.astype(kind).T
        order = np.argsort(-bounds, axis=1, kind="stable")
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        active = np.arange(len(ids))
        for turn in range(len(self.blocks)):
            passes = [len(best[q][0]) < k or bounds[q, order[q, turn]] >= best[q][1][-1] for q in active]
            active = active[np.array(passes, bool)]
            for block in np.unique(order[active, turn]):
                own = active[order[active, turn] == block]
                block_ids, matrix = self.blocks[block]
                scores = (queries[own] @ matrix.astype(kind).T).astype(np.int64)
                for q, row in zip(own, scores):
                    other = block_ids != ids[q]
                    found = np.concatenate([best[q][0], block_ids[other]]), np.concatenate([best[q][1], row[other]])
                    best[q] = _largest(*found, k)
        return best


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the highest inner products.

    Both tables have ``vec_id`` and ``vector``, an array of integers. A vector
    with the query's own id is no candidate. Ties go to the smaller ``vec_id``;
    queries with fewer candidates get them all. Shorter vectors count as padded
    with zeros. Rows without id or vector, or with a null component, take no
    part; a query repeated under one id is searched once. Other columns are
    ignored, and empty tables give an empty result.
    """
    whole = lambda t: t.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")).filter(
        "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    )
    vectors, queries = whole(vectors), whole(queries).dropDuplicates(["vec_id"])
    width = max(t.agg(F.max(F.size("vector"))).first()[0] or 0 for t in (vectors, queries))
    blocks = written(_packed(vectors.sort("vec_id"), width, BLOCK_ROWS), "vector-blocks")
    shelves = max(1, -(-blocks.count() // SHELF_BLOCKS))
    chunks = written(_packed(queries, width, QUERY_ROWS), "query-chunks")

    stocked = blocks.select(F.pmod(F.xxhash64("ids"), F.lit(shelves)).cast("int").alias("shelf"), F.lit(0).alias("kind"), "ids", "matrix")
    asked = chunks.select(F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))).alias("shelf"), F.lit(1).alias("kind"), "ids", "matrix")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, stock, shelf = None, [], None
        for batch in batches:
            for number, kind, ids, matrix in zip(*batch.columns):
                if number != at:
                    at, stock, shelf = number, [], None
                ids = np.frombuffer(ids.as_buffer(), "<i8")
                matrix = np.frombuffer(matrix.as_buffer(), "<i8").reshape(len(ids), width)
                if kind.as_py() == 0:
                    stock.append((ids, matrix))
                elif stock:
                    shelf = shelf or _Shelf(stock)
                    found = shelf.search(ids, matrix, k)
                    yield pa.record_batch(
                        {
                            "query_id": np.repeat(ids, [len(own) for own, _ in found]),
                            "vec_id": np.concatenate([own for own, _ in found]),
                            "score": np.concatenate([scores for _, scores in found]),
                        }
                    )

    found = (
        stocked.union(asked)
        .repartition(shelves, "shelf")
        .sortWithinPartitions("shelf", "kind")
        .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
