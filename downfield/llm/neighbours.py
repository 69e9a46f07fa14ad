"""Nearest neighbours by largest inner product, found by counting hash collisions.

Vectors get one more component that gives all of them the same length, after
which the largest inner product is the smallest distance. Each block of vectors is
projected on random lines and sorted along each, once. A search opens a window
around the query on every line. A vector inside the windows of enough lines is
likely to be near and is compared exactly. If too few are near enough, all windows
widen together, which amounts to hashing again with wider buckets.

A window is a range of places in a line's order, so whether a vector lies in it is
told by its place: one comparison of small whole numbers per line and vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES = 96  # projections of each vector
REACH, INSIDE = 1.6, 0.89  # half a window, as a multiple of the radius, and the share of windows that hold a vector at that radius
ENOUGH = int(LINES * INSIDE - 1.3 * sqrt(LINES * INSIDE * (1 - INSIDE)))  # collisions that nine of ten such vectors have
WIDEN, SLACK = 1.25, 1.1  # growth of the radius; the search ends when the last neighbour lies within so many radii
TRIALS = 64  # vectors of a block whose own neighbours set the first radius
BLOCK_NUMBERS = 1 << 20  # components of the vectors of one block, 8 MB


class Block:
    """Vectors of one length, sorted along random lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        _, group, size = np.unique(vectors.view(f"V{vectors.dtype.itemsize * vectors.shape[1]}").ravel(),
                                   return_inverse=True, return_counts=True)
        if size.max() > k + 1:  # of equal vectors, only those with the smallest ids can be among the nearest
            order = np.argsort(group, kind="stable")
            place = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
            kept = np.sort(order[place <= k])
            ids, vectors = ids[kept], vectors[kept]
        self.ids, self.vectors, self.k = ids, vectors, k
        squares = (vectors**2).sum(1)
        self.longest = squares.max()
        random = np.random.default_rng(11)
        self.lines = random.standard_normal((LINES, vectors.shape[1] + 1))
        at = self.lines[:, :-1] @ vectors.T + self.lines[:, -1:] * np.sqrt(np.maximum(self.longest - squares, 0))
        order = np.argsort(at, 1)
        self.sorted = np.take_along_axis(at, order, 1)
        self.places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=self.places.dtype)[None], 1)
        trials = random.permutation(len(ids))[:TRIALS]
        score = np.sort(vectors[trials] @ vectors.T * np.sqrt(self.longest / squares[trials, None]), 1)
        self.radius = sqrt(max(np.median(2 * self.longest - 2 * score[:, -min(k + 1, len(ids))]), 1e-6 * self.longest))

    def search(self, own: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and inner products of the k nearest found, the query's own id left out, and how many vectors were compared."""
        scale = np.sqrt(self.longest / (query @ query))  # a query's length doesn't change its ranking
        centre = self.lines[:, :-1] @ query * scale
        wanted, radius = min(self.k, len(self.ids) - int((self.ids == own).sum())), self.radius
        while wanted:
            low = np.array([s.searchsorted(c - REACH * radius) for s, c in zip(self.sorted, centre)])
            high = np.array([s.searchsorted(c + REACH * radius, "right") for s, c in zip(self.sorted, centre)])
            low, width = (x.astype(self.places.dtype)[:, None] for x in (low, high - low))
            hits = np.add.reduce((self.places - low < width).view(np.uint8), 0, np.uint8)  # places before low wrap round to large ones
            found = np.flatnonzero(hits >= ENOUGH)
            found = found[self.ids[found] != own]
            if len(found) >= wanted:
                score = self.vectors[found] @ query
                best = np.flatnonzero(score >= np.partition(score, -wanted)[-wanted])
                best = best[np.lexsort((self.ids[found[best]], -score[best]))][:wanted]
                distance = 2 * self.longest - 2 * scale * score[best[-1]]
                if distance <= (SLACK * radius) ** 2 or width.min() >= len(self.ids):
                    return self.ids[found[best]], score[best], len(found)
            radius *= WIDEN
        return self.ids[:0], np.zeros(0), 0


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """The k vectors nearest to each query: query_id, rank, vec_id, score.

    Both tables have ``id`` (long) and ``vector`` (array of double). Rows that usable
    turns away take no part; vectors meet only those with as many components. A query
    isn't its own neighbour. Of equal scores the smaller id comes first; with fewer
    than k candidates, all are returned. Every query visits every block of vectors.
    A block's vectors come first to its task and are indexed once; its queries pass by
    after them, so a task holds one block, however many queries there are.
    """
    of = lambda rows: rows.where(usable(F.col("vector"))).select(F.size("vector").alias("size"), "id", "vector")
    vectors, queries = of(vectors), of(queries)
    count = 1 + (vectors.agg(F.sum(F.greatest("size", F.lit(32)))).first()[0] or 0) // block_numbers
    rows = vectors.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(count)), "asks": F.lit(False)})
    asked = queries.withColumns({"block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1))), "asks": F.lit(True)})
    order = ["block", "size", "asks"]
    work = rows.unionByName(asked).repartitionById(int(count), F.col("block").cast("int")).sortWithinPartitions(*order).select(*order, "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index, current = [], None, None
        for batch in batches:
            block, size, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in (*order, "id"))
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(size) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
                values = batch.column("vector").slice(start, end - start).flatten().to_numpy(zero_copy_only=False).reshape(end - start, -1)
                if (block[start], size[start]) != current:
                    held, index, current = [], None, (block[start], size[start])
                if not asks[start]:
                    held.append((ids[start:end], values))
                    continue
                if held:
                    index, held = Block(*map(np.concatenate, zip(*held)), k), []
                if index is not None:
                    found = [index.search(i, q) for i, q in zip(ids[start:end], values)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids[start:end], [len(x) for x, *_ in found])), pa.array(np.concatenate([x for x, *_ in found])),
                         pa.array(np.concatenate([s for _, s, _ in found]))], ["query_id", "vec_id", "score"])

    found = work.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for each row whose vec_id is divisible by 20."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    return nearest(rows, rows.where(F.col("id") % 20 == 0), 20)
