"""Exact nearest vectors by inner product, over sorted component lists.

For each dimension, a block of vectors is one list sorted by that component. All
queries read every list from its best end at the same pace. What they have read of a
vector, and the lists' current values for the rest, bound its score from above. Only
vectors whose bound reaches a query's k-th best score so far are read to the end. The
bounds of many queries are one matrix product, so a pair that is dropped costs little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.workspace import materialise

QUERIES = 4096  # asked in one pass over the vectors
BLOCK = 8192  # vectors in one set of sorted lists
ABREAST = 256  # queries that read the lists together
PAIRS = 1 << 16  # pairs whose scores are resolved at once


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component times `scale`, rounded down; null if one is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of `width` components; missing ones are 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.repeat(np.arange(len(vectors)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


class SortedLists:
    """A block of vectors as one ascending list of components per dimension, of which
    three quarters are read before vectors are dropped."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lists, unread = np.sort(vectors, axis=0), len(ids) // 4
        # What is not read yet counts as the last value read, from either end.
        self.known = np.concatenate([np.maximum(vectors, lists[unread]), np.minimum(vectors, lists[-1 - unread])], axis=1).astype(float)
        self.largest = np.abs(lists[[0, -1]].astype(float)).max(axis=0)

    def scores(self, queries: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The inner products of queries i and vectors j."""
        parts = [np.einsum("ij,ij->i", queries[i[at : at + PAIRS]], self.vectors[j[at : at + PAIRS]]) for at in range(0, len(i), PAIRS)]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def near(self, queries: np.ndarray, own: np.ndarray, bar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of queries, ids and scores of all pairs that may be among a query's `k`
        best, but for its `own` id. Scores below `bar` are of no use to a query."""
        upper = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1).astype(float) @ self.known.T
        upper += 1e-9 * (np.abs(queries.astype(float)) @ self.largest)[:, None]  # for rounding
        upper[own[:, None] == self.ids] = -np.inf
        fresh = np.flatnonzero(np.isneginf(bar))
        if len(fresh) and len(self.ids) > k:
            first = np.argpartition(upper[fresh], -k, axis=1)[:, -k:]
            bar = bar.copy()
            bar[fresh] = self.scores(queries, np.repeat(fresh, k), first.ravel()).reshape(-1, k).min(axis=1)
        i, j = np.nonzero((upper >= bar[:, None]) & (upper > -np.inf))
        scores = self.scores(queries, i, j)
        good = scores >= bar[i]
        return i[good], self.ids[j[good]], scores[good]


class Best:
    """The `k` best vectors of each query among the blocks seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.bar = np.full(len(ids), -np.inf)
        self.found = [tuple(np.zeros(0, np.int64) for _ in range(3)) for _ in range(0, len(ids), ABREAST)]

    def add(self, lists: SortedLists) -> None:
        for part, at in enumerate(range(0, len(self.ids), ABREAST)):
            some = slice(at, at + ABREAST)
            more = lists.near(self.queries[some], self.ids[some], self.bar[some], self.k)
            place, near, scores = (np.concatenate(c) for c in zip(self.found[part], more, strict=True))
            order = np.lexsort((near, -scores, place))
            place = place[order]
            rank = np.arange(len(place)) - np.searchsorted(place, place)
            self.found[part] = place[rank < self.k], near[order][rank < self.k], scores[order][rank < self.k]
            last = rank == self.k - 1
            self.bar[at + place[last]] = scores[order][last]

    def rows(self) -> pa.RecordBatch:
        place = np.concatenate([part * ABREAST + found[0] for part, found in enumerate(self.found)])
        near, scores = (np.concatenate([found[c] for found in self.found]) for c in (1, 2))
        return pa.RecordBatch.from_arrays([pa.array(self.ids[place]), pa.array(near), pa.array(scores)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each of `queries`, the `k` highest inner products with the other `vectors`.

    Both have vec_id and vector (integers). Returns query_id, rank from 1, vec_id
    and score; ties go to the smaller vec_id. A query never finds its own vec_id,
    and finds all others if there are fewer than `k`. Null vectors take no part;
    shorter ones count as 0 where they end; rows repeated with their vec_id are
    one. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = materialise(vectors.select("vec_id", "vector").filter("vector is not null").dropDuplicates(["vec_id"]), "vectors")
    queries = materialise(queries.select("vec_id", "vector").filter("vector is not null").dropDuplicates(["vec_id"]), "queries")
    width = max(t.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0] for t in (vectors, queries))
    passes = -(-queries.count() // QUERIES)
    found = []
    for i in range(passes):
        asked = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow().combine_chunks()  # about QUERIES rows
        if not asked.num_rows:
            continue
        shared = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(), matrix(asked["vector"].combine_chunks(), width)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best, held, rows = Best(*shared.value, k), [], 0

            def read() -> None:
                table = pa.Table.from_batches(held).combine_chunks()
                best.add(SortedLists(table["vec_id"].to_numpy(), matrix(table["vector"].combine_chunks(), width)))

            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    part = batch.slice(at, BLOCK)
                    if held and rows + part.num_rows > BLOCK:
                        read()
                        held, rows = [], 0
                    held.append(part)
                    rows += part.num_rows
            if held:
                read()
            yield best.rows()

        found.append(materialise(vectors.mapInArrow(search, "query_id long, vec_id long, score long"), "found"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
