"""Whitening of embeddings: uncorrelated components of variance 1.

The centred vectors are reduced to one triangular factor, block by block within each
task and then factor by factor, so nothing larger than that small square leaves a task.
Its singular values and vectors (see `bidiagonal`) give the directions. The vectors are
whole numbers, so sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.bidiagonal import leading_directions
from lakeload.llm.top_k import matrix
from lakeload.workspace import materialise

TOGETHER = 16  # factors that one task merges


@dataclass(frozen=True)
class Whitening:
    """What was learned from `n` distinct vectors with the component-wise `sums`.

    directions has a unit column for each component, variances their eigenvalues,
    explained their share of the whole variance. identity_error is how far the
    covariance of the whitened vectors is from the identity, at most.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n times the centred vectors, exact."""
        return scaled_deviations(vectors, self.n, self.sums)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.n @ self.directions / np.sqrt(self.variances)


def scaled_deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    if len(vectors) and int(np.abs(vectors).max()) * n >= 1 << 62:
        raise OverflowError("vectors times their number do not fit 64 bits")
    return n * vectors - sums


def task_sums(vectors: DataFrame, kind: str, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `part` over all blocks of vectors. It has a bounded number of entries, whatever the number of rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part(matrix(b["vector"], width)) for b in batches if b.num_rows)
        total = next(parts, None)
        for more in parts:
            total = total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = vectors.select("vector").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([r["value"] for r in rows])


def triangular_factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of all centred vectors: R'R is their number times their covariance."""
    width = len(sums)

    def merge(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for block in blocks:
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        if len(factor):
            square = np.vstack([factor, np.zeros((width - len(factor), width))])
            yield pa.RecordBatch.from_arrays([pa.array([square.ravel()], pa.list_(pa.float64()))], ["factor"])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from merge(scaled_deviations(matrix(b["vector"], width), n, sums) / n for b in batches if b.num_rows)

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from merge(x.reshape(width, width) for b in batches for x in [b["factor"].flatten().to_numpy().reshape(-1, width)[i:i + width] for i in range(0, b.num_rows * width, width)])

    factors = materialise(vectors.select("vector").mapInArrow(reduce_rows, "factor array<double>"), "factors")
    while (left := factors.count()) > 1:
        factors = materialise(factors.repartition(-(-left // TOGETHER)).mapInArrow(reduce_factors, "factor array<double>"), "factors")
    return np.array(factors.first()["factor"]).reshape(width, width)


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn up to `components` directions from the distinct rows of `vectors` (vector array<long>, none null, all of one length).

    Directions without variance are left out. None if there is no vector.
    """
    distinct = materialise(vectors.select("vector").distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return None
    width = distinct.select(F.size("vector")).first()[0]
    sums = task_sums(distinct, "long", width, lambda x: x.sum(axis=0)).astype(np.int64)
    factor = triangular_factor(distinct, n, sums)
    squares, directions = leading_directions(factor, components)
    model = Whitening(n, sums, directions, squares / n, squares / np.square(factor).sum() if len(squares) else squares, 0.0)
    if not len(squares):
        return model

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    total = task_sums(distinct, "double", width, moments) / n
    mean, square = total[:len(squares)], total[len(squares):].reshape(len(squares), -1)
    error = np.abs(square - np.outer(mean, mean) - np.eye(len(squares))).max()
    return Whitening(n, sums, directions, model.variances, model.explained, float(error))


SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every vector's place on each of the leading components, one row for each pair.

    `vectors` has vec_id and vector (whole numbers). Components are numbered from 1 by
    falling variance and have variance 1 over the distinct vectors, so that copies do
    not weigh more; deviation is the exact squared distance from the mean, times n
    squared. Rows with a null vector are left out, as are those of another length than
    most, and repeated rows give repeated results. There are fewer components if fewer
    have any variance, so none for an empty table or for equal vectors. Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "vector").filter("vector is not null")
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size("vector") == (usual["size"] if usual else 0))
    model = fit(rows, components) if usual and usual["size"] else None
    if model is None or not len(model.variances):
        return spark.createDataFrame([], SCHEMA)
    shared = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = len(model.variances)
        for batch in batches:
            x, size = matrix(batch["vector"], len(model.sums)), batch.num_rows
            away = model.deviations(x)
            if size and int(np.abs(away).max()) ** 2 * away.shape[1] >= 1 << 63:
                raise OverflowError("a squared deviation does not fit 64 bits")
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(size), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, model.n)), pa.array(np.repeat(np.square(away).sum(axis=1), k)), pa.array(model.whiten(x).ravel()),
                pa.array(np.tile(model.explained, size)), pa.array(np.full(size * k, model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, SCHEMA)
