"""Whitened embeddings: uncorrelated components of unit variance.

Entries are first rounded down to steps of 1/64. Sums and products of such whole numbers
are exact, so the covariance does not depend on how Spark deals out the rows. It is taken
over distinct vectors, so copies don't weigh more. The covariance matrix has the size of
one vector squared; its leading eigenvectors are found on the driver and applied in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.llm.spectrum import leading_eigenvectors
from trendscope.llm.storage import materialize

COMPONENTS = 16
STEPS = 64
OFFSET = 1_000_000
#: Entries beyond this size count as this size, so that whole numbers stay exact as doubles.
LARGEST = 1 << 52
#: Rows of a batch taken at a time.
BLOCK_ROWS = 4096

RESULT = """vec_id long, component int, n long, deviation long, whitened double,
    explained double, identity_error double"""


def _whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and its entries as whole numbers, without vectors that lack a finite entry."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + OFFSET
    rows = embeddings.where(finite & (F.size("embedding") > 0))
    return rows.select(F.col("vec_id").cast("long"), F.transform(entries, whole).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with their vectors as the rows of a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def _sums(fit: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, [0] * size
        for _, x in _blocks(batches):
            rows += len(x)
            # Halves of the numbers add up without overflow.
            high, low = (x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist()
            total = [t + (h << 32) + l for t, h, l in zip(total, high, low, strict=True)]
        yield _sum_rows({(i, -1): t for i, t in enumerate([*total, rows])})

    sums = {row.i: int(row.total) for row in _added(fit, partial)}
    return sums.pop(size, 0), [sums.get(i, 0) for i in range(size)]


def _sum_rows(sums: dict[tuple[int, int], int]) -> pa.RecordBatch:
    i, j = (pa.array([key[k] for key in sums], pa.int32()) for k in (0, 1))
    total = pa.array([Decimal(value) for value in sums.values()], pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([i, j, total], names=["i", "j", "total"])


def _added(fit: DataFrame, partial) -> list:
    """Each task's exact sums, added up by (i, j). Their number depends on the vectors' length only."""
    sums = fit.mapInArrow(partial, "i int, j int, total decimal(38,0)")
    return sums.groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()


def _covariance(fit: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix with divisor n, each entry exact but for its last rounding.

    Vectors are centred on the whole numbers next to their means; what remains of the
    means is taken off exactly.
    """
    size = len(sums)
    centre = [(2 * s + n) // (2 * n) for s in sums]
    upper = np.triu_indices(size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(upper[0]), object)
        for _, x in _blocks(batches):
            y = (x - np.array(centre, np.int64)).astype(np.float64)
            # Doubles add whole numbers exactly up to 2 ** 53.
            rows = int(max(1, min(len(y), 2.0**53 // max(1.0, np.abs(y).max()) ** 2)))
            for at in range(0, len(y), rows):
                part = y[at : at + rows]
                total += np.array([int(v) for v in (part.T @ part)[upper]], object)
        yield _sum_rows(dict(zip(zip(*(k.tolist() for k in upper), strict=True), total.tolist(), strict=True)))

    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]
    out = np.zeros((size, size))
    for row in _added(fit, partial):
        out[row.i, row.j] = out[row.j, row.i] = (n * int(row.total) - rest[row.i] * rest[row.j]) / n**2
    return out


class Whitener:
    """Projects vectors on the components; made once and sent to the tasks."""

    def __init__(self, n: int, sums: list[int], values: np.ndarray, vectors: np.ndarray, explained: np.ndarray) -> None:
        self.n = n
        self.centre = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)
        self.axes = (vectors / np.sqrt(values)[:, None]).T
        self.explained = explained
        self.identity_error = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """The vectors' distances from the mean, projected on the components."""
        return ((x - self.centre) - self.rest / self.n) @ self.axes

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sums of squares of n times the distance from the mean: exact, or null beyond 64 bits."""
        apart = (x - self.centre) * self.n - self.rest
        about = (((x - self.centre) * float(self.n) - self.rest) ** 2).sum(axis=1)
        return pa.array((apart * apart).sum(axis=1), mask=about >= 2.0**63 * (1 - 1e-9))

    def moments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of whitened components and of their products, one row for each entry."""
        size = len(self.explained)
        total = np.zeros((size + 1, size))
        for _, x in _blocks(batches):
            white = self.whiten(x)
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        i, j = np.indices(total.shape, np.int32)
        columns = [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "total"])

    def measure(self, fit: DataFrame) -> None:
        """Measure how far the covariance of the whitened vectors is from the identity."""
        size = len(self.explained)
        total = np.zeros((size + 1, size))
        sums = fit.mapInArrow(self.moments, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
        for row in sums.collect():
            total[row.i, row.j] = row.total / self.n
        covariance = total[:size] - np.outer(total[size], total[size])
        self.identity_error = float(np.abs(covariance - np.eye(size)).max(initial=0.0))

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(self.explained)
        for part, x in _blocks(batches):
            every = pa.array(np.repeat(np.arange(len(x)), size))
            columns = [
                part.column("vec_id").take(every),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * size, self.n)),
                self.deviations(x).take(every),
                pa.array(self.whiten(x).ravel()),
                pa.array(np.tile(self.explained, len(x))),
                pa.array(np.full(len(x) * size, self.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            )


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of every embedding (vec_id, embedding).

    Returns, for every row and component, vec_id, the component's number from 1 by falling
    variance, n (the distinct vectors), deviation (the sum of squares of n times the
    distance from the mean), the whitened value, the share of the variance that the
    component explains, and the largest error of the whitened covariance.

    Rows with a null or empty vector or with a null, infinite or NaN entry are left out, and so are
    rows whose length is not the most common one (of equally common ones, the longest).
    Repeated rows are returned as often as they come but weigh once. Components without
    variance are left out: a table with fewer than two distinct vectors gives no rows.
    """
    spark = embeddings.sparkSession
    rows = materialize(_whole_vectors(embeddings), "whole_vectors")
    lengths = rows.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("x") == common.size)
    fit = materialize(rows.select("x").distinct(), "distinct_vectors")
    n, sums = _sums(fit, common.size)
    covariance = _covariance(fit, n, sums)
    values, vectors = leading_eigenvectors(covariance, components)
    if not len(values):
        return spark.createDataFrame([], RESULT)
    whitener = Whitener(n, sums, values, vectors, values / np.trace(covariance))
    whitener.measure(fit)
    return rows.mapInArrow(whitener.rows, RESULT)
