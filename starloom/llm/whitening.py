"""Whitening of embeddings: their principal components, and every vector in units of their spread.

Spark sums the entries and then the products of the centred entries; both sums have the size of one vector and of one
square matrix, however many rows there are. The matrix is factored by a Cholesky decomposition with pivoting. One-sided
Jacobi rotations of the factor's own columns then make them orthogonal: their squared lengths are the variances, and
the columns at unit length are the components.

Only whole vectors count: those that are null, hold a null or an entry that is not finite, or are shorter than the
longest are left out. Repeated rows count as often as they occur. Directions without variance give no component, so vectors that are
all alike, a single one or an empty table give none at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries of this size or more count as not finite, which keeps all sums within their types.
TOO_LARGE = 2.0**40


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` vectors; components are rows, by falling variance."""

    count: int
    sums: list
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(s) for s in self.sums]) / max(self.count, 1)


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has all its entries."""
    entries = F.col(vector)
    sound = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < TOO_LARGE))
    rows = rows.where(entries.isNotNull() & sound)
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    return rows.where((F.size(vector) == longest) & (F.size(vector) > 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def scatter(rows: DataFrame, vector: str, mean: np.ndarray) -> np.ndarray:
    """The summed outer products of the vectors' distances from ``mean``."""
    size = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                away = _matrix(batch.column(0)) - mean
                total += away.T @ away
        yield pa.RecordBatch.from_pydict({"cell": np.arange(size**2), "value": total.ravel()})

    cells = rows.select(vector).mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    found = np.zeros(size**2)
    found[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return found.reshape(size, size)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F with F @ F.T equal to the matrix, its largest remaining diagonal entry first in every step.

    It has one column for each direction with variance; up to the order of its rows, it is triangular.
    """
    rest = np.diag(matrix).copy()
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0)
    columns = np.zeros((len(matrix), len(matrix)))
    for k in range(len(matrix)):
        pivot = int(np.argmax(rest))
        if rest[pivot] <= least:
            return columns[:, :k]
        column = matrix[:, pivot] - columns[:, :k] @ columns[pivot, :k]
        column[rest == 0] = 0  # rows of earlier pivots
        columns[:, k] = column / np.sqrt(rest[pivot])
        columns[pivot, k] = np.sqrt(rest[pivot])
        rest = np.maximum(rest - columns[:, k] ** 2, 0)
        rest[pivot] = 0
    return columns


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """The factor after rotations of pairs of columns that leave all of them orthogonal.

    In each round of a sweep every column is in one pair, dealt like the games of a tournament, so a round is one step in numpy.
    """
    columns = factor.copy()
    n = columns.shape[1]
    ring = np.arange(n + n % 2)
    for _ in range(most_sweeps):
        largest = 0.0
        for _ in range(len(ring) - 1):
            one, other = ring[: len(ring) // 2], ring[len(ring) // 2 :][::-1]
            paired = (one < n) & (other < n)
            one, other = one[paired], other[paired]
            a, b = columns[:, one], columns[:, other]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            scale = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-15 * scale
            largest = max(largest, np.max(np.abs(ab[turn]) / scale[turn], initial=0))
            slope = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, one] = cosine * (a - tangent * b)
            columns[:, other] = cosine * (b + tangent * a)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if largest < 1e-14:
            break
    return columns


def fit_whitening(rows: DataFrame, vector: str, most: int | None = None) -> Whitening:
    """Learns up to ``most`` components from the vectors, which are whole and of one length."""
    size = rows.agg(F.max(F.size(vector))).first()[0] or 0
    sums = [F.sum(F.get(vector, F.lit(i))).alias(f"s{i}") for i in range(size)]
    count, *sums = rows.agg(F.count("*"), *sums).first()
    seen = Whitening(count, sums, np.zeros(0), np.zeros((0, size)), 0.0)
    if not size:
        return seen
    covariance = scatter(rows, vector, seen.mean) / count
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:most]
    return Whitening(count, sums, variances[order], (columns[:, order] / np.sqrt(variances[order])).T, float(np.trace(covariance)))


def whiten(rows: DataFrame, vector: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Adds the vectors' coordinates along the components, each with variance 1 over the rows learned from."""
    mean, scaled = model.mean, (model.components / np.sqrt(model.variances)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = (_matrix(batch[vector]) - mean) @ scaled
                offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * scaled.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, found.ravel())], names=[*batch.schema.names, name])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{types}, `{name}` array<double>")


def identity_error(rows: DataFrame, vector: str, size: int) -> float:
    """How far the covariance of whitened vectors is from the identity, in its worst entry."""
    if not size:
        return 0.0
    count, *means = rows.agg(F.count("*"), *[F.avg(F.get(vector, F.lit(i))) for i in range(size)]).first()
    return float(np.abs(scatter(rows, vector, np.array(means)) / count - np.eye(size)).max())


def deviation(vector: Column, model: Whitening) -> Column:
    """The exact sum of (count * x - sum)**2 over the entries x of a vector of whole numbers."""
    sums = F.array(*[F.lit(int(s)) for s in model.sums]) if model.sums else F.array().cast("array<bigint>")
    away = F.zip_with(vector, sums, lambda x, s: (x * model.count - s).cast("decimal(19,0)"))
    zero = F.lit(0).cast("decimal(38,0)")
    return F.aggregate(away, zero, lambda total, a: (total + a * a).cast("decimal(38,0)"))
