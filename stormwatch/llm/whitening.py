"""Whiten embeddings along the leading principal components.

Spark sums the vectors and their centred products; what reaches the driver is one
covariance matrix, whose size depends on the dimension alone.  Its leading eigenvalues are
found by slicing the spectrum: the signs on the diagonal of the LDLᵀ factors of
``V - shift * I`` (V in tridiagonal form) count the eigenvalues above a shift, so halving an
interval isolates each one; Rayleigh quotient iteration then converges on it, and two more
counts prove that it is the one that its number says.

Entries are taken in whole steps of 1/64 (``x = floor(64 * c) + 1000000``), so that sums and
deviations are exact.  Rows whose vector is null or empty, holds null or non-finite entries
or ones beyond 2**46, or has another length than most, take no part.  Repeated rows count
again.  Components without variance, as of a single vector or of equal ones, are left out,
so such a table, like an empty one, gives no rows.  Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.llm.batches import map_batches

STEPS_PER_UNIT, ORIGIN = 64, 1_000_000
# Variances below this share of the total are rounding noise.
LEAST_SHARE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    rest, size = np.array(matrix, dtype=float), len(matrix)
    for k in range(size - 2):
        mirror = rest[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest[k + 1 :] -= 2 * np.outer(mirror, mirror @ rest[k + 1 :])
            rest[:, k + 1 :] -= 2 * np.outer(rest[:, k + 1 :] @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, -1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``shift``: the positive pivots of its LDLᵀ factors."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, float((beside**2).max(initial=0.0)))
    above, pivot = 0, 1.0
    for entry, squared in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()]):
        pivot = entry - squared / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are equal within rounding get any orthonormal vectors of their space.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max())
    if not scale:
        return np.zeros(min(count, size)), np.eye(size)[:, :count]
    near = 4 * np.finfo(float).eps * size * scale
    random = np.random.default_rng(11)
    slim = tridiagonal(matrix)
    counts = {-scale - near: size, scale + near: 0}  # shift -> eigenvalues above it
    values, vectors = np.empty(0), np.empty((size, 0))
    while len(values) < min(count, size):
        number = len(values) + 1
        low = max(shift for shift, above in counts.items() if above >= number)
        high = min(shift for shift, above in counts.items() if above < number)
        middle, narrow = (low + high) / 2, high - low <= near
        if not narrow and counts[low] - counts[high] > 1:
            counts[middle] = eigenvalues_above(*slim, middle)
            continue
        value, vector = middle, random.normal(size=size)
        for _ in range(12):
            shifted = matrix - (middle + near / 7 if narrow else value) * np.eye(size)
            try:
                vector = np.linalg.solve(shifted, vector)
            except np.linalg.LinAlgError:
                vector = np.linalg.solve(shifted + near / 7 * np.eye(size), vector)
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                vector = vector - vectors @ (vectors.T @ vector)
            vector /= np.linalg.norm(vector)
            product = matrix @ vector
            value = float(vector @ product)
            if np.linalg.norm(product - value * vector) <= near:
                break
        proven = eigenvalues_above(*slim, value - 2 * near) >= number > eigenvalues_above(*slim, value + 2 * near)
        if proven or narrow:
            values, vectors = np.append(values, value), np.column_stack((vectors, vector))
        else:
            counts[middle] = eigenvalues_above(*slim, middle)  # the iteration left for a neighbour: start closer
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """How a table is whitened: its size, sums, components (as columns) and their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """Rows of ``steps`` projected on the components, with variance one."""
        return (steps - self.sums / self.n) @ self.components / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n * x - S)**2, exact; an error if it exceeds 64 bits."""
        reach = self.n * int(np.abs(steps).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        far = steps.astype(object) * self.n - self.sums.astype(object) if reach >= 1 << 62 else steps * self.n - self.sums
        if int(np.abs(far).max(initial=0)) ** 2 * far.shape[1] >= 1 << 63:
            far = far.astype(object)
        return (far * far).sum(axis=1).tolist()


def in_steps(vectors: DataFrame) -> DataFrame:
    """vec_id and the entries of every sound vector in whole steps."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        f"size(vector) > 0 AND forall(vector, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < {float(1 << 46)}D)"
    )
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    whole = F.transform("vector", lambda c: F.floor(c * STEPS_PER_UNIT) + ORIGIN)
    return rows.where(F.size("vector") == (usual.width if usual else 0)).select("vec_id", whole.cast("array<long>").alias("steps"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("steps").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all batches: each task adds up its own, then Spark adds these by place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    sums = map_batches(rows.select("steps"), add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("place").collect()])


def covariance(rows: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean product of every two columns of what ``centred`` makes of the rows."""

    def products(steps: np.ndarray) -> np.ndarray:
        values = centred(steps)
        return values.T @ values

    found = _summed(rows, products, "double")
    width = int(round(len(found) ** 0.5))
    return found.reshape(width, width) / n


def fit(rows: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of a table made by ``in_steps``; None if its vectors do not vary."""
    sums = _summed(rows, lambda steps: np.append(steps.sum(axis=0), len(steps)), "long")
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]
    spread = covariance(rows, n, lambda steps: steps - sums / n)
    total = float(np.trace(spread))
    if total <= 0:
        return None
    variances, vectors = leading_eigenpairs(spread, components)
    varied = variances > LEAST_SHARE * total
    return Whitening(n, sums, vectors[:, varied], variances[varied], total)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per sound vector and component.

    Returns vec_id, component (from 1, by falling variance), n, deviation, whitened,
    explained (the component's share of all variance) and identity_error (how far the
    covariance of the whitened values is from the identity at most, measured on them).
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = in_steps(vectors)
    model = fit(rows, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    count = len(model.variances)
    error = float(np.abs(covariance(rows, model.n, model.apply) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                steps, size = _matrix(part), part.num_rows
                each = pa.array(np.repeat(np.arange(size), count))
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * count, model.n)), pa.array(model.deviations(steps), pa.int64()).take(each),
                    pa.array(model.apply(steps).ravel()), pa.array(np.tile(model.variances / model.total, size)),
                    pa.array(np.full(size * count, error)),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_batches(rows, project, schema)
