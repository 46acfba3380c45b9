"""Whitening of embeddings: their leading principal components, each scaled to variance one.

The components are eigenvectors of the covariance matrix, found by the
Jacobi-Davidson method. The matrix is never formed: Spark multiplies it with a
few vectors at a time by one pass over the centred rows. Every round solves a
correction equation for each component that is still open with a few steps of
MINRES, adds the corrections to a small search space, and takes the best
components that this space holds (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelkit.sources.sinks import write_and_read

# Entries become whole numbers: so many steps to one, and an offset that makes usual entries positive.
STEPS, OFFSET = 1024, 100_000
# Largest residual of a component, relative to the largest eigenvalue.
PRECISION = 1e-14
# Steps of MINRES between two extensions of the search space.
INNER_STEPS = 6


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Rows of float vectors of one length as whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * flat).astype(np.int64).reshape(len(vectors), -1) + OFFSET


def product(rows: DataFrame, sums: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Multiplication of the covariance matrix with the columns of a matrix, by one pass over ``rows``.

    Entries are centred as ``(n * x - sum) / n``, whose numerator is exact.
    """

    def times(vectors: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(vectors)
            for batch in batches:
                centred = (n * whole_numbers(batch.column(0)) - sums) / n
                total += centred.T @ (centred @ vectors)
            yield pa.record_batch([pa.array([total.tobytes()])], ["part"])

        parts = rows.select("vector").mapInArrow(run, "part binary").collect()
        return sum(np.frombuffer(p["part"]).reshape(vectors.shape) for p in parts) / n

    return times


def minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``right``, all advanced together.

    The Lanczos process builds a tridiagonal matrix for every column, and a
    small least-squares problem gives the combination with the least residual.
    """
    size = np.linalg.norm(right, axis=0)
    live = size > 0
    basis, diagonal, beside = [right / np.where(live, size, 1)], [], []
    for step in range(steps):
        new = times(basis[-1])
        diagonal.append((new * basis[-1]).sum(axis=0))
        for _ in range(2):
            for old in basis:
                new = new - old * (new * old).sum(axis=0)
        length = np.linalg.norm(new, axis=0)
        beside.append(length)
        basis.append(new / np.where(length > 0, length, 1))
    out = np.zeros_like(right)
    for j in np.flatnonzero(live):
        band = np.zeros((steps + 1, steps))
        for i in range(steps):
            band[i, i], band[i + 1, i] = diagonal[i][j], beside[i][j]
            if i:
                band[i - 1, i] = beside[i - 1][j]
        answer = np.linalg.lstsq(band, size[j] * np.eye(steps + 1)[0], rcond=1e-14)[0]
        out[:, j] = sum(a * basis[i][:, j] for i, a in enumerate(answer))
    return out


def orthonormal(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The directions of ``new`` that ``known`` does not hold, as orthonormal columns."""
    for _ in range(2):
        new = new - known @ (known.T @ new)
        left, strength, _ = np.linalg.svd(new / np.maximum(np.linalg.norm(new, axis=0), 1e-300), full_matrices=False)
        new = left[:, strength > 1e-10]
    return new


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                         seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric positive matrix, falling, and their unit eigenvectors as columns.

    A component is locked, and no longer corrected, once its residual reaches
    ``PRECISION``; the search ends when all are. The search space is cut back
    to its best directions when it holds eight for each component.
    """
    most = min(size, 8 * wanted)
    space = orthonormal(np.random.default_rng(seed).normal(size=(size, min(size, 2 * wanted))), np.zeros((size, 0)))
    image = times(space)
    for _ in range(200):
        small = space.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-values)
        values, turn = values[order], turn[:, order]
        found, mapped = space @ turn[:, :wanted], image @ turn[:, :wanted]
        left = mapped - found * values[:wanted]
        open_ = np.flatnonzero(np.linalg.norm(left, axis=0) > PRECISION * max(values[0], 1e-300) * np.sqrt(size))
        if not len(open_) or space.shape[1] == size:
            break
        shift = values[open_]

        def corrected(x: np.ndarray) -> np.ndarray:
            x = x - found @ (found.T @ x)
            x = times(x) - shift * x
            return x - found @ (found.T @ x)

        steps = min(INNER_STEPS, size - wanted)
        new = minres(corrected, -(left[:, open_] - found @ (found.T @ left[:, open_])), steps)
        if space.shape[1] + len(open_) > most and most < size:
            keep = turn[:, :3 * wanted]
            space, image = space @ keep, image @ keep
        new = orthonormal(new, space)
        if not new.shape[1]:
            break
        space, image = np.hstack((space, new)), np.hstack((image, times(new)))
    return values[:wanted], found


def whiten(rows: DataFrame, key: str, vector: str, components: int = 8) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` for each row and leading component.

    Rows without a vector are left out: null or empty ones, and those with a
    null, infinite or NaN entry. All others are fitted and returned, repeated
    ones too; they must have one length. An entry ``c`` counts as the whole
    number ``floor(1024 * c) + 100000``. ``deviation`` is the exact sum of
    ``(n * x - sum) ** 2`` over a row's entries, ``explained`` the share of the
    total variance, and ``identity_error`` the largest entry by which the
    covariance of the result differs from the identity. Components without
    variance can't be scaled and are left out, so equal vectors or an empty
    table give no rows. Other columns are ignored.
    """
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = write_and_read(rows.filter((F.size(vector) > 0) & usable).select(
        F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")), "embedding_rows")
    kind = to_arrow_type(rows.schema["key"].dataType)
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    sizes = rows.agg(F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    n, size = sizes[0], sizes[1] or 0
    if size != (sizes[2] or 0):
        raise ValueError(f"vectors of {sizes[1]} to {sizes[2]} entries can't be whitened together")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += whole_numbers(batch.column(0)).sum(axis=0)
        yield pa.record_batch([pa.array([total.tobytes()])], ["part"])

    sums = np.sum([np.frombuffer(p["part"], np.int64) for p in rows.select("vector").mapInArrow(moments, "part binary").collect()],
                  axis=0, dtype=np.int64) if n else np.zeros(0, np.int64)
    kept = rows.select("vector").cache()
    try:
        times = product(kept, sums, n)
        values, found = (leading_eigenvectors(times, size, min(components, size)) if n
                         else (np.zeros(0), np.zeros((0, 0))))
        trace = float(np.trace(times(np.eye(size)))) if n else 0.0
        real = values > 1e-12 * max(trace, 1e-300)
        values, found = values[real], found[:, real]
        scaled = found / np.sqrt(values)
        error = float(np.abs(scaled.T @ times(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    finally:
        kept.unpersist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide, many = pa.decimal128(38, 0), len(values)
        for batch in batches:
            away = n * whole_numbers(batch.column(1)) - sums
            exact = away if np.abs(away).max(initial=0) ** 2.0 * size < 2.0 ** 62 else away.astype(object)
            deviation = pa.array((exact ** 2).sum(axis=1).tolist(), wide)
            each = pa.array(np.repeat(np.arange(len(away)), many))
            yield pa.record_batch(
                [batch.column(0).cast(kind).take(each), pa.array(np.tile(np.arange(1, many + 1), len(away)), pa.int32()),
                 pa.array(np.full(len(each), n), pa.int64()), deviation.take(each), pa.array((away / n @ scaled).ravel()),
                 pa.array(np.tile(values / (trace or 1.0), len(away))), pa.array(np.full(len(each), error))],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema).withColumnRenamed("key", key)
