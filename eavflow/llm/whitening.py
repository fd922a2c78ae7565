"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

1. Entries become whole numbers on a fine grid, so that sums are exact in whatever order tasks end.
2. Spark adds up the vectors, then the products of the centred vectors. What comes back to the driver is
   the covariance matrix; its size depends on the number of dimensions alone.
3. FEAST finds the components: complex shifted solves on the nodes of a circle round the leading
   eigenvalues project random directions onto their eigenvectors, and Rayleigh-Ritz separates them. The
   inertia of the shifted matrix says how many eigenvalues the circle holds, so none can be missed.
4. Spark projects every vector, and measures how far the result is from white.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavflow.llm.tables import saved

COMPONENTS = 8
STEPS = 1024
#: Larger entries count as this; it keeps whole numbers far from overflow.
LARGEST = 2.0 ** 30
#: Directions with a smaller share of the largest variance hold rounding errors alone and are no components.
LEAST_VARIANCE = 1e-10
NODES = 8


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``a`` (Householder)."""
    a = np.array(a, float)
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            p = a[k + 1:, k + 1:] @ v * (2 / size)
            q = p - v * (p @ v / size)
            a[k + 1:, k + 1:] -= np.outer(v, q) + np.outer(q, v)
            a[k + 1:, k] -= v * (2 / size) * (v @ a[k + 1:, k])
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    above, pivot = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = d - shift - b * b / pivot
        if pivot == 0:
            pivot = -np.finfo(float).tiny ** 0.5
        above += pivot > 0
    return above


def _nth_largest(diagonal: np.ndarray, beside: np.ndarray, n: int, low: float, high: float) -> float:
    """The n-th largest eigenvalue, by bisection with inertia counts."""
    for _ in range(100):
        middle = (low + high) / 2
        if not low < middle < high:
            break
        low, high = (middle, high) if count_above(diagonal, beside, middle) >= n else (low, middle)
    return low


def leading_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of the positive semidefinite ``a``, falling, and their unit eigenvectors as columns.

    Eigenvalues below LEAST_VARIANCE of the largest are left out. Of equal eigenvalues at the end, any eigenvectors may stay.
    """
    size, scale = len(a), float(np.trace(a))
    if not scale > 0:
        return np.zeros(0), np.zeros((size, 0))
    a = a / scale
    diagonal, beside = tridiagonal(a)
    top = _nth_largest(diagonal, beside, 1, -1.0, 2.0)
    wanted = min(most, count_above(diagonal, beside, top * LEAST_VARIANCE))
    last = _nth_largest(diagonal, beside, wanted, -1.0, 2.0)
    inside = count_above(diagonal, beside, last - 1e-9 * top)  # with those equal to the last
    rest = _nth_largest(diagonal, beside, inside + 1, -1.0, 2.0) if inside < size else -top
    low, high = (last + rest) / 2, top + (last - rest) / 2
    center, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    around = radius * np.exp(0.5j * np.pi * (1 + nodes))  # the upper half; the lower one is its mirror image
    random = np.random.default_rng(0)
    basis = random.standard_normal((size, min(size, 2 * inside + 8)))
    for _ in range(100):
        projected = sum(w / 2 * (z * np.linalg.solve((center + z) * np.eye(size) - a, basis)).real
                        for z, w in zip(around, weights))
        q = np.linalg.qr(projected)[0]
        values, vectors = np.linalg.eigh(q.T @ a @ q)
        basis = q @ vectors
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        errors = np.linalg.norm(a @ basis[:, found] - basis[:, found] * values[found], axis=0)
        if len(found) == inside and errors.max() <= 1e-14 * size * top:
            return values[found[:wanted]] * scale, basis[:, found[:wanted]]
        if len(found) < inside and basis.shape[1] < size:  # some have no share in the random directions: take more
            more = random.standard_normal((size, min(inside, size - basis.shape[1])))
            basis = np.concatenate([basis, more], axis=1)
    raise ArithmeticError(f"found {len(found)} of {inside} components, with errors up to {errors.max() if len(found) else None}")


def _whole(column: pa.Array, size: int, steps: int, shift: int) -> np.ndarray:
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.floor(np.clip(entries, -LARGEST, LARGEST) * steps).astype(np.int64) + shift


def _sums(size: int, steps: int, shift: int):
    """One row for each task: its number of vectors and their exact sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(size, object)
        for batch in batches:
            x = _whole(batch.column("v"), size, steps, shift)
            n, total = n + len(x), total + x.sum(axis=0).astype(object)
        if n:
            yield pa.record_batch({"n": pa.array([n], pa.int64()),
                                   "sums": pa.array([[Decimal(int(s)) for s in total]], pa.list_(pa.decimal128(38, 0)))})
    return run


def _products(size: int, steps: int, shift: int, mean: np.ndarray):
    """One row for each task: the upper half of the sum of its centred vectors' products, row by row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, some = np.zeros((size, size)), False
        for batch in batches:
            y = _whole(batch.column("v"), size, steps, shift) - mean
            total, some = total + y.T @ y, True
        if some:
            yield pa.record_batch({"products": pa.array([total[np.triu_indices(size)]], pa.list_(pa.float64()))})
    return run


def _projected(size: int, steps: int, shift: int, n: int, sums: list[int], onto: np.ndarray):
    mean = np.array([s / n for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch.column("v"), size, steps, shift)
            farthest = (float(np.abs(x - mean).max()) + 1) * n if len(x) else 0
            if farthest ** 2 * size < 2.0 ** 62 and max(map(abs, sums)) < 2 ** 62 and np.abs(x).max(initial=0) * float(n) < 2.0 ** 62:
                deviation = ((x * n - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
            else:
                exact = ((x.astype(object) * n - np.array(sums, object)) ** 2).sum(axis=1)
                deviation = [d if d < 2 ** 63 else None for d in exact]
            white = (x - mean) @ onto
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "deviation": pa.array(deviation, pa.int64()),
                                   "whitened": pa.array(list(white), pa.list_(pa.float64()))})
    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS, shift: int = 0) -> DataFrame:
    """A row for each usable vector of ``vectors`` (vec_id, embedding) and component, numbered from 1 by falling variance.

    An entry c counts as the whole number floor(steps * c) + shift. ``n`` is the number of usable vectors;
    ``deviation`` n² times a vector's squared distance from the mean, null beyond 64 bits; ``whitened`` its
    share of the component in standard deviations; ``explained`` the component's share of the whole variance;
    ``identity_error`` the largest difference between the covariance of all ``whitened`` and the identity.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those whose length
    is not the most frequent one. Repeated rows and ids, and null ids, count and return row by row. There are
    fewer components where the vectors span fewer directions: equal vectors give no rows.
    """
    entries = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("v")).where(
        F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("v") > 0))
    shape = "vec_id long, deviation long, whitened array<double>"
    length = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = length["size"] if length else 1
    rows = rows.where(F.size("v") == size)
    grid = size, steps, shift
    summed = (rows.mapInArrow(_sums(*grid), "n long, sums array<decimal(38,0)>")
              .select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n"), F.sum("col")).orderBy("pos").collect())
    n, sums = (summed[0][1] if summed else 0), [int(r[2]) for r in summed] or [0] * size
    mean = np.array([s / max(n, 1) for s in sums])
    products = (rows.mapInArrow(_products(*grid, mean), "products array<double>")
                .select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("total")).toArrow())
    covariance = np.zeros((size, size))
    if n:
        upper = np.zeros(size * (size + 1) // 2)
        upper[products.column("pos").to_numpy()] = products.column("total").to_numpy()
        covariance[np.triu_indices(size)] = upper / n
        covariance = np.triu(covariance) + np.triu(covariance, 1).T
    variances, directions = leading_components(covariance, components)
    white = saved(rows.mapInArrow(_projected(*grid, max(n, 1), sums, directions / np.sqrt(variances)), shape), "whitened")
    pairs = list(combinations_with_replacement(range(len(variances)), 2))
    measured = white.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first() if pairs else []
    error = max((abs(c - (i == j)) for c, (i, j) in zip(measured, pairs)), default=0.0)
    explained = F.array(*[F.lit(float(v)) for v in variances / max(np.trace(covariance), 1e-300)]).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
