"""Truncated SVD of a large sparse binary matrix, distributed end to end.

The matrix A is a DataFrame of its non-zero ``(r, c)`` positions. Its left singular vectors are
eigenvectors of ``A A^T``, so only vectors over the rows are kept. Products are joins on one index
followed by partially aggregated sums on the other. A column with a single row only scales that row's
own value, so these columns, often nearly all, are counted once and take no part in the joins.
Only small matrices of inner products reach the driver.

Method: block Lanczos with full reorthogonalisation and Rayleigh-Ritz extraction (Golub and Underwood,
1977). It needs some twenty products where the wanted singular values lie close to the next ones, and finds
values that repeat up to as many times as a block has vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage

#: Column sums of at most this size are sent to every executor, so that only one value per row is shuffled back.
BROADCAST_BYTES = 64_000_000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def transform_rows(vectors: DataFrame, m: np.ndarray, keep: int = 0) -> DataFrame:
    """``(id, v)`` with each ``v`` replaced by its first ``keep`` values and then by ``v`` times ``m``."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column("v"))
                out = np.hstack([v[:, :keep], v @ m])
                offsets = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(offsets, out.ravel())], ["id", "v"])

    return vectors.select("id", "v").mapInArrow(apply, "id long, v array<double>")


def inner_products(vectors: DataFrame, of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sum of ``x^T y`` over all rows, where ``of`` makes the blocks ``x`` and ``y`` from rows ``v``."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x, y = of(_matrix(batch.column("v")))
                total = x.T @ y if total is None else total + x.T @ y
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.shape[1]]), pa.array([total.ravel()])], ["width", "g"])

    parts = vectors.select("id", "v").mapInArrow(partial, "width long, g array<double>").collect()
    return sum(np.array(row["g"]).reshape(-1, row["width"]) for row in parts)


def _summed(links: DataFrame, to: str, width: int) -> DataFrame:
    sums = links.groupBy(to).agg(*[F.sum(F.col("v")[i]).alias(f"_{i}") for i in range(width)])
    return sums.select(F.col(to).alias("id"), F.array(*[f"_{i}" for i in range(width)]).alias("v"))


def _orthonormaliser(g: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """``m`` and ``r`` with ``V m`` orthonormal and ``V m r = V``, for a block V of Gram matrix ``g``; directions under ``floor`` dropped."""
    w, q = np.linalg.eigh((g + g.T) / 2)
    keep = w > floor
    return q[:, keep] / np.sqrt(w[keep]), np.sqrt(w[keep])[:, None] * q[:, keep].T


def truncated_svd(entries: DataFrame, k: int, block: int | None = None, max_steps: int = 100, tol: float = 1e-12,
                  seed: int = 42) -> tuple[list[float], DataFrame]:
    """Top-k singular values and the rows' scaled left vectors ``U S`` of a binary matrix.

    ``entries`` holds the distinct non-zero positions as long columns ``r`` and ``c``.
    Returns ``(s, rows)`` with ``rows`` of ``(id, v)``, ``v`` the k values ``u_ij s_j``. Zero singular values are left out.
    Each component's sign makes the largest-magnitude entry of its right vector
    positive. The start block is a seeded hash of the row index, so results do not depend on partitioning.
    It ends when the residuals of the k vectors are below ``tol`` of the largest eigenvalue.
    """
    p = block or k
    degree = entries.groupBy("c").agg(F.count(F.lit(1)).alias("_n"))
    marked = entries.join(degree, "c")
    own = cut_lineage(marked.groupBy(F.col("r").alias("id")).agg(F.count_if(F.col("_n") == 1).alias("own")))
    shared = cut_lineage(marked.where("_n > 1").select("r", "c"))
    columns = shared.select("c").distinct().count()

    def times(last: DataFrame, width: int) -> DataFrame:
        """``A A^T`` times a block."""
        sums = _summed(shared.join(last.withColumnRenamed("id", "r"), "r"), "c", width).withColumnRenamed("id", "c")
        if columns * width * 8 <= BROADCAST_BYTES:
            sums = F.broadcast(sums)
        back = _summed(shared.join(sums, "c"), "r", width).withColumnRenamed("v", "_back")
        zeros = F.array_repeat(F.lit(0.0), width)
        return last.join(own, "id").join(back, "id", "left").select(
            "id", F.zip_with(F.transform("v", lambda x: x * F.col("own")), F.coalesce("_back", zeros), lambda a, b: a + b).alias("_w"))

    start = cut_lineage(own.select("id", F.array(*[
        F.pmod(F.xxhash64("id", F.lit(seed), F.lit(j)), F.lit(1 << 24)) / float(1 << 24) - 0.5 for j in range(p)]).alias("v")))
    g = inner_products(start, lambda v: (v, v))
    m, _ = _orthonormaliser(g, 1e-12 * np.trace(g))
    basis, width = cut_lineage(transform_rows(start, m)), m.shape[1]
    projected = np.zeros((0, 0))
    for _ in range(max_steps):
        n = len(projected) + width  # vectors in the basis, of which the last block has ``width``
        last = basis.select("id", F.slice("v", n - width + 1, width).alias("v"))
        both = cut_lineage(basis.join(times(last, width), "id").select("id", F.concat("v", "_w").alias("v")))
        h = inner_products(both, lambda v, n=n: (v[:, :n], v[:, n:]))

        def remainder(v: np.ndarray, n: int = n, h: np.ndarray = h) -> tuple[np.ndarray, np.ndarray]:
            rest = v[:, n:] - v[:, :n] @ h
            return np.hstack([v[:, :n], rest]), rest

        # Taken off twice, as the first time leaves rounding errors of the size of what was taken off.
        again = inner_products(both, remainder)
        more, g = again[:n], again[n:]
        projected = np.pad(projected, (0, width))
        projected[:, n - width:], projected[n - width:, :] = h, h.T
        values, vectors = np.linalg.eigh(projected)
        values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
        m, r = _orthonormaliser(g - more.T @ more, (1e-14 * values[0]) ** 2)
        residuals = np.linalg.norm(r @ vectors[n - width:], axis=0)
        if not m.shape[1] or (n >= k and residuals.max() <= tol * values[0]):
            break
        basis, width = cut_lineage(transform_rows(both, np.vstack([-(h + more) @ m, m]), keep=n)), m.shape[1]
    else:
        raise RuntimeError(f"the singular vectors still changed after {max_steps} steps")
    found = values > 1e-12 * values[0]
    s, vectors = np.sqrt(values[found]), vectors[:, found]
    rows = cut_lineage(transform_rows(basis, vectors * s))
    # Right vectors have the signs of A^T U.
    right = _summed(entries.join(rows.withColumnRenamed("id", "r"), "r"), "c", len(s))
    peaks = right.agg(*[F.max_by(F.col("v")[j], F.abs(F.col("v")[j])) for j in range(len(s))]).first()
    signs = np.array([1.0 if peak >= 0 else -1.0 for peak in peaks])
    return [float(x) for x in s], transform_rows(rows, np.diag(signs))
