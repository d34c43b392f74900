"""Vectors in blocks: what approximate and exact search share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of candidates and of a tile of queries.
BLOCK, TILE = 4096, 1024


def usable(vector: Column) -> Column:
    """True where a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def blocks(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """``vec_id`` and ``embedding`` packed into rows of at most ``size`` vectors of one length.

    Each has ``<prefix>_ids`` (64-bit integers in ascending order) and ``<prefix>_vectors`` (32-bit floats), both binary.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def pack(group: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            group.sort(key=lambda x: x[0])
            ids, vectors = np.array([i for i, _ in group], np.int64), np.stack([v for _, v in group])
            return pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary()), pa.array([vectors.tobytes()], pa.binary())],
                                              [f"{prefix}_ids", f"{prefix}_vectors"])

        for batch in batches:
            column = batch.column(1)
            flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
            for vec_id, vector in zip(batch.column(0).to_pylist(), np.split(flat, ends[:-1])):
                group = waiting.setdefault(len(vector), [])
                group.append((vec_id, vector))
                if len(group) == size:
                    yield pack(group)
                    waiting[len(vector)] = []
        for group in waiting.values():
            if group:
                yield pack(group)

    return (rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
            .mapInArrow(run, f"{prefix}_ids binary, {prefix}_vectors binary"))


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float32).reshape(len(ids), -1)


def best(found: DataFrame, count: int, order: Column) -> DataFrame:
    """The first ``count`` rows of each query by ``order``, then by smaller ``vec_id``, with their ``rank``.

    Each task first cuts its own lists to ``count``, so few rows are shuffled.
    """
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
