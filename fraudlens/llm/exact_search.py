"""Exact search for the greatest inner products, by matrix products of tiles of queries and blocks of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.corpus import read, small_batches
from fraudlens.llm.vectors import BLOCK, TILE, best, blocks, unpack, usable


def top_of_tile(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``count`` greatest finite scores; of equals, those in the first columns."""
    count = min(count, scores.shape[1])
    least = np.partition(scores, -count, axis=1)[:, -count]
    rows, columns = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < count], columns[place < count]


def search(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """For each query the ``count`` rows of ``vectors`` with the greatest inner product of whole numbers.

    Both frames have ``vec_id`` and ``embedding``; component x counts as ``floor(256 * x)``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, equal scores by smaller ``vec_id``. A query never finds
    its own id. Repeated rows count once. Rows without an id, and vectors that are null, empty or hold
    null or non-finite components take no part. Vectors of different lengths don't meet. Scores are exact below 2**53.
    """
    small_batches(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids, rows), (query_ids, wanted) = unpack(row["row_ids"], row["row_vectors"]), unpack(row["query_ids"], row["query_vectors"])
                if rows.shape[1] != wanted.shape[1]:
                    continue
                scores = np.floor(256 * wanted.astype(np.float64)) @ np.floor(256 * rows.astype(np.float64)).T
                scores[query_ids[:, None] == ids] = -np.inf
                at, column = top_of_tile(scores, count)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[at]), pa.array(ids[column]),
                                                  pa.array(scores[at, column].astype(np.int64))], ["query_id", "vec_id", "score"])

    def clean(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).distinct()

    # Every tile of the queries meets every block of rows: the search is exact.
    tiles = blocks(clean(vectors), BLOCK, "row").crossJoin(blocks(clean(queries), TILE, "query"))
    return best(tiles.mapInArrow(run, "query_id long, vec_id long, score long"), count, F.desc("score"))


def greatest_products(spark: SparkSession, root: str) -> DataFrame:
    """The five greatest inner products of every fiftieth vector with all others."""
    vectors = read(spark, root, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
