"""Replaying a stored table as a file stream in arrival order.

Production reads a message hub; for backfills and tests, a table is staged as a
sequence of arrival slices. A stream is run to its end after each slice has been written,
so every slice is one micro-batch, whatever number of files its tasks wrote. A final marker file carries one row whose time columns lie after all data
and whose key columns are null: it only advances the event-time watermark, so
windows and state that wait on it are closed, and every query filters it out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.session import fresh_path


def stage_slices(df: DataFrame, order: str, slices: int, time_columns: Sequence[str],
                 folder: str | None = None, marker_gap: str = "INTERVAL 2 DAYS") -> Iterator[str]:
    """Write ``df`` in ``slices`` parts ordered by ``order``, then an end marker; give the folder after each of them.

    Slice bounds are approximate quantiles of ``order``, so slices are of similar size.
    """
    spark = df.sparkSession
    folder = folder or fresh_path(spark, "replay")
    key = F.unix_micros(F.col(order))
    qs = [i / slices for i in range(1, slices)]
    bounds = sorted(set(df.select(key.alias("_k")).approxQuantile("_k", qs, 0.001))) if slices > 1 else []
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (key > F.lit(lo))
        if hi is not None:
            cond = cond & (key <= F.lit(hi))
        df.where(cond).write.mode("overwrite").parquet(f"{folder}/slice-{i:05d}")
        yield folder
    last = df.agg(*[F.max(c).alias(c) for c in time_columns]).first()
    marker = spark.range(1).select(*[
        (F.lit(last[f.name]) + F.expr(marker_gap)).cast(f.dataType).alias(f.name) if f.name in time_columns
        else F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    marker.coalesce(1).write.mode("overwrite").parquet(f"{folder}/slice-{len(edges):05d}")
    yield folder


def read_slices(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Stream the slices staged so far."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over everything available, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
