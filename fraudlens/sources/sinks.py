"""Writers of lake tables: append, slice replacement, snapshots and report documents.

Tables are plain partitioned Parquet folders. Slice replacement overwrites the
folder of one slice, the slice key being the leading partition column,
so only the partitions of the written slice are replaced and a rerun leaves the
table unchanged. Plain Parquet is not transactional: a job that dies mid-write
leaves a partial slice until it is rerun.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a partitioned table, creating it with ``df``'s schema if absent."""
    w = df.write.mode("append").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_slice(df: DataFrame, path: str, slice_column: str, slice_value, partition_by: Sequence[str] = ()) -> None:
    """Replace the ``slice_column = slice_value`` slice of a table and leave the other slices.

    The slice key is the leading partition column, and the slice folder is written
    with a static overwrite: sub-partitions that the new slice no longer has do not
    survive, an empty slice leaves an empty folder, and a rerun writes the same rows.
    """
    rows = df.where(F.col(slice_column) == F.lit(slice_value)).drop(slice_column)
    w = rows.write.mode("overwrite").format("parquet")
    rest = [p for p in partition_by if p != slice_column]
    if rest:
        w = w.partitionBy(*rest)
    w.save(f"{path.rstrip('/')}/{slice_column}={slice_value}")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None when it does not exist or cannot be read."""
    try:
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError):  # the latter for a file whose footer is damaged
        return None


def write_snapshot(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df`` as a new snapshot folder under ``root`` and return its path.

    Earlier snapshots stay readable. Versions are times by default, so the greatest is the newest.
    """
    version = version or f"{time.time_ns():020d}"
    path = f"{root.rstrip('/')}/snapshot={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest snapshot under ``root``, or None when there is none yet.

    A snapshot that is there but can't be read raises, so that no job goes on as if there had been none.
    """
    try:
        snapshots = spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = snapshots.agg(F.max("snapshot").alias("v")).first()["v"]
    return snapshots.where(F.col("snapshot") == F.lit(newest)).drop("snapshot")


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace a table partitioned by ``partition_by`` with ``df``: partitions that ``df`` no longer has go too."""
    fmt = "text" if df.columns == [*partition_by, "document"] else "parquet"
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
     .partitionBy(*partition_by).save(path))


def replace_slices(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` over those partitions that it has rows for, and leave all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format("text" if df.columns == [*partition_by, "document"] else "parquet")
     .partitionBy(*partition_by).save(path))


def write_documents(docs: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write the ``document`` text column, one folder per ``partition_by`` value (e.g. one JSON
    report per quarter and country), replacing the documents written before."""
    write_partitioned(docs.select(*partition_by, "document").repartition(*partition_by), path, partition_by)
