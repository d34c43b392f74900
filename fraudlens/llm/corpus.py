"""What the text operators share: the table reader, the training fold and Arrow batch sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def in_test_fold(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from.

    A null id belongs to the test fold, so such a row is never learned from either.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def small_batches(spark: SparkSession, rows: int = 2000, megabytes: int = 4) -> None:
    """Bound the Arrow batches that Python workers hold, so that long texts don't pile up in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))
