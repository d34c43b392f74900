"""Global positions of rows in a sort order, computed without gathering rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage


def ordinal(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ``order`` (a total order) over the whole frame.

    Rows are range-partitioned by the order and sorted within partitions; each row's
    index inside its partition comes from ``monotonically_increasing_id`` (consecutive
    within a partition), and partition offsets are a running sum over the small table
    of partition sizes. The numbered frame is checkpointed so both passes see the same
    partitioning, and a lost executor cannot renumber it.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_parts = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                    .withColumn("_pid", F.spark_partition_id())
                    .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = cut_lineage(sorted_parts.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_mid", "_local", "_offset"))


def running_totals(df: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sums in ascending ``order``, a unique key) and
    ``next_<order>`` (the following key, null for the last) over the whole frame.

    Sums are formed within range partitions and shifted by the totals of the
    partitions before; the following key across a partition boundary is the next
    partition's first key. Only per-partition summaries are combined centrally.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = cut_lineage(df.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id()))
    summary = parts.groupBy("_pid").agg(F.min(order).alias("_first"), *[F.sum(c).alias(f"_t_{c}") for c in columns])
    w_all = Window.orderBy("_pid")
    offsets = summary.select(
        "_pid",
        F.lead("_first").over(w_all).alias("_next_first"),
        *[(F.sum(f"_t_{c}").over(w_all) - F.col(f"_t_{c}")).alias(f"_o_{c}") for c in columns])
    w = Window.partitionBy("_pid").orderBy(order)
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = parts.join(F.broadcast(offsets), "_pid").select(
        "*",
        *[(F.coalesce(F.col(f"_o_{c}"), F.lit(0)) + F.sum(c).over(cum)).alias(f"cum_{c}") for c in columns],
        F.coalesce(F.lead(order).over(w), F.col("_next_first")).alias(f"next_{order}"))
    return out.drop("_pid", "_next_first", *[f"_o_{c}" for c in columns])
