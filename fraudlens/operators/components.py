"""Connected components of a graph of any diameter, in few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every end of an edge between columns ``a`` and ``b``.

    Each node points to a smaller one of its component. In a round, a node and the node it
    points to both take the smallest second-next pointer among the node's neighbours, which halves
    distances, so rounds grow with the logarithm of the longest path. It ends when no pointer
    changes. Joins read written tables on both sides, so Spark can split the rows of a hub.
    """
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where(F.col("u") != F.col("v"))
    links = cut_lineage(links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    nodes = cut_lineage(links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("v"))
                        .select("node", F.least("node", "v").alias("parent")))
    while True:
        onward = nodes.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        steps = cut_lineage(nodes.join(onward, "parent"))
        near = links.join(steps.select(F.col("node").alias("v"), F.col("top").alias("found")), "v")
        near = near.groupBy("u").agg(F.min("found").alias("found")).withColumnRenamed("u", "node")
        both = (steps.join(near, "node").withColumn("found", F.least("found", "top"))
                .select(F.explode(F.array("node", "parent")).alias("node"), "found"))
        better = both.groupBy("node").agg(F.min("found").alias("found"))
        moved = cut_lineage(nodes.join(better, "node").select("node", F.least("parent", "found").alias("parent"),
                                                              (F.col("found") < F.col("parent")).alias("changed")))
        done = moved.where("changed").isEmpty()
        nodes = moved.drop("changed")
        if done:
            return nodes.withColumnRenamed("parent", "component")
