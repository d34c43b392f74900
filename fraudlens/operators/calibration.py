"""Isotonic calibration of scores whose fit is spread over ranges of the scores."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.ranking import running_totals
from fraudlens.session import cut_lineage

#: Neighbouring ranges whose blocks one task merges in the next round.
FAN_IN = 8


def _pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring blocks of ascending scores until their fraud rates rise strictly.

    Rates are compared as products of whole numbers, so equal ones are found exactly.
    """
    blocks: list[tuple[float, int, int]] = []
    for batch in batches:
        for score, n, frauds in zip(batch["score"].tolist(), batch["n"].tolist(), batch["frauds"].tolist()):
            while blocks and blocks[-1][2] * n >= frauds * blocks[-1][1]:
                score, before_n, before_frauds = blocks.pop()
                n, frauds = n + before_n, frauds + before_frauds
            blocks.append((score, n, frauds))
    yield pd.DataFrame(blocks, columns=["score", "n", "frauds"])


def isotonic_blocks(counts: DataFrame) -> DataFrame:
    """Blocks of the non-decreasing least-squares fit: first ``score``, ``n`` and ``frauds``.

    ``counts`` has one row per distinct ``score``. Each range of scores is pooled by itself, then the
    blocks of neighbouring ranges are. Blocks have different, rising rates, and N labels allow only
    some N^(2/3) of those, so the last round is small beside the data.
    """
    ranges = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = counts.select("score", "n", "frauds")
    while True:
        blocks = cut_lineage(blocks.repartitionByRange(ranges, "score").sortWithinPartitions("score")
                             .mapInPandas(_pool, "score double, n long, frauds long"))
        if ranges == 1:
            return blocks
        ranges = -(-ranges // FAN_IN)


def calibrate_scores(pairs: DataFrame) -> DataFrame:
    """``probability`` of fraud per scored and labelled payment, non-decreasing in its score.

    It is the fraud rate of the score's block, so its mean over all pairs is their fraud rate.
    """
    counts = cut_lineage(pairs.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("is_fraud").cast("long")).alias("frauds")))
    starts = isotonic_blocks(counts).select("score", (F.col("frauds") / F.col("n")).alias("probability"))
    scores = counts.select("score").join(starts, "score", "left")
    numbered = running_totals(scores.withColumn("block", F.col("probability").isNotNull().cast("long")), "score", ["block"])
    fitted = (numbered.select("score", "cum_block")
              .join(numbered.where("block = 1").select("cum_block", "probability"), "cum_block").select("score", "probability"))
    return pairs.join(fitted, "score").select("tx_id", "score", "is_fraud", "probability")
