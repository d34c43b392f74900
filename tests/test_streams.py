"""Streaming jobs: every row counts once, and a stopped job goes on where it was."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from fraudlens.streaming import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_card_windows_count_every_row(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    requests = spark.read.parquet(f"{root}/payment_requests.parquet")
    counted = jobs.card_window_stream(spark, root, slices=2).agg(F.sum("tx_count")).first()[0]
    assert counted == requests.where("card_id is not null").count()


def test_cards_share_few_states(spark, scratch):
    """Made up: five payments of each of 300 cards, twenty minutes apart, in two batches; the third of them arrives last."""
    start = datetime(2025, 3, 1, 8, tzinfo=timezone.utc)
    rows = [(f"t{card}-{n}", f"c{card}", start + timedelta(minutes=20 * n), start + timedelta(minutes=20 * (9 if n == 2 else n)), float(n + 1), n == 1)
            for card in range(300) for n in range(5)]
    schema = "transaction_id string, card_id string, event_ts timestamp, arrival_ts timestamp, amount_eur double, recorded_decline boolean"
    found = {}
    for part in ([r for r in rows if r[0][-1] in "01"], [r for r in rows if r[0][-1] in "1234"]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/in").schema).parquet(f"{scratch}/in").withWatermark("event_ts", "3 hours")
        query = (jobs.with_card_counters(stream).writeStream.format("parquet").option("path", f"{scratch}/out")
                 .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
        query.awaitTermination()
        assert max(p.stateOperators[0].numRowsUpdated for p in query.recentProgress) <= jobs.CARD_GROUPS
    for r in spark.read.parquet(f"{scratch}/out").collect():
        assert r["transaction_id"] not in found
        found[r["transaction_id"]] = (r["count_1h"], r["amount_1h"], r["declined_1h"])
    # Payments an hour before still count, those that arrive later don't.
    want = [(0, 0.0, 0), (1, 1.0, 0), (2, 3.0, 1), (2, 3.0, 1), (2, 6.0, 1)]
    assert found == {f"t{card}-{n}": want[n] for card in range(300) for n in range(5)}
