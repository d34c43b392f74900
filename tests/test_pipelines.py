"""Jobs that run several steps: captured messages to marts, and raw tables to written reports."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudlens import config
from fraudlens.plans import ledger


def rows(df) -> list:
    return sorted(map(repr, df.collect()))


def test_hours_landed_twice_or_in_another_order(spark, small, scratch):
    messages = spark.read.parquet(f"{small}/capture_messages.parquet")
    later = F.col("enqueued_ts") >= F.lit("2025-04-01").cast("timestamp")
    want = rows(ledger.capture_to_marts(spark, small))
    lake = f"{scratch}/lake"
    messages.where(later).write.format("orc").save(f"{scratch}/late")
    messages.write.format("orc").save(f"{scratch}/all")
    for path in (f"{scratch}/late", f"{scratch}/all", f"{scratch}/all"):
        found = ledger.capture_to_marts(spark, small, capture_path=path, capture_format="orc", lake=lake)
    assert rows(found) == want
    landed = spark.read.parquet(f"{lake}/raw_transactions.parquet").count()
    assert landed == messages.where("eventhub = 'tx-events'").count()
    day = found.agg(F.max("booking_date")).first()[0]
    assert rows(ledger.capture_to_marts(spark, small, capture_path=f"{scratch}/all", capture_format="orc", date=str(day), lake=lake)) == want
