"""Written tables after a second run, landing of malformed bodies, and readers that meet damaged files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fraudlens.plans import ledger, payments
from fraudlens.sources import sinks


def test_a_retracted_case_leaves_the_written_table(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/raw_cases.parquet")
    raw.write.parquet(f"{scratch}/before/raw_cases.parquet")
    ledger.clean_cases(spark, f"{scratch}/before", lake=f"{scratch}/lake")
    written = spark.read.parquet(f"{scratch}/lake/clean_cases")
    day = written.groupBy("case_date").count().orderBy("count", "case_date").first()["case_date"]
    gone = written.where(F.col("case_date") == F.lit(day)).select("case_id")
    # The latest version of every case of that day takes it back.
    later = raw.join(gone, "case_id", "left_semi").withColumns(
        {"confirmed": F.lit(False), "ingest_date": F.lit(dt.date(2026, 1, 1)), "opened_ts": F.lit(dt.datetime(2026, 1, 1))})
    raw.unionByName(later).write.parquet(f"{scratch}/after/raw_cases.parquet")
    ledger.clean_cases(spark, f"{scratch}/after", lake=f"{scratch}/lake")
    kept = spark.read.parquet(f"{scratch}/lake/clean_cases")
    assert kept.where(F.col("case_date") == F.lit(day)).count() == 0 and kept.count() > 0
    assert not os.path.exists(f"{scratch}/lake/clean_cases/case_date={day}")


def test_a_second_alert_batch_keeps_earlier_cases(spark, small, scratch):
    alerts = spark.read.parquet(f"{small}/alert_queue.parquet")
    half = F.pmod(F.xxhash64("transaction_id"), F.lit(2))
    seen: set[str] = set()
    for n in (0, 1):
        alerts.where(half == n).write.parquet(f"{scratch}/{n}/alert_queue.parquet")
        payments.enforcement_actions(spark, f"{scratch}/{n}", lake=f"{scratch}/lake")
        now = {r["transaction_id"] for r in sinks.latest_snapshot(spark, f"{scratch}/lake/enforcement_cases").collect()}
        assert seen < now
        seen = now


def test_snapshots_have_an_order(spark, scratch):
    assert sinks.latest_snapshot(spark, f"{scratch}/table") is None
    for n in range(3):
        sinks.write_snapshot(spark.createDataFrame([(n,)], "n int"), f"{scratch}/table")
    assert [r["n"] for r in sinks.latest_snapshot(spark, f"{scratch}/table").collect()] == [2]


def test_an_unreadable_snapshot_is_not_taken_for_none(spark, scratch):
    os.makedirs(f"{scratch}/table/snapshot=1")
    with open(f"{scratch}/table/snapshot=1/part.parquet", "wb") as file:
        file.write(b"PAR1 not a table")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        sinks.latest_snapshot(spark, f"{scratch}/table")


#: Made up: bodies as a broken producer might send them, and the fields that survive.
BODIES = [('{"tx_id": "a", "amount": "1.50", "is_card_present": true}', ("a", "1.50", True)),
          ('{"tx_id": "a", "amount": 1} xx', (None, None, None)), ('{"tx_id": "a", "amou', (None, None, None)), ("[1]", (None, None, None)),
          ('{"tx_id": "b", "amount": "much", "is_card_present": "yes"}', ("b", None, None))]


def test_a_landed_hour_feeds_the_daily_refresh(spark, small, scratch):
    lake = f"{scratch}/lake"
    ledger.land_tx_events(spark, small, lake=lake)
    ledger.land_decision_events(spark, small, lake=lake)
    ledger.land_case_events(spark, small, lake=lake)
    for lookup in ("fx_rates", "issuer_bins"):
        spark.read.parquet(f"{small}/{lookup}.parquet").write.parquet(f"{lake}/{lookup}.parquet")
    counts = [sorted(map(tuple, ledger.refresh_day(spark, lake, lake=f"{scratch}/marts").collect())) for _ in range(2)]
    assert counts[0] == counts[1]
    assert {name: rows for name, _, rows in counts[0]}["clean_transactions"] > 0
    assert spark.read.parquet(f"{scratch}/marts/daily_kpis").count() > 0
