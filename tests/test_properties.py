"""Jobs without a SQL form, checked against brute-force versions and their laws:
stream deduplication, connected components, the spectral embedding, calibration,
independence from the time-bucket split, and idempotent slice writes."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlens.operators import features, scoring
from fraudlens.plans import graph_jobs, learning, ledger, payments
from fraudlens.sources.tables import Lake
from fraudlens.streaming import jobs as streaming
from tests.compare import duck, spark_rows


@pytest.fixture(scope="module")
def mid(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def test_stream_dedup_emits_first_arrivals_and_every_timely_one(spark, small):
    got = streaming.stream_dedup(spark, small, slices=4).toPandas()
    assert got["transaction_id"].is_unique
    req = duck(small).execute("SELECT * FROM payment_requests WHERE transaction_id IS NOT NULL").df()
    req = req.sort_values("arrival_ts", kind="stable").reset_index(drop=True)
    first_arrival = req.groupby("transaction_id")["arrival_ts"].min()
    emitted = got.set_index("transaction_id")["arrival_ts"]
    assert (pd.to_datetime(emitted, utc=True) == pd.to_datetime(first_arrival.loc[emitted.index], utc=True)).all()
    # A first arrival must appear when it is within one hour of the latest event time seen before it.
    event_ns = pd.Series([t.value if pd.notna(t) else np.nan for t in req["event_ts"]], dtype="float64")
    seen_before = event_ns.shift(1).cummax()
    firsts = ~req["transaction_id"].duplicated()
    timely = firsts & event_ns.notna() & (seen_before.isna() | (event_ns >= seen_before - 3600e9))
    must = set(req.loc[timely, "transaction_id"])
    assert must <= set(got["transaction_id"])


def _components_brute_force(con, max_degree: int = 50) -> dict[str, tuple[str, int]]:
    links = con.execute("""
        WITH fa AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                    ORDER BY arrival_ts, event_ts, card_id, amount, merchant_id, currency, country, channel,
                             device_fingerprint, ip) AS rn FROM payment_requests WHERE transaction_id IS NOT NULL)
                    WHERE rn = 1)
        SELECT DISTINCT card_id, 'device:' || device_fingerprint AS e FROM fa
        WHERE card_id IS NOT NULL AND device_fingerprint IS NOT NULL
        UNION SELECT DISTINCT card_id, 'ip:' || ip FROM fa WHERE card_id IS NOT NULL AND ip IS NOT NULL
    """).fetchall()
    by_entity: dict[str, set[str]] = {}
    for card, e in links:
        by_entity.setdefault(e, set()).add(card)
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for cards in by_entity.values():
        if len(cards) > max_degree:
            continue
        cards = sorted(cards)
        for c in cards:
            find(c)
        for c in cards[1:]:
            a, b = find(cards[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[str, list[str]] = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_ring_components_match_union_find(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r["card_id"]: (r["component_id"], r["component_size"])
           for r in graph_jobs.ring_components(spark, root).collect()}
    assert got == _components_brute_force(duck(root))


def test_spectral_embedding_matches_numpy_svd(spark, small):
    emb = graph_jobs.spectral_embedding(spark, small).toPandas().set_index("card_id")
    pairs = duck(small).execute("""
        WITH fa AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                    ORDER BY arrival_ts, event_ts, card_id, amount, merchant_id, currency, country, channel,
                             device_fingerprint, ip) AS rn FROM payment_requests WHERE transaction_id IS NOT NULL)
                    WHERE rn = 1)
        SELECT DISTINCT card_id, 'merchant:' || merchant_id FROM fa WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL
        UNION SELECT card_id, 'device:' || device_fingerprint FROM fa WHERE card_id IS NOT NULL AND device_fingerprint IS NOT NULL
        UNION SELECT card_id, 'ip:' || ip FROM fa WHERE card_id IS NOT NULL AND ip IS NOT NULL
    """).fetchall()
    cards = sorted({c for c, _ in pairs})
    cols = sorted({e for _, e in pairs})
    a = np.zeros((len(cards), len(cols)))
    ci, ei = {c: i for i, c in enumerate(cards)}, {e: j for j, e in enumerate(cols)}
    for c, e in pairs:
        a[ci[c], ei[e]] = 1.0
    u, s, _ = np.linalg.svd(a, full_matrices=False)
    k = min(16, min(a.shape) - 1)
    assert sorted(emb.index) == cards
    got_s = np.array(emb["singular_values"].iloc[0])
    np.testing.assert_allclose(got_s, s[:k], rtol=1e-6, atol=1e-8)
    got = np.vstack([np.array(emb.loc[c, "embedding"]) for c in cards])
    assert got.shape[1] == 16 and np.allclose(got[:, k:], 0.0)
    for j in range(k):
        isolated = (j == 0 or s[j - 1] - s[j] > 1e-6) and (j + 1 >= len(s) or s[j] - s[j + 1] > 1e-6)
        if isolated:
            want = u[:, j] * s[j]
            assert min(np.abs(got[:, j] - want).max(), np.abs(got[:, j] + want).max()) < 1e-6


def test_calibration_is_monotone_and_keeps_the_fraud_rate(spark, mid):
    got = learning.calibrate_scores(spark, mid).toPandas().sort_values(["score", "probability"])
    assert len(got) > 0
    assert (np.diff(got["probability"].to_numpy()) >= -1e-12).all()
    assert abs(got["probability"].mean() - got["is_fraud"].mean()) < 1e-9


def test_velocity_buckets_do_not_change_results(spark, mid):
    fa = payments._first_arrived(Lake(spark, mid))
    ev = features.velocity_events(fa, "merchant_id")
    split = features.velocity_features(ev, "merchant_id", with_unique_merchants=False)
    whole = features.velocity_features(ev, "merchant_id", bucket_seconds=None, with_unique_merchants=False)
    cols = ["transaction_id", *features.FEATURE_COLUMNS]
    assert spark_rows(split.select(*cols)) == spark_rows(whole.select(*cols))
    laws = split.where((F.col("count_1m") > F.col("count_5m")) | (F.col("count_5m") > F.col("count_1h"))
                       | (F.col("count_1h") > F.col("count_24h")) | (F.col("count_1m") < 1))
    assert laws.count() == 0


def test_clean_day_slice_rerun_changes_nothing(spark, small, scratch):
    lake = os.path.join(scratch, "lake")
    day = ledger.clean_transactions_day(spark, small, lake=lake)
    first = spark_rows(spark.read.parquet(f"{lake}/clean_transactions"))
    ledger.clean_transactions_day(spark, small, lake=lake)
    second = spark_rows(spark.read.parquet(f"{lake}/clean_transactions"))
    assert first == second
    assert len(first[1]) == day.count()


def test_low_value_counters_match_a_per_card_window(spark, mid):
    scored = payments.scored_payments(Lake(spark, mid))
    got = scoring.low_value_counters(scored)
    order = Window.partitionBy("card_id").orderBy("event_ts", "transaction_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    seg = scored.withColumn("_seg", F.coalesce(F.count_if(F.col("decision") == "SCA").over(before), F.lit(0)))
    prior = Window.partitionBy("card_id", "_seg").orderBy("event_ts", "transaction_id").rowsBetween(
        Window.unboundedPreceding, -1)
    want = seg.select("transaction_id", F.coalesce(F.sum("amount_eur").over(prior), F.lit(0.0)).alias("prior_spend_eur"),
                      F.count(F.lit(1)).over(prior).alias("prior_count"))
    both = got.select("transaction_id", "prior_spend_eur", "prior_count").join(
        want.select("transaction_id", F.col("prior_spend_eur").alias("w_spend"), F.col("prior_count").alias("w_count")),
        "transaction_id", "full_outer")
    # Sums of doubles in another order may differ in the last bits, never by a cent.
    off = both.where(F.col("prior_count").isNull() | F.col("w_count").isNull()
                     | (F.col("prior_count") != F.col("w_count"))
                     | (F.abs(F.col("prior_spend_eur") - F.col("w_spend")) > 1e-6))
    assert off.count() == 0
    assert got.count() == scored.count()
    assert got.where(F.col("prior_count") > 0).count() > 0


def test_latency_percentiles_are_within_the_rank_tolerance(spark, mid):
    from fraudlens.plans import common

    got = ledger.latency_percentiles(spark, mid).toPandas()
    dec = duck(mid).execute("WITH " + common.CLEAN_TX_CTE + """
        SELECT decision_date, model_version, latency_ms FROM clean_dec""").df()
    assert len(got) == len(dec.groupby(["decision_date", "model_version"], dropna=False))
    checked = 0
    for (day, model), grp in dec.groupby(["decision_date", "model_version"], dropna=False):
        row = got[(pd.to_datetime(got["decision_date"]) == pd.to_datetime(day))
                  & ((got["model_version"] == model) | (got["model_version"].isna() & pd.isna(model)))]
        assert len(row) == 1 and int(row["n_decisions"].iloc[0]) == len(grp)
        values = np.sort(grp["latency_ms"].dropna().to_numpy())
        n = len(values)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = row[col].iloc[0]
            if n == 0:
                assert pd.isna(v)
                continue
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) > 0
            target = int(np.ceil(q * n))
            assert ranks.min() - (0.01 * n + 1) <= target <= ranks.max() + (0.01 * n + 1)
            checked += 1
    assert checked > 0


def test_tra_guard_matches_a_step_by_step_state_machine(spark, mid):
    rows = ledger.tra_guard(spark, mid).toPandas()
    assert len(rows) > 0
    for _, grp in rows.sort_values("as_of_date").groupby(["issuer_country", "band"], dropna=False):
        enabled, calm = True, 0
        for r in grp.itertuples():
            rate = None if pd.isna(r.rate_bps) else r.rate_bps
            tripped = rate is not None and rate >= r.trigger_bps
            if tripped:
                enabled, calm = False, 0
            state = enabled
            if not enabled and not tripped:
                calm = calm + 1 if rate is not None and rate < r.release_bps else 0
                if calm >= 7:
                    enabled, calm = True, 0
            assert bool(r.tripped) == tripped
            assert bool(r.tra_enabled) == state, (r.issuer_country, r.band, r.as_of_date)
