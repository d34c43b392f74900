"""Operators on small rows built here: recurring series, decisions and card history modes."""

from __future__ import annotations

import datetime as dt

from fraudlens.operators import features, graph, scoring

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def _at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_recurring_payments_follow_series_that_start_with_sca(spark):
    rows = [
        # series A: first payment SCA, two repeats, one of them at the same time as another (tie by id)
        ("a1", "c1", "m1", 9.99, "EUR", _at(0), "SCA"),
        ("a3", "c1", "m1", 9.99, "EUR", _at(60), "APPROVE"),
        ("a2", "c1", "m1", 9.99, "EUR", _at(60), "APPROVE"),
        # series B: first payment approved, so no rows
        ("b1", "c1", "m2", 5.00, "EUR", _at(0), "APPROVE"),
        ("b2", "c1", "m2", 5.00, "EUR", _at(5), "SCA"),
        # series C: a single payment
        ("c1", "c2", "m1", 9.99, "EUR", _at(0), "SCA"),
        # same card and merchant but another amount or currency: separate series
        ("d1", "c1", "m1", 9.98, "EUR", _at(1), "SCA"),
        ("d2", "c1", "m1", 9.99, "SEK", _at(2), "SCA"),
    ]
    scored = spark.createDataFrame(rows, "transaction_id string, card_id string, merchant_id string, amount double, "
                                         "currency string, event_ts timestamp, decision string")
    got = {r["transaction_id"]: (r["first_transaction_id"], r["seq"])
           for r in scoring.recurring_payments(scored).collect()}
    assert got == {"a2": ("a1", 2), "a3": ("a1", 3)}


def test_decisions_follow_block_score_and_exemption(spark):
    rows = [("blocked", 0.01, "NONE", True), ("challenge", 0.5, "NONE", False), ("tra", 0.4, "TRA", False),
            ("high", 0.9, "TRA", None), ("low", 0.1, "NONE", None)]
    df = spark.createDataFrame(rows, "transaction_id string, score double, psd2_exemption string, is_blocked boolean")
    got = {r["transaction_id"]: r["decision"] for r in scoring.decide(df).collect()}
    assert got == {"blocked": "DECLINE", "challenge": "SCA", "tra": "APPROVE", "high": "DECLINE", "low": "APPROVE"}


def test_card_history_prior_and_lagged_modes(spark):
    hours = [0, 1, 100, 101]
    rows = [(f"t{h}", "card", "m", 1.0, T0 + dt.timedelta(hours=h)) for h in hours]
    ev = spark.createDataFrame(rows, "transaction_id string, card_id string, merchant_id string, amount double, "
                                     "event_ts timestamp")
    for mode, want in (("prior", [0, 1, 0, 1]), ("lagged", [0, 1, 2, 1])):
        got = {r["transaction_id"]: r["card_txn_count_24h"] for r in features.card_history(ev, mode).collect()}
        assert [got[f"t{h}"] for h in hours] == want, mode


def test_cards_exposed_to_fraud(spark):
    # Made up: f1 and f2 had fraud. The hub device has more cards than allowed, and d shares only with c.
    pairs = [("f1", "device:x"), ("a", "device:x"), ("f1", "ip:1"), ("f2", "ip:1"), ("a", "ip:1"), ("b", "ip:1"), ("", "ip:1"),
             ("c", "device:hub"), ("f2", "device:hub"), *[(f"h{n}", "device:hub") for n in range(5)], ("c", "ip:2"), ("d", "ip:2")]
    links = spark.createDataFrame(pairs, "card_id string, entity string")
    fraud = spark.createDataFrame([("f1",), ("f2",), ("f2",)], "card_id string")
    found = {tuple(r) for r in graph.exposed_cards(links, fraud, max_degree=5).collect()}
    assert found == {("a", 2, 1, 1), ("b", 2, 0, 1)}
