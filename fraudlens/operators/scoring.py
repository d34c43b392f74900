"""Payment scoring: enrichment, rule score, payment-services exemptions and decisions.

The whole path is one projection chain after two left joins (card and merchant
profiles) and one card-partitioned window (the trailing-hour counters), so it runs
as a single plan with no Python in it. The optional score jitter is the only
Python step (an Arrow-batched UDF) and is off by default.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from fraudlens import config
from fraudlens.functions.columns import is_decline
from fraudlens.operators import features
from fraudlens.operators.clean import latest_per_key
from fraudlens.operators.ranking import ordinal, running_totals
from fraudlens.session import cut_lineage

CARD_FIELDS = ("risk_tier", "chargebacks_30d", "is_blocked", "customer_segment", "issue_country")
MERCHANT_FIELDS = ("mcc", "risk_score", "fraud_rate_30d", "high_risk")


def payments_in_eur(payments: DataFrame, fx: DataFrame) -> DataFrame:
    """Add ``amount_eur``: amount x the rate of the event date and upper-cased currency;
    EUR, or a currency without a rate, converts at 1."""
    rates = F.broadcast(fx.select(F.col("fx_date").alias("_fx_date"), F.col("currency_code").alias("_fx_ccy"),
                                  F.col("rate_to_eur").cast("double").alias("_fx_rate")))
    ccy = F.upper("currency")
    joined = payments.join(rates, (F.to_date("event_ts") == F.col("_fx_date")) & (ccy == F.col("_fx_ccy")), "left")
    rate = F.when(ccy == "EUR", F.lit(1.0)).otherwise(F.coalesce("_fx_rate", F.lit(1.0)))
    return joined.withColumn("amount_eur", F.col("amount") * rate).drop("_fx_date", "_fx_ccy", "_fx_rate")


def recorded_declines(decisions: DataFrame) -> DataFrame:
    """Per transaction, whether its latest recorded decision (latest time, then greatest id) is a decline."""
    latest = latest_per_key(decisions.where(F.col("tx_id").isNotNull()), "tx_id",
                            [F.col("decision_ts").desc_nulls_last(), F.col("decision_id").desc_nulls_last()])
    return latest.select(F.col("tx_id").alias("transaction_id"), is_decline("decision").alias("recorded_decline"))


def with_counters(payments: DataFrame, decisions: DataFrame, mode: str = "trailing") -> DataFrame:
    """Attach the card's trailing-hour counters from recorded decisions."""
    df = payments.join(recorded_declines(decisions), "transaction_id", "left")
    out = features.card_counters(df, F.coalesce("recorded_decline", F.lit(False)), mode)
    return out.drop("recorded_decline")


def enrich(payments: DataFrame, cards: DataFrame, merchants: DataFrame) -> DataFrame:
    """Attach card and merchant profiles; ``has_card``/``has_merchant`` tell whether one exists.

    Profiles are joined by exact id. Their size grows with the customer base, so the
    join strategy is left to the optimizer (broadcast only when statistics show a
    small side).
    """
    c = cards.select("card_id", F.lit(True).alias("has_card"), *CARD_FIELDS)
    m = merchants.select("merchant_id", F.lit(True).alias("has_merchant"), *MERCHANT_FIELDS)
    df = payments.join(c, "card_id", "left").join(m, "merchant_id", "left")
    return (df.withColumn("has_card", F.coalesce("has_card", F.lit(False)))
            .withColumn("has_merchant", F.coalesce("has_merchant", F.lit(False))))


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rule_features(enriched: DataFrame) -> DataFrame:
    """The fourteen rule-model inputs, all doubles, zeros for missing profile values."""
    return enriched.select(
        "transaction_id",
        F.col("amount_eur").cast("double").alias("amount"),
        F.log1p(F.col("amount_eur")).alias("amount_log"),
        _flag(F.col("channel") == "ECOM").cast("double").alias("is_ecom"),
        _flag(F.col("channel") == "POS").cast("double").alias("is_pos"),
        _num("risk_tier").alias("card_risk_tier"),
        _num("chargebacks_30d").alias("card_chargebacks_30d"),
        _flag(F.col("is_blocked")).cast("double").alias("card_blocked"),
        _num("risk_score").alias("merchant_risk_score"),
        _flag(F.col("high_risk")).cast("double").alias("merchant_high_risk"),
        _num("fraud_rate_30d").alias("merchant_fraud_rate"),
        _num("amount_1h").alias("amount_1h"),
        _num("count_1h").alias("count_1h"),
        _num("declined_1h").alias("declined_1h"),
        _flag(F.col("issue_country") == F.col("country")).cast("double").alias("issue_country_match"),
    )


@pandas_udf(DoubleType())
def score_jitter(tx: pd.Series, card: pd.Series, merchant: pd.Series) -> pd.Series:
    """Deterministic jitter in [0, 0.05]: 4-byte BLAKE2b of 'tx|card|merchant', big-endian."""
    def one(a, b, c) -> float:
        key = "|".join("" if v is None else str(v) for v in (a, b, c)).encode()
        d = int.from_bytes(hashlib.blake2b(key, digest_size=4).digest(), "big")
        return d / 0xFFFFFFFF * config.RULE_JITTER_MAX
    return pd.Series([one(a, b, c) for a, b, c in zip(tx, card, merchant)], dtype="float64")


def rule_score_column(jitter: bool = False) -> Column:
    """Additive rule score, clipped to [0, 1] and rounded to 6 places; nulls count as 0/false."""
    s = (F.lit(config.RULE_BASE)
         + F.when(_flag(F.col("is_blocked")), config.RULE_BLOCKED).otherwise(0.0)
         + F.when(_flag(F.col("high_risk")), config.RULE_HIGH_RISK_MERCHANT).otherwise(0.0)
         + F.least(_num("fraud_rate_30d"), F.lit(config.RULE_MAX_MERCHANT_FRAUD_RATE))
         + F.least(_num("risk_tier") * config.RULE_TIER_STEP, F.lit(config.RULE_TIER_CAP))
         + F.least(_num("chargebacks_30d") * config.RULE_CHARGEBACK_STEP, F.lit(config.RULE_CHARGEBACK_CAP))
         + F.when(_flag(F.col("amount_eur") > config.RULE_LARGE_AMOUNT), config.RULE_LARGE_AMOUNT_ADD).otherwise(0.0)
         + F.when(_flag(F.col("declined_1h") > config.RULE_DECLINES_1H), config.RULE_DECLINES_ADD).otherwise(0.0)
         + F.when(_flag(F.col("count_1h") > config.RULE_COUNT_1H), config.RULE_COUNT_ADD).otherwise(0.0))
    if jitter:
        s = s + score_jitter(F.col("transaction_id"), F.col("card_id"), F.col("merchant_id"))
    return F.round(F.least(F.greatest(s, F.lit(0.0)), F.lit(1.0)), 6)


def exemption_eligibility(df: DataFrame) -> DataFrame:
    """Add ``low_value``, ``tra``, ``trusted`` and ``corporate`` eligibility flags."""
    region = _flag((F.col("channel") == "ECOM") & ~F.col("country").isin(*config.EXEMPTION_EXCLUDED_COUNTRIES))
    amt = F.col("amount_eur")
    low_value = region & _flag((amt <= config.LOW_VALUE_MAX_AMOUNT)
                               & (_num("amount_1h") + amt <= config.LOW_VALUE_MAX_CUMULATIVE)
                               & (_num("count_1h") < config.LOW_VALUE_MAX_COUNT))
    safe_merchant = F.col("has_merchant") & ~_flag(F.col("high_risk"))
    rate = _num("fraud_rate_30d")
    tier = F.lit(False)
    for cap, max_rate in config.TRA_TIERS:
        tier = tier | _flag((amt <= cap) & (rate <= max_rate))
    return df.select(
        "*", low_value.alias("low_value"), (region & safe_merchant & tier).alias("tra"),
        (_flag(F.col("customer_segment") == "trusted") & safe_merchant).alias("trusted"),
        _flag(F.col("customer_segment") == "corporate").alias("corporate"))


def select_exemption_column() -> Column:
    """'NONE' at or above the score cut-off, else the first eligible exemption in priority order."""
    return (F.when(F.col("score") >= config.EXEMPTION_SCORE_CUTOFF, "NONE")
            .when(F.col("corporate"), "CORPORATE")
            .when(F.col("trusted"), "TRUSTED_BENEFICIARY")
            .when(F.col("tra"), "TRA")
            .when(F.col("low_value"), "LOW_VALUE")
            .otherwise("NONE"))


def decide(df: DataFrame, degraded: Column | None = None) -> DataFrame:
    """Add ``decision`` (DECLINE, SCA or APPROVE) and ``overridden`` (a degraded approval became SCA)."""
    base = (F.when(_flag(F.col("is_blocked")) | (F.col("score") >= config.DECLINE_SCORE), "DECLINE")
            .when((F.col("score") >= config.CHALLENGE_SCORE) & (F.col("psd2_exemption") == "NONE"), "SCA")
            .otherwise("APPROVE"))
    deg = _flag(degraded) if degraded is not None else F.lit(False)
    overridden = deg & (base == "APPROVE")
    return df.withColumn("overridden", overridden).withColumn(
        "decision", F.when(F.col("overridden"), F.lit("SCA")).otherwise(base))


def reason_codes_column(velocity_code: bool = False) -> Column:
    """Ordered explanation codes of a decision."""
    band = (F.when(F.col("score") >= config.DECLINE_SCORE, "HIGH_RISK_SCORE")
            .when(F.col("score") >= config.CHALLENGE_SCORE, "MEDIUM_RISK_SCORE").otherwise("LOW_RISK"))
    codes = [F.when(F.col("overridden"), F.lit("DEGRADED_FAILSAFE_SCA")),
             F.when(_flag(F.col("is_blocked")), F.lit("CARD_BLOCKED")),
             band,
             F.when(_flag(F.col("high_risk")), F.lit("MERCHANT_HIGH_RISK"))]
    if velocity_code:
        codes.append(F.when(_flag(F.col("declined_1h") > config.RULE_DECLINES_1H), F.lit("VELOCITY_DECLINES_1H")))
    codes.append(F.when(F.col("psd2_exemption") != "NONE", F.concat(F.lit("PSD2_"), F.col("psd2_exemption"))))
    return F.array_compact(F.array(*codes))


def score(enriched: DataFrame, model_version: str = "rules-1", jitter: bool = False,
          degraded: Column | None = None, velocity_code: bool = False) -> DataFrame:
    """Rule score, exemption, decision and reason codes of enriched payments."""
    df = enriched.withColumn("score", rule_score_column(jitter))
    df = exemption_eligibility(df).withColumn("psd2_exemption", select_exemption_column())
    df = decide(df, degraded)
    return (df.withColumn("reason_codes", reason_codes_column(velocity_code))
            .withColumn("model_version", F.lit(f"{model_version}+stub")))


SCORE_COLUMNS = ("transaction_id", "card_id", "merchant_id", "event_ts", "amount_eur", "score", "psd2_exemption",
                 "decision", "reason_codes", "model_version")


def route_alerts(decisions: DataFrame, on: Sequence[str] = ("DECLINE",)) -> DataFrame:
    """Alert rows for decisions in ``on`` (exact match)."""
    return decisions.where(F.col("decision").isin(*on)).select(
        "transaction_id", "card_id", "merchant_id", "device_fingerprint", "ip", "amount_eur", "score", "decision",
        "reason_codes")


def risk_bands(scored: DataFrame, cards: DataFrame) -> DataFrame:
    """Band of each score and the card's ring affinity, min(1, |embedding| / 10), 0 when unknown."""
    emb = cards.select("card_id", "gnn_embedding")
    df = scored.join(emb, "card_id", "left")
    norm = F.sqrt(F.aggregate(F.coalesce("gnn_embedding", F.array().cast("array<double>")), F.lit(0.0),
                              lambda acc, x: acc + F.coalesce(x, F.lit(0.0)) * F.coalesce(x, F.lit(0.0))))
    band = F.lit("approve")
    for lo, name in reversed(config.RISK_BANDS):
        band = F.when(F.col("score") >= lo, F.lit(name)).otherwise(band)
    return df.select("*", band.alias("band"), F.least(F.lit(1.0), norm / 10).alias("ring_affinity"))


def enforcement_actions(alerts: DataFrame) -> DataFrame:
    """Normalised alert decision, its enforcement actions and whether it opens a case.

    One row per alert id (its latest posting).
    """
    latest = latest_per_key(alerts, "alert_id", [F.col("received_at").desc(), F.col("transaction_id").desc()])
    raw = F.upper(F.trim(F.element_at(F.col("raw"), F.lit("decision"))))
    norm = F.translate(raw, "- ", "__")
    norm = F.when(norm.isNull() | (norm == ""), F.lit("UNKNOWN")).when(norm == "SCA", "STEP_UP").otherwise(norm)
    actions = F.array().cast("array<string>")
    for decision, acts in reversed(list(config.ENFORCEMENT_ACTIONS.items())):
        actions = F.when(F.col("decision") == decision, F.array(*[F.lit(a) for a in acts])).otherwise(actions)
    return (latest.select("alert_id", F.coalesce("transaction_id", F.lit("unknown")).alias("transaction_id"),
                          norm.alias("decision"))
            .withColumn("actions", actions)
            .withColumn("opens_case", F.array_contains("actions", "open_case")))


def enforcement_cases(actions: DataFrame) -> DataFrame:
    """At most one case document per transaction among the alerts that open a case."""
    opening = actions.where("opens_case")
    return latest_per_key(opening, "transaction_id", [F.col("alert_id").asc()]).select(
        F.col("transaction_id"), F.col("alert_id").alias("opened_by_alert"), F.lit("open").alias("status"))


def low_value_counters(scored: DataFrame) -> DataFrame:
    """Card spend and count since its last strongly authenticated ('SCA') payment, against the
    low-value limits.

    Rows are grouped per card by the number of SCA payments strictly before them: a
    group runs from just after one SCA payment up to and including the next, so each
    payment's earlier low-value payments are exactly the earlier rows of its group.

    The history before a payment is unbounded, so no time bucket can hold it. Instead
    every payment gets its global position in (card, time, id) order and global
    running sums of SCA flags and amounts, both from range partitions. A payment's
    group and its prior spend and count are differences against the group's first
    row, found by grouped minimums. A card with a third of all payments therefore
    spreads over many tasks. Amounts are summed as exact decimals, so the differences
    lose nothing.
    """
    order = [F.col("card_id"), F.col("event_ts"), F.col("transaction_id")]
    base = scored.select("transaction_id", "card_id", "event_ts", "amount_eur",
                         (F.col("decision") == "SCA").cast("long").alias("_sca"),
                         F.col("amount_eur").cast("decimal(38,18)").alias("_amt"))
    placed = ordinal(base.withColumn("_sca", F.coalesce("_sca", F.lit(0))), order, "_pos")
    run = running_totals(placed.withColumn("_amt0", F.coalesce("_amt", F.lit(0).cast("decimal(38,18)"))),
                         "_pos", ["_sca", "_amt0"])
    run = run.select("*", (F.col("cum__sca") - F.col("_sca")).alias("_sca_before"),
                     (F.col("cum__amt0") - F.col("_amt0")).alias("_amt_before"))
    # Written, so that Spark can split a long group's rows when it joins its first one to them.
    seg_start = cut_lineage(run.groupBy("card_id", "_sca_before").agg(
        F.min("_pos").alias("_start_pos"), F.min_by("_amt_before", "_pos").alias("_start_amt")))
    df = run.join(seg_start, ["card_id", "_sca_before"]).select(
        "transaction_id", "card_id", "event_ts", "amount_eur",
        (F.col("_amt_before") - F.col("_start_amt")).cast("double").alias("prior_spend_eur"),
        (F.col("_pos") - F.col("_start_pos")).alias("prior_count"))
    ok = ((F.col("amount_eur") <= config.LOW_VALUE_MAX_AMOUNT)
          & (F.col("prior_spend_eur") + F.col("amount_eur") <= config.LOW_VALUE_MAX_CUMULATIVE)
          & (F.col("prior_count") < config.LOW_VALUE_MAX_COUNT))
    return df.withColumn("within_limits", _flag(ok))


def recurring_payments(scored: DataFrame) -> DataFrame:
    """Repeats of the same card, merchant, amount and currency whose first payment had SCA.

    A series' first payment (earliest ``(event_ts, transaction_id)``) comes from a
    grouped ``min_by``, combined map-side. Positions within a series come from global
    range-partitioned positions, so one very long series spreads over many tasks
    instead of being sorted in one window partition.
    """
    key = ["card_id", "merchant_id", "amount", "currency"]
    order = F.struct("event_ts", "transaction_id")
    firsts = (scored.groupBy(*key)
              .agg(F.min_by(F.struct("transaction_id", "decision"), order).alias("_first"),
                   F.count(F.lit(1)).alias("_n"))
              .where((F.col("_n") >= 2) & (F.col("_first.decision") == "SCA"))
              .select(*key, F.col("_first.transaction_id").alias("first_transaction_id")))
    members = scored.select("transaction_id", *key, "event_ts").join(firsts, key, "inner")
    placed = ordinal(members, [F.col(c) for c in key] + [F.col("event_ts"), F.col("transaction_id")], "_pos")
    starts = placed.groupBy(*key).agg(F.min("_pos").alias("_start"))
    seq = (F.col("_pos") - F.col("_start") + 1).cast("int")
    return (placed.join(starts, key, "inner")
            .select("transaction_id", *key, "first_transaction_id", seq.alias("seq"))
            .where(F.col("seq") >= 2))
