"""Scoring and feature jobs over payment requests.

Scoring payments are the requests that pass validation, first arrival per
transaction. The whole scoring path (counters, enrichment, rule score, exemption,
decision, reason codes) is one lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import config
from fraudlens.operators import clean, features, scoring
from fraudlens.plans import common
from fraudlens.plans import ledger as ledger_sql
from fraudlens.sources import capture
from fraudlens.sources.tables import Lake


def scoring_inputs(lk: Lake, mode: str = "trailing") -> DataFrame:
    """Enriched scoring payments: EUR amount, trailing-hour card counters and both profiles."""
    pay = clean.scoring_payments(lk.payment_requests)
    pay = scoring.payments_in_eur(pay, lk.fx_rates)
    pay = scoring.with_counters(pay, lk.raw_decisions, mode)
    return scoring.enrich(pay, lk.card_profiles, lk.merchant_profiles)


def scored_payments(lk: Lake, model_version: str = "rules-1") -> DataFrame:
    return scoring.score(scoring_inputs(lk), model_version)


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Scoring payments with card profile, merchant profile and trailing-hour card counters."""
    df = scoring_inputs(Lake(spark, root))
    return df.select("transaction_id", "card_id", "merchant_id", "event_ts", "amount", "currency", "country",
                     "channel", "has_card", *scoring.CARD_FIELDS, "has_merchant", *scoring.MERCHANT_FIELDS,
                     "amount_1h", "count_1h", "declined_1h")


def card_counters(spark: SparkSession, root: str, mode: str = "trailing") -> DataFrame:
    """Per scoring payment, the card's spend, count and recorded declines in the hour before it."""
    lk = Lake(spark, root)
    pay = scoring.payments_in_eur(clean.scoring_payments(lk.payment_requests), lk.fx_rates)
    return scoring.with_counters(pay, lk.raw_decisions, mode).select(
        "transaction_id", "card_id", "event_ts", "amount_1h", "count_1h", "declined_1h")


def rule_features(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen rule-model inputs per scoring payment."""
    return scoring.rule_features(scoring_inputs(Lake(spark, root)))


def rule_score(spark: SparkSession, root: str, jitter: bool = False) -> DataFrame:
    """Additive rule score per scoring payment."""
    df = scoring_inputs(Lake(spark, root))
    return df.select("transaction_id", scoring.rule_score_column(jitter).alias("score"))


def exemption_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Exemptions each scoring payment qualifies for."""
    df = scoring.exemption_eligibility(scoring_inputs(Lake(spark, root)))
    return df.select("transaction_id", "low_value", "tra", "trusted", "corporate")


def select_exemption(spark: SparkSession, root: str) -> DataFrame:
    """The chosen exemption per scoring payment."""
    return scored_payments(Lake(spark, root)).select("transaction_id", "score", "psd2_exemption")


def decide(spark: SparkSession, root: str) -> DataFrame:
    """Approve, challenge or decline per scoring payment."""
    return scored_payments(Lake(spark, root)).select("transaction_id", "score", "psd2_exemption", "decision",
                                                     "overridden")


def reason_codes(spark: SparkSession, root: str, velocity_code: bool = False) -> DataFrame:
    """Ordered explanation codes of each decision."""
    df = scoring.score(scoring_inputs(Lake(spark, root)), velocity_code=velocity_code)
    return df.select("transaction_id", "decision", "reason_codes")


def score_payments(spark: SparkSession, root: str, model_version: str = "rules-1") -> DataFrame:
    """Score, exemption and decision of every valid payment request."""
    return scored_payments(Lake(spark, root), model_version).select(*scoring.SCORE_COLUMNS)


def route_alerts(spark: SparkSession, root: str, on: Sequence[str] = ("DECLINE",)) -> DataFrame:
    """Alert rows for the decisions in ``on``."""
    return scoring.route_alerts(scored_payments(Lake(spark, root)), on)


def low_value_counters(spark: SparkSession, root: str) -> DataFrame:
    """Card spend and count since its last strong authentication, against the low-value limits."""
    return scoring.low_value_counters(scored_payments(Lake(spark, root)))


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    """Repeat payments whose series started with a strongly authenticated payment."""
    return scoring.recurring_payments(scored_payments(Lake(spark, root)))


def enforcement_actions(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Enforcement actions of each alert; with a lake, upsert one case per opening transaction."""
    out = scoring.enforcement_actions(Lake(spark, root).alert_queue)
    if lake:
        from fraudlens.operators.controls import upsert_by_key
        from fraudlens.sources import sinks
        cases_path = f"{lake}/enforcement_cases"
        current = sinks.latest_snapshot(spark, cases_path)
        new = scoring.enforcement_cases(out)
        merged = new if current is None else upsert_by_key(current, new, "transaction_id", keep="current")
        sinks.write_snapshot(merged, cases_path)
    return out


# ---------------------------------------------------------------- features

def _first_arrived(lk: Lake) -> DataFrame:
    return clean.first_arrival(lk.payment_requests)


def velocity_features(spark: SparkSession, root: str, entity: str = "card") -> DataFrame:
    """Rolling counts and amounts per card (or merchant) over 1 min, 5 min, 1 h and 24 h."""
    key = {"card": "card_id", "merchant": "merchant_id"}[entity]
    ev = features.velocity_events(_first_arrived(Lake(spark, root)), key)
    out = features.velocity_features(ev, key, with_unique_merchants=(entity == "card"))
    return out.select("transaction_id", F.col(key).alias("entity_id"), "event_ts", *features.FEATURE_COLUMNS)


def feature_events(spark: SparkSession, root: str) -> DataFrame:
    """Velocity features of the card and merchant of every captured payment, for backfills and training.

    The card's and the merchant's frames hold all events up to the payment's time, whenever their messages came.
    """
    events = capture.payment_events(capture.read_capture(Lake(spark, root).capture_messages, "payments"))
    names = [c for c in features.FEATURE_COLUMNS if c != "unique_merchants_1h"]
    card = features.velocity_features(events, "card_id")
    merchant = features.velocity_features(events.select("transaction_id", "merchant_id", "amount", "event_ts"), "merchant_id",
                                          with_unique_merchants=False)
    return (card.select("transaction_id", "card_id", "merchant_id", "amount", "currency", "event_ts",
                        *[F.col(c).alias(f"card_{c}") for c in features.FEATURE_COLUMNS])
            .join(merchant.select("transaction_id", *[F.col(c).alias(f"merchant_{c}") for c in names]), "transaction_id")
            .withColumn("schema_version", F.lit("v1")))


def feature_snapshot(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Current velocity values per card and merchant entity at ``as_of`` (default: each entity's last event)."""
    fa = _first_arrived(Lake(spark, root))
    return features.feature_snapshot(features.velocity_events(fa, "card_id"),
                                     features.velocity_events(fa, "merchant_id"), as_of)


def card_history(spark: SparkSession, root: str, mode: str = "prior") -> DataFrame:
    """Card's 24 h count, spend and distinct merchants as seen before each payment."""
    fa = _first_arrived(Lake(spark, root))
    ev = fa.where(F.col("card_id").isNotNull() & F.col("amount").isNotNull() & F.col("event_ts").isNotNull())
    return features.card_history(ev, mode).select(
        "transaction_id", "card_id", "event_ts", "card_txn_count_24h", "card_amount_sum_24h",
        "card_distinct_merchants_24h")


def time_amount_features(spark: SparkSession, root: str) -> DataFrame:
    """Log amount, hour, weekday, weekend flag and merchant category per payment."""
    lk = Lake(spark, root)
    fa = _first_arrived(lk).where(F.col("event_ts").isNotNull())
    return features.time_amount_features(fa, lk.merchant_profiles).select(
        "transaction_id", "amount", "amount_log", "hour", "dow", "is_weekend", "mcc")


def velocity_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per card, 1/5/60-minute bucket counts and amounts with z-scores against earlier buckets."""
    ev = features.velocity_events(_first_arrived(Lake(spark, root)), "card_id")
    return features.velocity_anomalies(ev)


def shared_device_bursts(spark: SparkSession, root: str, min_cards: int = 3) -> DataFrame:
    """Payments where several cards used one device at one merchant within ninety minutes."""
    fa = _first_arrived(Lake(spark, root)).where(
        F.col("card_id").isNotNull() & F.col("device_fingerprint").isNotNull() & F.col("merchant_id").isNotNull())
    return features.shared_device_bursts(fa, min_cards)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ENFORCEMENT_ACTIONS_SQL = """
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY received_at DESC,
                                                       transaction_id DESC NULLS LAST) AS rn FROM alert_queue)
           WHERE rn = 1),
n AS (SELECT alert_id, coalesce(transaction_id, 'unknown') AS transaction_id,
             translate(upper(trim(raw['decision'])), '- ', '__') AS d FROM a),
d AS (SELECT alert_id, transaction_id, CASE WHEN d IS NULL OR d = '' THEN 'UNKNOWN' WHEN d = 'SCA' THEN 'STEP_UP'
                                            ELSE d END AS decision FROM n)
SELECT alert_id, transaction_id, decision,
       CASE decision WHEN 'DECLINE' THEN ['block_card', 'open_case', 'notify_customer']
                     WHEN 'STEP_UP' THEN ['enforce_sca'] WHEN 'MANUAL_REVIEW' THEN ['open_case', 'notify_customer']
                     ELSE CAST([] AS VARCHAR[]) END AS actions,
       decision IN ('DECLINE', 'MANUAL_REVIEW') AS opens_case
FROM d
"""

TIME_AMOUNT_FEATURES_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + """
SELECT fa.transaction_id, fa.amount, ln(1 + greatest(fa.amount, 0)) AS amount_log,
       CAST(hour(fa.event_ts AT TIME ZONE 'UTC') AS INT) AS hour,
       CAST(isodow(fa.event_ts AT TIME ZONE 'UTC') - 1 AS INT) AS dow,
       CAST(isodow(fa.event_ts AT TIME ZONE 'UTC') >= 6 AS INT) AS is_weekend,
       coalesce(CAST(m.mcc AS VARCHAR), '0000') AS mcc
FROM fa LEFT JOIN merchant_profiles m ON m.merchant_id = fa.merchant_id WHERE fa.event_ts IS NOT NULL
"""

_CARD_EVENTS_CTE = common.FIRST_ARRIVAL_CTE + """,
ev AS (SELECT transaction_id, card_id, merchant_id, amount, event_ts FROM fa
       WHERE card_id IS NOT NULL AND amount IS NOT NULL AND event_ts IS NOT NULL)
"""

VELOCITY_FEATURES_SQL = "WITH " + _CARD_EVENTS_CTE + """
SELECT transaction_id, card_id AS entity_id, event_ts,
       count(*) OVER w1m AS count_1m, round(sum(amount) OVER w1m, 4) AS amount_1m,
       count(*) OVER w5m AS count_5m, round(sum(amount) OVER w5m, 4) AS amount_5m,
       count(*) OVER w1h AS count_1h, round(sum(amount) OVER w1h, 4) AS amount_1h,
       count(*) OVER w24h AS count_24h, round(sum(amount) OVER w24h, 4) AS amount_24h,
       count(DISTINCT merchant_id) OVER w1h AS unique_merchants_1h
FROM ev
WINDOW w1m AS (PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN INTERVAL 1 MINUTE PRECEDING AND CURRENT ROW),
       w5m AS (PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW),
       w1h AS (PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW),
       w24h AS (PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
"""

CARD_HISTORY_SQL = "WITH " + _CARD_EVENTS_CTE + """
SELECT transaction_id, card_id, event_ts, count(*) OVER w AS card_txn_count_24h,
       coalesce(sum(amount) OVER w, 0.0) AS card_amount_sum_24h,
       count(DISTINCT merchant_id) OVER w AS card_distinct_merchants_24h
FROM ev
WINDOW w AS (PARTITION BY card_id ORDER BY event_ts
             RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND INTERVAL '1 microsecond' PRECEDING)
"""

SHARED_DEVICE_BURSTS_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + """,
p AS (SELECT transaction_id, device_fingerprint, merchant_id, event_ts,
             count(DISTINCT card_id) OVER (PARTITION BY device_fingerprint, merchant_id ORDER BY event_ts
                                           RANGE BETWEEN INTERVAL 90 MINUTE PRECEDING AND CURRENT ROW) AS n_cards
      FROM fa WHERE card_id IS NOT NULL AND device_fingerprint IS NOT NULL AND merchant_id IS NOT NULL)
SELECT * FROM p WHERE n_cards >= 3
"""

def _d(x: float) -> str:
    """A DuckDB double literal (a bare decimal literal would be typed DECIMAL)."""
    return f"CAST({x!r} AS DOUBLE)"


_SCORING_CTE = """
vr AS (""" + ledger_sql.VALIDATE_REQUESTS_SQL + """),
sp AS (SELECT * EXCLUDE (rn, errors, valid) FROM (
         SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {order}) AS rn
         FROM vr WHERE valid AND transaction_id IS NOT NULL) WHERE rn = 1),
pay AS (SELECT sp.*, sp.amount * CASE WHEN upper(sp.currency) = 'EUR' THEN 1.0
                                      ELSE coalesce(CAST(f.rate_to_eur AS DOUBLE), 1.0) END AS amount_eur
        FROM sp LEFT JOIN fx_rates f ON f.fx_date = CAST(sp.event_ts AT TIME ZONE 'UTC' AS DATE)
                                    AND f.currency_code = upper(sp.currency)),
dec AS (SELECT tx_id, coalesce(lower(trim(decision)) = 'decline', false) AS declined FROM (
          SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY decision_ts DESC NULLS LAST,
                                       decision_id DESC NULLS LAST) AS rn
          FROM raw_decisions WHERE tx_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT pay.*, coalesce(dec.declined, false) AS declined FROM pay LEFT JOIN dec ON dec.tx_id = pay.transaction_id),
cnt AS (SELECT transaction_id, card_id, event_ts, coalesce(sum(amount_eur) OVER w, 0.0) AS amount_1h,
               count(*) OVER w AS count_1h, CAST(coalesce(sum(CAST(declined AS BIGINT)) OVER w, 0) AS BIGINT) AS declined_1h
        FROM j
        WINDOW w AS (PARTITION BY card_id ORDER BY event_ts
                     RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL '1 microsecond' PRECEDING)),
en AS (SELECT pay.*, c.card_id IS NOT NULL AS has_card, CAST(c.risk_tier AS INT) AS risk_tier,
              CAST(c.chargebacks_30d AS INT) AS chargebacks_30d, c.is_blocked, c.customer_segment, c.issue_country,
              m.merchant_id IS NOT NULL AS has_merchant, CAST(m.mcc AS VARCHAR) AS mcc, m.risk_score, m.fraud_rate_30d,
              m.high_risk, cnt.amount_1h, cnt.count_1h, cnt.declined_1h
       FROM pay JOIN cnt ON cnt.transaction_id = pay.transaction_id
       LEFT JOIN card_profiles c ON c.card_id = pay.card_id
       LEFT JOIN merchant_profiles m ON m.merchant_id = pay.merchant_id),
sc AS (SELECT *, round(least(greatest(
         {base} + CASE WHEN coalesce(is_blocked, false) THEN {blocked} ELSE {zero} END
         + CASE WHEN coalesce(high_risk, false) THEN {high_risk} ELSE {zero} END
         + least(coalesce(CAST(fraud_rate_30d AS DOUBLE), {zero}), {max_rate})
         + least(coalesce(CAST(risk_tier AS DOUBLE), {zero}) * {tier_step}, {tier_cap})
         + least(coalesce(CAST(chargebacks_30d AS DOUBLE), {zero}) * {cb_step}, {cb_cap})
         + CASE WHEN coalesce(amount_eur > {large}, false) THEN {large_add} ELSE {zero} END
         + CASE WHEN coalesce(declined_1h > {declines}, false) THEN {declines_add} ELSE {zero} END
         + CASE WHEN coalesce(count_1h > {count}, false) THEN {count_add} ELSE {zero} END,
         {zero}), {one}), 6) AS score FROM en),
el AS (SELECT *, coalesce(channel = 'ECOM' AND NOT country IN ({excluded}), false) AS region,
              has_merchant AND NOT coalesce(high_risk, false) AS safe_merchant FROM sc),
ex AS (SELECT *,
         region AND coalesce(amount_eur <= {lv_amount} AND coalesce(amount_1h, 0) + amount_eur <= {lv_total}
                             AND coalesce(count_1h, 0) < {lv_count}, false) AS low_value,
         region AND safe_merchant AND ({tra}) AS tra,
         coalesce(customer_segment = 'trusted', false) AND safe_merchant AS trusted,
         coalesce(customer_segment = 'corporate', false) AS corporate FROM el),
se AS (SELECT *, CASE WHEN score >= {cutoff} THEN 'NONE' WHEN corporate THEN 'CORPORATE'
                      WHEN trusted THEN 'TRUSTED_BENEFICIARY' WHEN tra THEN 'TRA' WHEN low_value THEN 'LOW_VALUE'
                      ELSE 'NONE' END AS psd2_exemption FROM ex),
de AS (SELECT *, CASE WHEN coalesce(is_blocked, false) OR score >= {decline} THEN 'DECLINE'
                      WHEN score >= {challenge} AND psd2_exemption = 'NONE' THEN 'SCA' ELSE 'APPROVE' END AS decision,
              false AS overridden FROM se)
""".format(
    order=", ".join(f"{c} ASC NULLS LAST" for c in clean.ARRIVAL_ORDER),
    base=_d(config.RULE_BASE), blocked=_d(config.RULE_BLOCKED), high_risk=_d(config.RULE_HIGH_RISK_MERCHANT),
    zero=_d(0.0), one=_d(1.0), max_rate=_d(config.RULE_MAX_MERCHANT_FRAUD_RATE),
    tier_step=_d(config.RULE_TIER_STEP), tier_cap=_d(config.RULE_TIER_CAP),
    cb_step=_d(config.RULE_CHARGEBACK_STEP), cb_cap=_d(config.RULE_CHARGEBACK_CAP),
    large=_d(config.RULE_LARGE_AMOUNT), large_add=_d(config.RULE_LARGE_AMOUNT_ADD),
    declines=config.RULE_DECLINES_1H, declines_add=_d(config.RULE_DECLINES_ADD),
    count=config.RULE_COUNT_1H, count_add=_d(config.RULE_COUNT_ADD),
    excluded=", ".join(f"'{c}'" for c in config.EXEMPTION_EXCLUDED_COUNTRIES),
    lv_amount=_d(config.LOW_VALUE_MAX_AMOUNT), lv_total=_d(config.LOW_VALUE_MAX_CUMULATIVE),
    lv_count=config.LOW_VALUE_MAX_COUNT,
    tra=" OR ".join(f"coalesce(amount_eur <= {_d(cap)} AND coalesce(fraud_rate_30d, {_d(0.0)}) <= {_d(rate)}, false)"
                    for cap, rate in config.TRA_TIERS),
    cutoff=_d(config.EXEMPTION_SCORE_CUTOFF), decline=_d(config.DECLINE_SCORE), challenge=_d(config.CHALLENGE_SCORE))

CARD_COUNTERS_SQL = "WITH " + _SCORING_CTE + """
SELECT transaction_id, card_id, event_ts, amount_1h, count_1h, declined_1h FROM cnt
"""

ENRICH_TRANSACTIONS_SQL = "WITH " + _SCORING_CTE + """
SELECT transaction_id, card_id, merchant_id, event_ts, amount, currency, country, channel, has_card, risk_tier,
       chargebacks_30d, is_blocked, customer_segment, issue_country, has_merchant, mcc, risk_score, fraud_rate_30d,
       high_risk, amount_1h, count_1h, declined_1h FROM en
"""

RULE_FEATURES_SQL = "WITH " + _SCORING_CTE + """
SELECT transaction_id, CAST(amount_eur AS DOUBLE) AS amount, ln(1 + amount_eur) AS amount_log,
       CAST(coalesce(channel = 'ECOM', false) AS DOUBLE) AS is_ecom, CAST(coalesce(channel = 'POS', false) AS DOUBLE) AS is_pos,
       coalesce(CAST(risk_tier AS DOUBLE), 0.0) AS card_risk_tier,
       coalesce(CAST(chargebacks_30d AS DOUBLE), 0.0) AS card_chargebacks_30d,
       CAST(coalesce(is_blocked, false) AS DOUBLE) AS card_blocked, coalesce(CAST(risk_score AS DOUBLE), 0.0) AS merchant_risk_score,
       CAST(coalesce(high_risk, false) AS DOUBLE) AS merchant_high_risk,
       coalesce(CAST(fraud_rate_30d AS DOUBLE), 0.0) AS merchant_fraud_rate,
       coalesce(CAST(amount_1h AS DOUBLE), 0.0) AS amount_1h, coalesce(CAST(count_1h AS DOUBLE), 0.0) AS count_1h,
       coalesce(CAST(declined_1h AS DOUBLE), 0.0) AS declined_1h,
       CAST(coalesce(issue_country = country, false) AS DOUBLE) AS issue_country_match
FROM en
"""

RULE_SCORE_SQL = "WITH " + _SCORING_CTE + "SELECT transaction_id, score FROM sc"

EXEMPTION_ELIGIBILITY_SQL = "WITH " + _SCORING_CTE + "SELECT transaction_id, low_value, tra, trusted, corporate FROM ex"

SELECT_EXEMPTION_SQL = "WITH " + _SCORING_CTE + "SELECT transaction_id, score, psd2_exemption FROM se"

DECIDE_SQL = "WITH " + _SCORING_CTE + "SELECT transaction_id, score, psd2_exemption, decision, overridden FROM de"

_REASONS_CTE = """,
rc AS (SELECT *, list_filter([
         CASE WHEN overridden THEN 'DEGRADED_FAILSAFE_SCA' END,
         CASE WHEN coalesce(is_blocked, false) THEN 'CARD_BLOCKED' END,
         CASE WHEN score >= {decline} THEN 'HIGH_RISK_SCORE' WHEN score >= {challenge} THEN 'MEDIUM_RISK_SCORE'
              ELSE 'LOW_RISK' END,
         CASE WHEN coalesce(high_risk, false) THEN 'MERCHANT_HIGH_RISK' END,
         CASE WHEN psd2_exemption <> 'NONE' THEN 'PSD2_' || psd2_exemption END], lambda x: x IS NOT NULL) AS reason_codes
       FROM de)
""".format(decline=_d(config.DECLINE_SCORE), challenge=_d(config.CHALLENGE_SCORE))

REASON_CODES_SQL = "WITH " + _SCORING_CTE + _REASONS_CTE + "SELECT transaction_id, decision, reason_codes FROM rc"

SCORE_PAYMENTS_SQL = "WITH " + _SCORING_CTE + _REASONS_CTE + """
SELECT transaction_id, card_id, merchant_id, event_ts, amount_eur, score, psd2_exemption, decision, reason_codes,
       'rules-1+stub' AS model_version FROM rc
"""

ROUTE_ALERTS_SQL = "WITH " + _SCORING_CTE + _REASONS_CTE + """
SELECT transaction_id, card_id, merchant_id, device_fingerprint, ip, amount_eur, score, decision, reason_codes
FROM rc WHERE decision = 'DECLINE'
"""

FEATURE_SNAPSHOT_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + """,
ev AS (SELECT 'card' AS entity_type, card_id AS entity_id, event_ts, amount, merchant_id FROM fa
       WHERE card_id IS NOT NULL AND amount IS NOT NULL AND event_ts IS NOT NULL
       UNION ALL
       SELECT 'merchant', merchant_id, event_ts, amount, merchant_id FROM fa
       WHERE merchant_id IS NOT NULL AND amount IS NOT NULL AND event_ts IS NOT NULL),
j AS (SELECT *, max(event_ts) OVER (PARTITION BY entity_type, entity_id) AS t FROM ev)
SELECT entity_type || ':' || entity_id AS entity_key, entity_type, entity_id,
       count(*) FILTER (WHERE event_ts >= t - INTERVAL 1 MINUTE AND event_ts <= t) AS count_1m, coalesce(round(sum(amount) FILTER (WHERE event_ts >= t - INTERVAL 1 MINUTE AND event_ts <= t), 4), 0.0) AS amount_1m,
       count(*) FILTER (WHERE event_ts >= t - INTERVAL 5 MINUTE AND event_ts <= t) AS count_5m, coalesce(round(sum(amount) FILTER (WHERE event_ts >= t - INTERVAL 5 MINUTE AND event_ts <= t), 4), 0.0) AS amount_5m,
       count(*) FILTER (WHERE event_ts >= t - INTERVAL 1 HOUR AND event_ts <= t) AS count_1h, coalesce(round(sum(amount) FILTER (WHERE event_ts >= t - INTERVAL 1 HOUR AND event_ts <= t), 4), 0.0) AS amount_1h,
       count(*) FILTER (WHERE event_ts >= t - INTERVAL 24 HOUR AND event_ts <= t) AS count_24h, coalesce(round(sum(amount) FILTER (WHERE event_ts >= t - INTERVAL 24 HOUR AND event_ts <= t), 4), 0.0) AS amount_24h,
       count(DISTINCT merchant_id) FILTER (WHERE event_ts >= t - INTERVAL 1 HOUR AND event_ts <= t) AS unique_merchants_1h,
       max(event_ts) FILTER (WHERE event_ts <= t) AS last_seen_ts
FROM j GROUP BY entity_type, entity_id
"""
