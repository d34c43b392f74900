"""Shared inputs of the jobs: clean tables over all dates and the payment facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators import clean, marts
from fraudlens.sources.tables import Lake


def clean_transactions_all(lk: Lake) -> DataFrame:
    return clean.clean_transactions(lk.raw_transactions, lk.fx_rates, lk.issuer_bins)


def clean_decisions_all(lk: Lake) -> DataFrame:
    return clean.clean_decisions(lk.raw_decisions)


def clean_cases(lk: Lake) -> DataFrame:
    return clean.clean_cases(lk.raw_cases)


def payment_facts(lk: Lake) -> DataFrame:
    """Clean payments over all booking dates with latest decision and confirmed cases."""
    return marts.payment_facts(clean_transactions_all(lk), clean_decisions_all(lk), clean_cases(lk))


def daily_kpis(lk: Lake) -> DataFrame:
    return marts.daily_kpis(payment_facts(lk))


def scalar(df: DataFrame, column: str):
    """A one-value job parameter computed from the data (an aggregate, never rows).

    A timestamp comes as text in the session's time zone, whatever the zone of the driver machine.
    """
    value = F.max(column)
    row = df.agg((value.cast("string") if dict(df.dtypes)[column] == "timestamp" else value).alias("v")).first()
    return row["v"] if row else None


# ---------------------------------------------------------------- reference SQL fragments
# DuckDB SQL over the tables registered as views under their own names. The query
# constants in the plan modules compose these common table expressions.

VALID_CUBE_CTE = """
checked AS (
  SELECT *, list_filter([
    CASE WHEN reporting_country IN ('SE','NO','DK','FI','EE') THEN NULL ELSE 'reporting_country' END,
    CASE WHEN regexp_full_match(quarter, '[0-9]{4}-Q[1-4]') THEN NULL ELSE 'quarter' END,
    CASE WHEN instrument IN ('card','credit_transfer','direct_debit','e_money','cash_withdrawal') THEN NULL ELSE 'instrument' END,
    CASE WHEN channel IN ('remote','non_remote') THEN NULL ELSE 'channel' END,
    CASE WHEN sca_exemption IN ('sca_applied','low_value','tra','trusted','recurring','corporate','secure_corp','mit',
                                'contactless_lv','unattended') THEN NULL ELSE 'sca_exemption' END,
    CASE WHEN fraud_type IS NULL OR fraud_type IN ('unauthorised_issuance','unauthorised_modification',
      'manipulation_of_payer','lost_stolen','card_not_received','counterfeit','other') THEN NULL ELSE 'fraud_type' END,
    CASE WHEN counterparty_geo IN ('eea','non_eea') THEN NULL ELSE 'counterparty_geo' END,
    CASE WHEN loss_bearer IS NULL OR loss_bearer IN ('psp','payer','other') THEN NULL ELSE 'loss_bearer' END,
    CASE WHEN pisp_initiated IS NOT NULL THEN NULL ELSE 'pisp_initiated' END,
    CASE WHEN tx_count >= 0 THEN NULL ELSE 'tx_count' END,
    CASE WHEN tx_value_eur >= 0 THEN NULL ELSE 'tx_value_eur' END,
    CASE WHEN fraud_count >= 0 THEN NULL ELSE 'fraud_count' END,
    CASE WHEN fraud_value_eur >= 0 THEN NULL ELSE 'fraud_value_eur' END,
    CASE WHEN loss_value_eur >= 0 THEN NULL ELSE 'loss_value_eur' END,
    CASE WHEN fraud_count > tx_count THEN 'fraud_count_gt_tx_count' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM fraud_cube
),
valid AS (SELECT * EXCLUDE (errors) FROM checked WHERE len(errors) = 0)
"""

CLEAN_TX_CTE = """
fx AS (SELECT DISTINCT fx_date, currency_code, rate_to_eur FROM fx_rates),
raw_tx AS (SELECT *, CAST(booking_ts AT TIME ZONE 'UTC' AS DATE) AS booking_date
           FROM raw_transactions WHERE tx_id IS NOT NULL),
ranked_tx AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY {tx_order}) AS rn FROM raw_tx),
kept_tx AS (SELECT * FROM ranked_tx WHERE rn = 1 AND ingest_date >= booking_date - INTERVAL 2 DAY),
clean_tx AS (
  SELECT t.tx_id,
         CASE WHEN t.pan_token IS NULL OR starts_with(t.pan_token, 'pt_') THEN t.pan_token
              ELSE 'pt_' || substr(sha256(t.pan_token), 1, length(t.pan_token)) END AS pan_token,
         t.amount, t.currency,
         CAST(CASE WHEN t.currency = 'EUR' THEN t.amount
                   ELSE round(t.amount * coalesce(f.rate_to_eur, 1), 2) END AS DECIMAL(18,2)) AS amount_eur,
         NOT coalesce(t.currency = 'EUR', false) AND f.rate_to_eur IS NULL AS fx_missing,
         t.merchant_id, t.merchant_country, t.is_card_present, t.instrument_type, t.booking_ts, t.booking_date,
         coalesce(b.country, 'XX') AS issuer_country,
         coalesce(t.merchant_country IN ('AT','BE','BG','HR','CY','CZ','DK','EE','FI','FR','DE','GR','HU','IE','IT',
                  'LV','LT','LU','MT','NL','PL','PT','RO','SK','SI','ES','SE','IS','LI','NO'), false) AS is_eea,
         CASE WHEN t.is_card_present THEN 'non_remote' ELSE 'remote' END AS channel
  FROM kept_tx t
  LEFT JOIN fx f ON f.fx_date = t.booking_date AND f.currency_code = t.currency
  LEFT JOIN issuer_bins b ON b.bin = CASE WHEN t.pan_token IS NULL THEN NULL
                                          WHEN starts_with(t.pan_token, 'pt_') THEN substr(t.pan_token, 4, 6)
                                          ELSE substr(t.pan_token, 1, 6) END
),
raw_dec AS (SELECT *, CAST(decision_ts AT TIME ZONE 'UTC' AS DATE) AS decision_date
            FROM raw_decisions WHERE decision_id IS NOT NULL),
ranked_dec AS (SELECT *, row_number() OVER (PARTITION BY decision_id ORDER BY {dec_order}) AS rn FROM raw_dec),
clean_dec AS (
  SELECT decision_id, tx_id, score, decision, coalesce(sca_outcome, 'unknown') AS sca_outcome,
         CASE WHEN sca_outcome = 'applied' THEN 'sca_applied' ELSE coalesce(sca_exemption_code, 'unknown') END
           AS sca_exemption_code,
         model_version, latency_ms, decision_ts, decision_date
  FROM ranked_dec WHERE rn = 1 AND ingest_date >= decision_date - INTERVAL 2 DAY
),
ranked_cases AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY {case_order}) AS rn
                 FROM raw_cases WHERE case_id IS NOT NULL),
clean_cases AS (
  SELECT case_id, tx_id, fraud_type, confirmed_loss_eur, coalesce(loss_allocation, 'psp') AS loss_allocation,
         analyst_id, opened_ts, closed_ts, CAST(coalesce(closed_ts, opened_ts) AT TIME ZONE 'UTC' AS DATE) AS case_date
  FROM ranked_cases WHERE rn = 1 AND confirmed
),
latest_dec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY decision_ts DESC NULLS LAST,
                                              decision_id DESC) AS rn2 FROM clean_dec WHERE tx_id IS NOT NULL)
  WHERE rn2 = 1
),
case_sum AS (
  SELECT tx_id, count(*) AS n_cases, CAST(coalesce(sum(confirmed_loss_eur), 0) AS DECIMAL(28,2)) AS case_loss_eur,
         arg_max(fraud_type, (coalesce(closed_ts, opened_ts), opened_ts, case_id)) AS case_fraud_type,
         arg_max(loss_allocation, (coalesce(closed_ts, opened_ts), opened_ts, case_id)) AS case_loss_bearer
  FROM clean_cases WHERE tx_id IS NOT NULL GROUP BY tx_id
),
facts AS (
  SELECT t.*, d.decision_id, d.decision, d.sca_exemption_code, c.n_cases IS NOT NULL AS has_case,
         coalesce(c.case_loss_eur, 0) AS case_loss_eur, c.case_fraud_type, c.case_loss_bearer
  FROM clean_tx t LEFT JOIN latest_dec d ON d.tx_id = t.tx_id LEFT JOIN case_sum c ON c.tx_id = t.tx_id
)
""".format(tx_order=", ".join(f"{c} DESC NULLS LAST" for c in clean.TX_VERSION_ORDER),
           dec_order=", ".join(f"{c} DESC NULLS LAST" for c in clean.DECISION_VERSION_ORDER),
           case_order=", ".join(f"{c} DESC NULLS LAST" for c in clean.CASE_VERSION_ORDER))

FIRST_ARRIVAL_CTE = """
fa AS (SELECT * EXCLUDE (rn_fa) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {order}) AS rn_fa
  FROM payment_requests WHERE transaction_id IS NOT NULL) WHERE rn_fa = 1)
""".format(order=", ".join(f"{c} ASC NULLS LAST" for c in clean.ARRIVAL_ORDER))


def bucket_sql(ts: str, seconds: int) -> str:
    """DuckDB expression of the epoch-aligned bucket start of ``ts``."""
    return f"make_timestamp(CAST(floor(epoch_us({ts}) / {seconds * 1_000_000}) AS BIGINT) * {seconds * 1_000_000})"


def percentiles_sql(group: str, value: str, source: str) -> str:
    """Exact discrete p50/p95/p99 (smallest value with at least that fraction at or below) per group."""
    return f"""
SELECT {group}, CAST(min({value}) FILTER (WHERE cd >= 0.5) AS INT) AS p50_ms,
       CAST(min({value}) FILTER (WHERE cd >= 0.95) AS INT) AS p95_ms,
       CAST(min({value}) FILTER (WHERE cd >= 0.99) AS INT) AS p99_ms, count(*) AS n
FROM (SELECT {group}, {value}, cume_dist() OVER (PARTITION BY {group} ORDER BY {value}) AS cd FROM {source})
GROUP BY {group}
"""
