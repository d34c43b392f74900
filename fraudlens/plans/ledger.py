"""Landing, cleansing and daily-mart jobs of the payment ledger.

raw capture -> raw tables -> clean tables (per day) -> daily marts -> quarterly cube.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.columns import quarter_of
from fraudlens.operators import clean, marts
from fraudlens.plans import common
from fraudlens.session import fresh_path
from fraudlens.sources import capture, sinks
from fraudlens.sources.tables import Lake, table_path

CLEAN_TX_PARTITIONS = ("booking_date", "issuer_country")


# ---------------------------------------------------------------- landing

def _land(spark: SparkSession, root: str, kind: str, hour, lake: str | None) -> DataFrame:
    lk = Lake(spark, root)
    hub, _ = capture.LANDING[kind]
    if hour is None:
        hour = capture.latest_hour(lk.capture_messages, hub)
    rows = capture.land_hour(lk.capture_messages, kind, hour)
    if lake:
        sinks.append_table(rows, table_path(lake, f"raw_{kind}"), ["ingest_date"])
    return rows


def land_tx_events(spark: SparkSession, root: str, hour: dt.datetime | str | None = None,
                   lake: str | None = None) -> DataFrame:
    """Land one hour of captured transaction messages (default: the latest hour) as raw rows."""
    return _land(spark, root, "transactions", hour, lake)


def land_decision_events(spark: SparkSession, root: str, hour: dt.datetime | str | None = None,
                         lake: str | None = None) -> DataFrame:
    """Land one hour of captured decision messages as raw decision rows."""
    return _land(spark, root, "decisions", hour, lake)


def land_case_events(spark: SparkSession, root: str, hour: dt.datetime | str | None = None,
                     lake: str | None = None) -> DataFrame:
    """Land one hour of captured case messages as raw case rows."""
    return _land(spark, root, "cases", hour, lake)


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed payment events from the payments hub, with a reject reason per bad message."""
    lk = Lake(spark, root)
    return capture.parse_events(capture.read_capture(lk.capture_messages, "payments"))


# ---------------------------------------------------------------- cleansing

def _default_day(raw: DataFrame, ts: str):
    """The latest UTC business date present in the raw rows (a late landing day holds only stragglers)."""
    return common.scalar(raw.select(F.to_date(ts).alias("day")), "day")


def clean_transactions_day(spark: SparkSession, root: str, date: dt.date | str | None = None,
                           lake: str | None = None) -> DataFrame:
    """Clean transactions of one booking day (default: the latest booking day)."""
    lk = Lake(spark, root)
    date = date or _default_day(lk.raw_transactions, "booking_ts")
    out = clean.clean_transactions(lk.raw_transactions, lk.fx_rates, lk.issuer_bins, date)
    if lake:
        sinks.replace_slice(out, f"{lake}/clean_transactions", "booking_date", str(date), CLEAN_TX_PARTITIONS)
    return out


def clean_decisions_day(spark: SparkSession, root: str, date: dt.date | str | None = None,
                        lake: str | None = None) -> DataFrame:
    """Clean decisions of one decision day (default: the latest decision day)."""
    lk = Lake(spark, root)
    date = date or _default_day(lk.raw_decisions, "decision_ts")
    out = clean.clean_decisions(lk.raw_decisions, date)
    if lake:
        sinks.replace_slice(out, f"{lake}/clean_decisions", "decision_date", str(date))
    return out


def clean_cases(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Current confirmed cases after retractions and updates over all history."""
    out = common.clean_cases(Lake(spark, root))
    if lake:
        sinks.write_partitioned(out, f"{lake}/clean_cases", ["case_date"])
    return out


def convert_currency(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction amounts in euro at the booking date's rate, with missing rates flagged."""
    lk = Lake(spark, root)
    raw = lk.raw_transactions.where(F.col("tx_id").isNotNull())
    return clean.convert_currency(raw, lk.fx_rates).select(
        "tx_id", "eventhub_offset", "currency", "amount", "amount_eur", "fx_missing")


def tokenize_pans(spark: SparkSession, root: str) -> DataFrame:
    """Raw card numbers replaced by tokens; existing tokens and nulls unchanged."""
    raw = Lake(spark, root).raw_transactions.where(F.col("tx_id").isNotNull())
    return clean.tokenize_pans(raw).select("tx_id", "eventhub_offset", "pan_token", "was_raw")


def resolve_issuer(spark: SparkSession, root: str) -> DataFrame:
    """Issuer country of each raw transaction from its card number or token prefix."""
    lk = Lake(spark, root)
    raw = lk.raw_transactions.where(F.col("tx_id").isNotNull())
    return clean.resolve_issuer(raw, lk.issuer_bins).select("tx_id", "eventhub_offset", "bin", "issuer_country")


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring request with the list of request rules it breaks."""
    return clean.validate_requests(Lake(spark, root).payment_requests)


# ---------------------------------------------------------------- marts

def daily_kpis(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Daily volume, decline, fraud and loss figures by issuer country and instrument."""
    out = common.daily_kpis(Lake(spark, root))
    if lake:
        sinks.write_partitioned(out, f"{lake}/daily_kpis", ["booking_date"])
    return out


def regulatory_cube(spark: SparkSession, root: str, quarter: str | None = None, lake: str | None = None) -> DataFrame:
    """Quarterly fraud-report cube of the five reporting countries (all quarters by default)."""
    out = marts.regulatory_cube(common.payment_facts(Lake(spark, root)), quarter)
    if lake:
        if quarter is None:
            sinks.write_partitioned(out, f"{lake}/fraud_cube", ["quarter"])
        else:
            sinks.replace_slice(out, f"{lake}/fraud_cube", "quarter", quarter)
    return out


def exemption_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily payment and fraud counts per issuer country and authentication exemption."""
    return marts.exemption_mix(common.payment_facts(Lake(spark, root)))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Daily scoring latency percentiles per model version."""
    return marts.latency_percentiles(common.clean_decisions_all(Lake(spark, root)))


def kpi_measures(spark: SparkSession, root: str, by: Sequence[str] = ("issuer_country",)) -> DataFrame:
    """Dashboard fraud measures at a chosen grain of the daily mart."""
    return marts.kpi_measures(common.daily_kpis(Lake(spark, root)), by)


def exemption_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Payments per exemption and the share using any exemption, per issuer country."""
    return marts.exemption_coverage(marts.exemption_mix(common.payment_facts(Lake(spark, root))))


def loss_reduction(spark: SparkSession, root: str) -> DataFrame:
    """Relative reduction of daily fraud loss from the first to the last day of the mart."""
    return marts.loss_reduction(common.daily_kpis(Lake(spark, root)))


def star_slice(spark: SparkSession, root: str, countries: Sequence[str] | None = None,
               date_from: str | None = None, date_to: str | None = None,
               instruments: Sequence[str] | None = None, quarters: Sequence[str] | None = None) -> DataFrame:
    """Daily mart labelled with calendar attributes and filtered through its dimensions."""
    return marts.star_slice(common.daily_kpis(Lake(spark, root)), countries, date_from, date_to, instruments,
                            quarters)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day: landed payments against the mart's volume, within 0.001 percent."""
    lk = Lake(spark, root)
    return marts.reconcile_counts(lk.raw_transactions, common.daily_kpis(lk))


def half_year_report(spark: SparkSession, root: str) -> DataFrame:
    """Half-yearly volumes and fraud per reporting country and dimension."""
    return marts.half_year_report(common.payment_facts(Lake(spark, root)))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Declined payments needing a human review: large or cross-border."""
    lk = Lake(spark, root)
    latest = clean.latest_decision_per_tx(common.clean_decisions_all(lk)).select("tx_id", "decision_id", "decision")
    return marts.review_queue(common.clean_transactions_all(lk).join(latest, "tx_id", "inner"))


def tra_fraud_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 90-day fraud rate by value per issuer country and TRA band."""
    return marts.tra_fraud_rates(common.payment_facts(Lake(spark, root)))


def tra_guard(spark: SparkSession, root: str) -> DataFrame:
    """Daily on/off state of the TRA exemption per country and band."""
    return marts.tra_guard(marts.tra_fraud_rates(common.payment_facts(Lake(spark, root))))


def merchant_fraud_rate_30d(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Thirty-day fraud rate by value and case count of each merchant, for every booking day.

    Scoring holds the rate against exemption limits. With a lake, the merchant profiles are
    written as a new snapshot with the latest day's rate and all other fields kept.
    """
    lk = Lake(spark, root)
    out = marts.merchant_fraud_rates(common.payment_facts(lk))
    if lake:
        latest = out.agg(F.max("as_of_date").alias("as_of_date"))
        rates = out.join(F.broadcast(latest), "as_of_date").select("merchant_id", F.col("fraud_rate_30d").alias("_rate"))
        profiles = lk.merchant_profiles.join(rates, "merchant_id", "left").withColumn(
            "fraud_rate_30d", F.coalesce("_rate", "fraud_rate_30d"))
        sinks.write_snapshot(profiles.select(*lk.merchant_profiles.columns), f"{lake}/merchant_profiles")
    return out


def card_chargebacks_30d(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                         lake: str | None = None) -> DataFrame:
    """Confirmed cases of each card over the thirty days before each day.

    With a lake, the card profiles are written as a new snapshot with the counts of ``as_of`` (default:
    the day after the latest case), 0 without cases, and all other fields kept.
    """
    lk = Lake(spark, root)
    cases = common.clean_cases(lk)
    out = marts.card_chargebacks(cases, lk.payment_requests)
    if lake:
        if as_of is None:
            as_of = common.scalar(cases.select(F.date_add("case_date", 1).alias("day")), "day")
        counts = out.where(F.col("as_of_date") == F.to_date(F.lit(str(as_of)))).select(
            "card_id", F.col("chargebacks_30d").alias("_count"))
        profiles = lk.card_profiles.join(counts, "card_id", "left").withColumn(
            "chargebacks_30d", F.coalesce("_count", F.lit(0)).cast("int"))
        sinks.write_snapshot(profiles.select(*lk.card_profiles.columns), f"{lake}/card_profiles")
    return out


# ---------------------------------------------------------------- daily refresh

def refresh_day(spark: SparkSession, root: str, date: dt.date | str | None = None,
                lake: str | None = None) -> DataFrame:
    """Rebuild one day's clean tables, daily marts and that day's quarter of the cube.

    Each output replaces only its slice, so running it for a past day is a backfill
    and a rerun changes nothing. Clean tables are read back from the lake when one is
    given, so the marts see the freshly written slice together with earlier days.
    Returns one row per written slice with its row count.
    """
    lk = Lake(spark, root)
    date = date or _default_day(lk.raw_transactions, "booking_ts")
    d = F.to_date(F.lit(str(date)))
    tx_day = clean.clean_transactions(lk.raw_transactions, lk.fx_rates, lk.issuer_bins, date)
    dec_day = clean.clean_decisions(lk.raw_decisions, date)
    cases = clean.clean_cases(lk.raw_cases)
    if lake:
        sinks.replace_slice(tx_day, f"{lake}/clean_transactions", "booking_date", str(date), CLEAN_TX_PARTITIONS)
        sinks.replace_slice(dec_day, f"{lake}/clean_decisions", "decision_date", str(date))
        sinks.write_partitioned(cases, f"{lake}/clean_cases", ["case_date"])
        tx_all = spark.read.parquet(f"{lake}/clean_transactions")
        dec_all = spark.read.parquet(f"{lake}/clean_decisions")
    else:
        tx_all = common.clean_transactions_all(lk)
        dec_all = common.clean_decisions_all(lk)
    facts = marts.payment_facts(_of_quarter(tx_all, date), dec_all, cases).persist()
    quarter = spark.range(1).select(quarter_of(d).alias("q")).first()["q"]
    outputs = {
        "daily_kpis": marts.daily_kpis(facts.where(F.col("booking_date") == d)),
        "exemption_mix": marts.exemption_mix(facts.where(F.col("booking_date") == d)),
        "latency_percentiles": marts.latency_percentiles(dec_all.where(F.col("decision_date") == d)),
        "fraud_cube": marts.regulatory_cube(facts, quarter),
    }
    slices = {"daily_kpis": ("booking_date", str(date)), "exemption_mix": ("booking_date", str(date)),
              "latency_percentiles": ("decision_date", str(date)), "fraud_cube": ("quarter", quarter)}
    counts = [("clean_transactions", str(date), tx_day.count()), ("clean_decisions", str(date), dec_day.count()),
              ("clean_cases", "all", cases.count())]
    for name, df in outputs.items():
        col, value = slices[name]
        if lake:
            sinks.replace_slice(df, f"{lake}/{name}", col, value)
        counts.append((name, value, df.count()))
    facts.unpersist()
    return spark.createDataFrame(counts, "table_name string, slice string, row_count bigint")


def capture_to_marts(spark: SparkSession, root: str, capture_path: str | None = None, capture_format: str = "parquet",
                     date: dt.date | str | None = None, lake: str | None = None) -> DataFrame:
    """From captured messages to the daily marts: land new hours, clean what has landed, and refresh the marts from the clean tables.

    ``capture_path`` is read as ``capture_format``; the default is the capture table under ``root``, where the lookup tables are as well. With a
    ``date``, only the slices of that booking date and its quarter are replaced. Hours that have landed before are passed over, and
    messages delivered twice count once. Returns the daily figures of the whole mart.
    """
    lk, lake = Lake(spark, root), lake or fresh_path(spark, "ledger")
    messages = spark.read.format(capture_format).load(capture_path or table_path(root, "capture_messages"))
    for kind in capture.LANDING:
        capture.land_new_hours(messages, kind, table_path(lake, f"raw_{kind}"))
    raw = Lake(spark, lake)
    clean_tables = {
        "clean_transactions": (clean.clean_transactions(raw.raw_transactions, lk.fx_rates, lk.issuer_bins, date), "booking_date"),
        "clean_decisions": (clean.clean_decisions(raw.raw_decisions, date), "decision_date"),
        "clean_cases": (clean.clean_cases(raw.raw_cases), "case_date"),
    }
    for name, (rows, day) in clean_tables.items():
        _write_slices(rows, f"{lake}/{name}", day, None if name == "clean_cases" else date)
    decisions = spark.read.parquet(f"{lake}/clean_decisions")
    facts_path = fresh_path(spark, "payment-facts")
    _of_quarter(marts.payment_facts(spark.read.parquet(f"{lake}/clean_transactions"), decisions, spark.read.parquet(f"{lake}/clean_cases")),
                date).write.parquet(facts_path)
    facts = spark.read.parquet(facts_path)
    quarter = None if date is None else common.scalar(spark.range(1).select(quarter_of(F.to_date(F.lit(str(date)))).alias("q")), "q")
    _write_slices(marts.daily_kpis(facts), f"{lake}/daily_kpis", "booking_date", date)
    _write_slices(marts.exemption_mix(facts), f"{lake}/exemption_mix", "booking_date", date)
    _write_slices(marts.latency_percentiles(decisions), f"{lake}/latency_percentiles", "decision_date", date)
    _write_slices(marts.regulatory_cube(facts, quarter), f"{lake}/fraud_cube", "quarter", quarter)
    kpis = spark.read.parquet(f"{lake}/daily_kpis")
    return kpis.select("booking_date", *[c for c in kpis.columns if c != "booking_date"])


def _write_slices(df: DataFrame, path: str, column: str, value: dt.date | str | None) -> None:
    """Replace the slice of one ``value``, or the whole table without one."""
    if value is None:
        sinks.write_partitioned(df.hint("rebalance", column), path, [column])  # few files per slice
    else:
        sinks.replace_slice(df, path, column, str(value))


def _of_quarter(payments: DataFrame, date: dt.date | str | None) -> DataFrame:
    """The payments booked in the quarter of ``date``, or all. The bounds are plain dates, so partitions are pruned."""
    if date is None:
        return payments
    start = F.trunc(F.to_date(F.lit(str(date))), "quarter")
    return payments.where((F.col("booking_date") >= start) & (F.col("booking_date") < F.add_months(start, 3)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CONVERT_CURRENCY_SQL = """
WITH fx AS (SELECT DISTINCT fx_date, currency_code, rate_to_eur FROM fx_rates)
SELECT t.tx_id, t.eventhub_offset, t.currency, t.amount,
       CAST(CASE WHEN t.currency = 'EUR' THEN t.amount ELSE round(t.amount * coalesce(f.rate_to_eur, 1), 2) END
            AS DECIMAL(18,2)) AS amount_eur,
       NOT coalesce(t.currency = 'EUR', false) AND f.rate_to_eur IS NULL AS fx_missing
FROM raw_transactions t
LEFT JOIN fx f ON f.fx_date = CAST(t.booking_ts AT TIME ZONE 'UTC' AS DATE) AND f.currency_code = t.currency
WHERE t.tx_id IS NOT NULL
"""

TOKENIZE_PANS_SQL = """
SELECT tx_id, eventhub_offset,
       CASE WHEN pan_token IS NULL OR starts_with(pan_token, 'pt_') THEN pan_token
            ELSE 'pt_' || substr(sha256(pan_token), 1, length(pan_token)) END AS pan_token,
       coalesce(NOT (pan_token IS NULL OR starts_with(pan_token, 'pt_')), false) AS was_raw
FROM raw_transactions WHERE tx_id IS NOT NULL
"""

RESOLVE_ISSUER_SQL = """
WITH t AS (SELECT tx_id, eventhub_offset,
                  CASE WHEN pan_token IS NULL THEN NULL WHEN starts_with(pan_token, 'pt_') THEN substr(pan_token, 4, 6)
                       ELSE substr(pan_token, 1, 6) END AS bin
           FROM raw_transactions WHERE tx_id IS NOT NULL)
SELECT t.tx_id, t.eventhub_offset, t.bin, coalesce(b.country, 'XX') AS issuer_country
FROM t LEFT JOIN issuer_bins b ON b.bin = t.bin
"""

CLEAN_CASES_SQL = "WITH " + common.CLEAN_TX_CTE + "SELECT * FROM clean_cases"

VALIDATE_REQUESTS_SQL = """
SELECT transaction_id, card_id, merchant_id, amount, currency, event_ts, country, channel, device_fingerprint, ip,
       arrival_ts, errors, len(errors) = 0 AS valid
FROM (SELECT *, list_filter([
  CASE WHEN length(transaction_id) BETWEEN 1 AND 64 THEN NULL ELSE 'transaction_id' END,
  CASE WHEN length(card_id) BETWEEN 1 AND 64 THEN NULL ELSE 'card_id' END,
  CASE WHEN length(merchant_id) BETWEEN 1 AND 64 THEN NULL ELSE 'merchant_id' END,
  CASE WHEN amount >= 0 THEN NULL ELSE 'amount' END,
  CASE WHEN length(currency) = 3 THEN NULL ELSE 'currency' END,
  CASE WHEN length(country) = 2 THEN NULL ELSE 'country' END,
  CASE WHEN channel IN ('ECOM','POS','MOTO','ATM') THEN NULL ELSE 'channel' END,
  CASE WHEN event_ts IS NOT NULL THEN NULL ELSE 'event_ts' END,
  CASE WHEN length(device_fingerprint) BETWEEN 1 AND 128 THEN NULL ELSE 'device_fingerprint' END,
  CASE WHEN length(ip) BETWEEN 1 AND 64 THEN NULL ELSE 'ip' END], lambda x: x IS NOT NULL) AS errors
  FROM payment_requests)
"""

_DAILY_KPIS_SELECT = """
SELECT booking_date, issuer_country, instrument_type, count(*) AS tx_count,
       CAST(coalesce(sum(amount_eur), 0) AS DECIMAL(28,2)) AS tx_value_eur,
       count(*) FILTER (WHERE lower(trim(decision)) = 'decline') AS declined_count,
       count(*) FILTER (WHERE has_case) AS fraud_count,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE has_case), 0) AS DECIMAL(28,2)) AS fraud_value_eur,
       CAST(coalesce(sum(case_loss_eur), 0) AS DECIMAL(28,2)) AS loss_eur,
       count(*) FILTER (WHERE lower(trim(decision)) = 'decline') / count(*) AS decline_rate,
       CASE WHEN coalesce(sum(amount_eur), 0) > 0
            THEN CAST(coalesce(sum(amount_eur) FILTER (WHERE has_case), 0) AS DOUBLE)
                 / CAST(sum(amount_eur) AS DOUBLE) * 10000 ELSE 0.0 END AS fraud_bps
FROM facts GROUP BY ALL
"""

DAILY_KPIS_SQL = "WITH " + common.CLEAN_TX_CTE + _DAILY_KPIS_SELECT

_MIX_CTE = """,
mix AS (SELECT *, CASE WHEN lower(sca_exemption_code) IS NULL OR lower(sca_exemption_code) = 'none' THEN 'sca_applied'
                       WHEN lower(sca_exemption_code) = 'trusted_beneficiary' THEN 'trusted'
                       ELSE lower(sca_exemption_code) END AS exemption FROM facts)
"""

_EXEMPTION_MIX_SELECT = """
SELECT booking_date, issuer_country, exemption, count(*) AS tx_count,
       CAST(coalesce(sum(amount_eur), 0) AS DECIMAL(28,2)) AS tx_value_eur,
       count(*) FILTER (WHERE has_case) AS fraud_count,
       CASE WHEN coalesce(sum(amount_eur), 0) > 0 THEN count(*) FILTER (WHERE has_case) / count(*) * 10000
            ELSE 0.0 END AS fraud_bps
FROM mix GROUP BY ALL
"""

EXEMPTION_MIX_SQL = "WITH " + common.CLEAN_TX_CTE + _MIX_CTE + _EXEMPTION_MIX_SELECT

_CUBE_FACTS_CTE = """,
cf AS (
  SELECT *, issuer_country AS reporting_country,
         CAST(year(booking_date) AS VARCHAR) || '-Q' || CAST(quarter(booking_date) AS VARCHAR) AS quarter,
         instrument_type AS instrument,
         CASE WHEN lower(sca_exemption_code) IS NULL OR lower(sca_exemption_code) = 'none' THEN 'sca_applied'
              WHEN lower(sca_exemption_code) = 'trusted_beneficiary' THEN 'trusted'
              ELSE lower(sca_exemption_code) END AS sca_exemption,
         CASE WHEN NOT has_case THEN NULL
              WHEN case_fraud_type = 'social_engineering' THEN 'manipulation_of_payer'
              WHEN case_fraud_type IN ('account_takeover', 'card_not_present_fraud') THEN 'unauthorised_issuance'
              WHEN case_fraud_type = 'merchant_collusion' THEN 'unauthorised_modification'
              WHEN case_fraud_type = 'lost_or_stolen' THEN 'lost_stolen'
              WHEN case_fraud_type IN ('counterfeit', 'card_not_received') THEN case_fraud_type
              ELSE 'other' END AS fraud_type,
         CASE WHEN is_eea THEN 'eea' ELSE 'non_eea' END AS counterparty_geo,
         CASE WHEN has_case THEN case_loss_bearer END AS loss_bearer, false AS pisp_initiated
  FROM facts WHERE issuer_country IN ('SE','NO','DK','FI','EE'))
"""

_REGULATORY_CUBE_SELECT = """
SELECT reporting_country, quarter, instrument, channel, sca_exemption, fraud_type, counterparty_geo, loss_bearer,
       pisp_initiated, count(*) AS tx_count, CAST(coalesce(sum(amount_eur), 0) AS DECIMAL(28,2)) AS tx_value_eur,
       count(*) FILTER (WHERE has_case) AS fraud_count,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE has_case), 0) AS DECIMAL(28,2)) AS fraud_value_eur,
       CAST(coalesce(sum(case_loss_eur), 0) AS DECIMAL(28,2)) AS loss_value_eur
FROM cf GROUP BY ALL
"""

REGULATORY_CUBE_SQL = "WITH " + common.CLEAN_TX_CTE + _CUBE_FACTS_CTE + _REGULATORY_CUBE_SELECT

REVIEW_QUEUE_SQL = "WITH " + common.CLEAN_TX_CTE + """
SELECT t.tx_id, d.decision_id, t.amount_eur, t.issuer_country, t.merchant_country,
       list_filter([CASE WHEN t.amount_eur > 500 THEN 'amount' END,
                    CASE WHEN t.merchant_country <> t.issuer_country THEN 'cross_border' END], lambda x: x IS NOT NULL)
         AS reasons
FROM clean_tx t JOIN latest_dec d ON d.tx_id = t.tx_id
WHERE lower(trim(d.decision)) = 'decline'
  AND (coalesce(t.amount_eur > 500, false) OR coalesce(t.merchant_country <> t.issuer_country, false))
"""

CLEAN_TRANSACTIONS_DAY_SQL = """
WITH fx AS (SELECT DISTINCT fx_date, currency_code, rate_to_eur FROM fx_rates),
day AS (SELECT max(CAST(booking_ts AT TIME ZONE 'UTC' AS DATE)) AS d FROM raw_transactions),
raw_tx AS (SELECT *, CAST(booking_ts AT TIME ZONE 'UTC' AS DATE) AS booking_date FROM raw_transactions
           WHERE tx_id IS NOT NULL AND ingest_date >= (SELECT d FROM day) - INTERVAL 2 DAY),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY {tx_order}) AS rn FROM raw_tx),
kept AS (SELECT * FROM ranked WHERE rn = 1 AND booking_date = (SELECT d FROM day))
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
FROM kept t
LEFT JOIN fx f ON f.fx_date = t.booking_date AND f.currency_code = t.currency
LEFT JOIN issuer_bins b ON b.bin = CASE WHEN t.pan_token IS NULL THEN NULL
                                        WHEN starts_with(t.pan_token, 'pt_') THEN substr(t.pan_token, 4, 6)
                                        ELSE substr(t.pan_token, 1, 6) END
""".format(tx_order=", ".join(f"{c} DESC NULLS LAST" for c in clean.TX_VERSION_ORDER))

CLEAN_DECISIONS_DAY_SQL = """
WITH day AS (SELECT max(CAST(decision_ts AT TIME ZONE 'UTC' AS DATE)) AS d FROM raw_decisions),
raw_dec AS (SELECT *, CAST(decision_ts AT TIME ZONE 'UTC' AS DATE) AS decision_date FROM raw_decisions
            WHERE decision_id IS NOT NULL AND ingest_date >= (SELECT d FROM day) - INTERVAL 2 DAY),
ranked AS (SELECT *, row_number() OVER (PARTITION BY decision_id ORDER BY {dec_order}) AS rn FROM raw_dec)
SELECT decision_id, tx_id, score, decision, coalesce(sca_outcome, 'unknown') AS sca_outcome,
       CASE WHEN sca_outcome = 'applied' THEN 'sca_applied' ELSE coalesce(sca_exemption_code, 'unknown') END
         AS sca_exemption_code,
       model_version, latency_ms, decision_ts, decision_date
FROM ranked WHERE rn = 1 AND decision_date = (SELECT d FROM day)
""".format(dec_order=", ".join(f"{c} DESC NULLS LAST" for c in clean.DECISION_VERSION_ORDER))

_KPIS_CTE = "WITH " + common.CLEAN_TX_CTE + ", dk AS (" + _DAILY_KPIS_SELECT + ")"

KPI_MEASURES_SQL = _KPIS_CTE + """
SELECT CAST(NULL AS DATE) AS booking_date, issuer_country, CAST(NULL AS VARCHAR) AS instrument_type,
       CAST(sum(tx_count) AS BIGINT) AS tx_count, CAST(sum(tx_value_eur) AS DECIMAL(28,2)) AS tx_value_eur,
       CAST(sum(declined_count) AS BIGINT) AS declined_count,
       CAST(sum(fraud_value_eur) AS DECIMAL(28,2)) AS fraud_value_eur, CAST(sum(loss_eur) AS DECIMAL(28,2)) AS loss_eur,
       CASE WHEN sum(tx_count) = 0 THEN NULL ELSE sum(declined_count) / sum(tx_count) END AS decline_rate,
       CASE WHEN sum(tx_value_eur) = 0 THEN NULL
            ELSE CAST(sum(fraud_value_eur) AS DOUBLE) / CAST(sum(tx_value_eur) AS DOUBLE) * 10000 END AS fraud_bps
FROM dk GROUP BY issuer_country
"""

EXEMPTION_COVERAGE_SQL = "WITH " + common.CLEAN_TX_CTE + _MIX_CTE + ", em AS (" + _EXEMPTION_MIX_SELECT + """),
per AS (SELECT issuer_country, exemption, CAST(sum(tx_count) AS BIGINT) AS tx_count FROM em GROUP BY ALL)
SELECT issuer_country, exemption, tx_count,
       CASE WHEN sum(tx_count) OVER (PARTITION BY issuer_country) = 0 THEN NULL
            ELSE sum(CASE WHEN exemption <> 'sca_applied' THEN tx_count ELSE 0 END) OVER (PARTITION BY issuer_country)
                 / sum(tx_count) OVER (PARTITION BY issuer_country) END AS exempt_share
FROM per
"""

LOSS_REDUCTION_SQL = _KPIS_CTE + """,
d AS (SELECT booking_date, sum(loss_eur) AS loss FROM dk GROUP BY 1),
b AS (SELECT min(booking_date) AS f, max(booking_date) AS l FROM d)
SELECT b.f AS first_date, b.l AS last_date, CAST(df.loss AS DECIMAL(28,2)) AS first_loss_eur,
       CAST(dl.loss AS DECIMAL(28,2)) AS last_loss_eur,
       CASE WHEN df.loss = 0 THEN NULL ELSE CAST(df.loss - dl.loss AS DOUBLE) / CAST(df.loss AS DOUBLE) END AS reduction
FROM b LEFT JOIN d df ON df.booking_date = b.f LEFT JOIN d dl ON dl.booking_date = b.l
"""

RECONCILE_COUNTS_SQL = _KPIS_CTE + """,
ev AS (SELECT tx_id, CAST(booking_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM (
         SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ingest_date ASC, booking_ts ASC NULLS LAST) AS rn
         FROM raw_transactions WHERE tx_id IS NOT NULL) WHERE rn = 1),
e AS (SELECT day, count(*) AS events FROM ev WHERE day IS NOT NULL GROUP BY 1),
m AS (SELECT booking_date AS day, sum(tx_count) AS mart FROM dk GROUP BY 1)
SELECT coalesce(e.day, m.day) AS day, CAST(coalesce(events, 0) AS BIGINT) AS events,
       CAST(coalesce(mart, 0) AS BIGINT) AS mart, CAST(coalesce(mart, 0) - coalesce(events, 0) AS BIGINT) AS diff,
       abs(coalesce(mart, 0) - coalesce(events, 0)) <= 0.00001 * coalesce(events, 0) AS matches
FROM e FULL OUTER JOIN m ON e.day = m.day
"""

HALF_YEAR_REPORT_SQL = "WITH " + common.CLEAN_TX_CTE + _CUBE_FACTS_CTE + """,
hy AS (SELECT *, CAST(year(booking_date) AS VARCHAR) || '-H' || CASE WHEN month(booking_date) <= 6 THEN '1' ELSE '2' END
                   AS half,
              CASE WHEN merchant_country = issuer_country THEN 'domestic' WHEN is_eea THEN 'eea' ELSE 'non_eea' END
                   AS geography
       FROM cf),
dims AS (SELECT reporting_country, half, 'instrument' AS dimension, instrument AS value, amount_eur, has_case FROM hy
         UNION ALL SELECT reporting_country, half, 'channel', channel, amount_eur, has_case FROM hy
         UNION ALL SELECT reporting_country, half, 'authentication', sca_exemption, amount_eur, has_case FROM hy
         UNION ALL SELECT reporting_country, half, 'geography', geography, amount_eur, has_case FROM hy
         UNION ALL SELECT reporting_country, half, 'total', 'all', amount_eur, has_case FROM hy)
SELECT reporting_country, half, dimension, value, count(*) AS tx_count,
       CAST(coalesce(sum(amount_eur), 0) AS DECIMAL(28,2)) AS tx_value_eur,
       count(*) FILTER (WHERE has_case) AS fraud_count,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE has_case), 0) AS DECIMAL(28,2)) AS fraud_value_eur
FROM dims GROUP BY ALL
"""

TRA_FRAUD_RATES_SQL = "WITH " + common.CLEAN_TX_CTE + """,
b AS (SELECT booking_date, issuer_country, amount_eur, has_case,
             CASE WHEN amount_eur > 0 AND amount_eur <= 100 THEN 'le_100'
                  WHEN amount_eur > 100 AND amount_eur <= 250 THEN 'le_250'
                  WHEN amount_eur > 250 AND amount_eur <= 500 THEN 'le_500' END AS band FROM facts),
daily AS (SELECT booking_date, issuer_country, band, sum(amount_eur) AS v,
                 coalesce(sum(amount_eur) FILTER (WHERE has_case), 0) AS f
          FROM b WHERE band IS NOT NULL GROUP BY ALL),
dates AS (SELECT DISTINCT booking_date AS as_of_date FROM facts WHERE booking_date IS NOT NULL),
win AS (SELECT d.as_of_date, x.issuer_country, x.band, sum(x.v) AS v, sum(x.f) AS f
        FROM dates d JOIN daily x ON x.booking_date BETWEEN d.as_of_date - INTERVAL 89 DAY AND d.as_of_date
        GROUP BY ALL)
SELECT as_of_date, issuer_country, band, CAST(v AS DECIMAL(28,2)) AS value_eur, CAST(f AS DECIMAL(28,2)) AS fraud_value_eur,
       CASE WHEN v = 0 THEN NULL ELSE CAST(f AS DOUBLE) / CAST(v AS DOUBLE) * 10000 END AS rate_bps,
       CASE band WHEN 'le_100' THEN 13.0 WHEN 'le_250' THEN 6.0 ELSE 1.0 END AS cap_bps,
       CASE band WHEN 'le_100' THEN 13.0 WHEN 'le_250' THEN 6.0 ELSE 1.0 END
         - CASE WHEN v = 0 THEN NULL ELSE CAST(f AS DOUBLE) / CAST(v AS DOUBLE) * 10000 END AS headroom_bps
FROM win
"""

STAR_SLICE_SQL = _KPIS_CTE + """
SELECT booking_date, CAST(year(booking_date) AS INT) AS year,
       CAST(year(booking_date) AS VARCHAR) || '-Q' || CAST(quarter(booking_date) AS VARCHAR) AS quarter,
       CAST(month(booking_date) AS INT) AS month, dayname(booking_date) AS weekday, issuer_country, instrument_type,
       tx_count, tx_value_eur, declined_count, fraud_count, fraud_value_eur, loss_eur
FROM dk WHERE booking_date IS NOT NULL
"""

MERCHANT_FRAUD_RATE_30D_SQL = "WITH " + common.CLEAN_TX_CTE + """,
daily AS (SELECT t.merchant_id, t.booking_date, count(*) AS n, sum(coalesce(t.amount_eur, 0)) AS v,
                 sum(CASE WHEN c.n_cases IS NOT NULL THEN coalesce(t.amount_eur, 0) ELSE 0 END) AS f,
                 sum(coalesce(c.n_cases, 0)) AS k
          FROM clean_tx t LEFT JOIN case_sum c ON c.tx_id = t.tx_id
          WHERE t.merchant_id IS NOT NULL AND t.booking_date IS NOT NULL GROUP BY ALL),
dates AS (SELECT DISTINCT booking_date AS d FROM clean_tx WHERE booking_date IS NOT NULL)
SELECT merchant_id, d AS as_of_date, CAST(sum(n) AS BIGINT) AS tx_count, CAST(sum(v) AS DECIMAL(28,2)) AS value_eur,
       CAST(sum(f) AS DECIMAL(28,2)) AS fraud_value_eur, CAST(sum(k) AS BIGINT) AS case_count,
       CASE WHEN sum(v) > 0 THEN CAST(sum(f) AS DOUBLE) / CAST(sum(v) AS DOUBLE) ELSE 0 END AS fraud_rate_30d
FROM dates JOIN daily ON booking_date BETWEEN d - 29 AND d GROUP BY merchant_id, d
"""

CARD_CHARGEBACKS_30D_SQL = "WITH " + common.CLEAN_TX_CTE + """,
owner AS (SELECT transaction_id, card_id FROM (
            SELECT transaction_id, card_id, row_number() OVER (PARTITION BY transaction_id
                   ORDER BY arrival_ts ASC NULLS LAST, card_id DESC NULLS LAST) AS n FROM payment_requests) WHERE n = 1)
SELECT o.card_id, CAST(c.case_date + d.n AS DATE) AS as_of_date, count(*) AS chargebacks_30d
FROM clean_cases c JOIN owner o ON o.transaction_id = c.tx_id CROSS JOIN (SELECT CAST(unnest(range(1, 31)) AS INT) AS n) d
WHERE c.case_date IS NOT NULL AND o.card_id <> '' GROUP BY ALL
"""
