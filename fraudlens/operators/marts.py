"""Daily marts and measures over clean payments, decisions and cases.

``payment_facts`` joins each clean payment to its latest decision and to a one-row
summary of its confirmed cases, so a payment is counted once however many
decisions or cases it has. The marts are plain ``groupBy`` aggregates over it
(partial aggregation on the map side, one shuffle on the grouping keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import config
from fraudlens.functions.columns import exemption_code, half_of, is_decline, map_fraud_type, quarter_of, safe_ratio
from fraudlens.operators.clean import latest_decision_per_tx, latest_per_key

MONEY = "decimal(28,2)"


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def case_summary(cases: DataFrame) -> DataFrame:
    """One row per payment with confirmed cases: summed loss and the latest case's type and bearer.

    The latest case is the one closed (else opened) last, then the greatest case id.
    """
    order = F.struct(F.coalesce("closed_ts", "opened_ts"), F.col("opened_ts"), F.col("case_id"))
    return (cases.where(F.col("tx_id").isNotNull())
            .groupBy("tx_id")
            .agg(F.count(F.lit(1)).alias("n_cases"),
                 F.coalesce(F.sum("confirmed_loss_eur"), F.lit(0)).cast(MONEY).alias("case_loss_eur"),
                 F.max_by(F.struct(F.col("fraud_type").alias("t"), F.col("loss_allocation").alias("b")), order)
                 .alias("_latest"))
            .select("tx_id", "n_cases", "case_loss_eur",
                    F.col("_latest.t").alias("case_fraud_type"), F.col("_latest.b").alias("case_loss_bearer")))


def payment_facts(transactions: DataFrame, decisions: DataFrame, cases: DataFrame) -> DataFrame:
    """Clean payments with their latest decision and confirmed-case summary.

    Adds ``decision_id``, ``decision``, ``sca_exemption_code``, ``has_case``,
    ``case_loss_eur``, ``case_fraud_type`` and ``case_loss_bearer``.
    """
    latest = latest_decision_per_tx(decisions).select(
        "tx_id", "decision_id", "decision", "sca_exemption_code")
    return (transactions
            .join(latest, "tx_id", "left")
            .join(case_summary(cases), "tx_id", "left")
            .withColumn("has_case", F.col("n_cases").isNotNull())
            .withColumn("case_loss_eur", F.coalesce("case_loss_eur", F.lit(0).cast(MONEY))))


def _fraud_value() -> Column:
    return _money_sum(F.when(F.col("has_case"), F.col("amount_eur")))


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Volume, declines, fraud and loss per booking date, issuer country and instrument."""
    agg = (facts.groupBy("booking_date", "issuer_country", "instrument_type")
           .agg(F.count(F.lit(1)).alias("tx_count"),
                _money_sum(F.col("amount_eur")).alias("tx_value_eur"),
                F.count_if(is_decline("decision")).alias("declined_count"),
                F.count_if(F.col("has_case")).alias("fraud_count"),
                _fraud_value().alias("fraud_value_eur"),
                _money_sum(F.col("case_loss_eur")).alias("loss_eur")))
    return agg.select(
        "booking_date", "issuer_country", "instrument_type", "tx_count", "tx_value_eur", "declined_count",
        "fraud_count", "fraud_value_eur", "loss_eur",
        safe_ratio(F.col("declined_count"), F.col("tx_count")).alias("decline_rate"),
        F.when(F.col("tx_value_eur") > 0,
               F.col("fraud_value_eur").cast("double") / F.col("tx_value_eur").cast("double") * 10000)
        .otherwise(F.lit(0.0)).alias("fraud_bps"))


def cube_facts(facts: DataFrame) -> DataFrame:
    """Facts of the five reporting countries with the report's dimension values."""
    return (facts.where(F.col("issuer_country").isin(*config.REPORTING_COUNTRIES))
            .select("*",
                    F.col("issuer_country").alias("reporting_country"),
                    quarter_of("booking_date").alias("quarter"),
                    F.col("instrument_type").alias("instrument"),
                    exemption_code("sca_exemption_code").alias("sca_exemption"),
                    F.when(F.col("has_case"), map_fraud_type("case_fraud_type")).alias("fraud_type"),
                    F.when(F.col("is_eea"), "eea").otherwise("non_eea").alias("counterparty_geo"),
                    F.when(F.col("has_case"), F.col("case_loss_bearer")).alias("loss_bearer"),
                    F.lit(False).alias("pisp_initiated")))


CUBE_KEYS = ("reporting_country", "quarter", "instrument", "channel", "sca_exemption", "fraud_type",
             "counterparty_geo", "loss_bearer", "pisp_initiated")


def regulatory_cube(facts: DataFrame, quarter: str | None = None) -> DataFrame:
    """Quarterly report cube: a nine-key ``groupBy`` of reporting-country payments."""
    df = cube_facts(facts)
    if quarter is not None:
        df = df.where(F.col("quarter") == quarter)
    return (df.groupBy(*CUBE_KEYS)
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 _money_sum(F.col("amount_eur")).alias("tx_value_eur"),
                 F.count_if(F.col("has_case")).alias("fraud_count"),
                 _fraud_value().alias("fraud_value_eur"),
                 _money_sum(F.col("case_loss_eur")).alias("loss_value_eur")))


def exemption_mix(facts: DataFrame) -> DataFrame:
    """Daily payments and frauds per issuer country and exemption; fraud bps by count."""
    agg = (facts.withColumn("exemption", exemption_code("sca_exemption_code"))
           .groupBy("booking_date", "issuer_country", "exemption")
           .agg(F.count(F.lit(1)).alias("tx_count"),
                _money_sum(F.col("amount_eur")).alias("tx_value_eur"),
                F.count_if(F.col("has_case")).alias("fraud_count")))
    return agg.withColumn(
        "fraud_bps",
        F.when(F.col("tx_value_eur") > 0, F.col("fraud_count") / F.col("tx_count") * 10000).otherwise(F.lit(0.0)))


def latency_percentiles(decisions: DataFrame) -> DataFrame:
    """p50/p95/p99 latency and decision count per decision date and model version.

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/10000), so
    the aggregate stays map-side combinable however many decisions a model makes.
    """
    lat = F.col("latency_ms")
    return (decisions.groupBy("decision_date", "model_version")
            .agg(F.percentile_approx(lat, 0.5, 10000).cast("int").alias("p50_ms"),
                 F.percentile_approx(lat, 0.95, 10000).cast("int").alias("p95_ms"),
                 F.percentile_approx(lat, 0.99, 10000).cast("int").alias("p99_ms"),
                 F.count(F.lit(1)).alias("n_decisions")))


KPI_KEYS = ("booking_date", "issuer_country", "instrument_type")


def kpi_measures(kpis: DataFrame, by: Sequence[str] = ("issuer_country",)) -> DataFrame:
    """Dashboard measures at the grain ``by``; rates are ratios of sums, null on a zero divisor."""
    by = list(by)
    agg = (kpis.groupBy(*by)
           .agg(F.sum("tx_count").cast("long").alias("tx_count"),
                _money_sum(F.col("tx_value_eur")).alias("tx_value_eur"),
                F.sum("declined_count").cast("long").alias("declined_count"),
                _money_sum(F.col("fraud_value_eur")).alias("fraud_value_eur"),
                _money_sum(F.col("loss_eur")).alias("loss_eur")))
    nulls = {"booking_date": "date", "issuer_country": "string", "instrument_type": "string"}
    return agg.select(
        *[F.col(k) if k in by else F.lit(None).cast(nulls[k]).alias(k) for k in KPI_KEYS],
        "tx_count", "tx_value_eur", "declined_count", "fraud_value_eur", "loss_eur",
        safe_ratio(F.col("declined_count"), F.col("tx_count")).alias("decline_rate"),
        (safe_ratio(F.col("fraud_value_eur"), F.col("tx_value_eur")) * 10000).alias("fraud_bps"))


def exemption_coverage(mix: DataFrame) -> DataFrame:
    """Payments per (issuer country, exemption) and the country's share using any exemption."""
    per = mix.groupBy("issuer_country", "exemption").agg(F.sum("tx_count").cast("long").alias("tx_count"))
    w = Window.partitionBy("issuer_country")
    exempt = F.sum(F.when(F.col("exemption") != "sca_applied", F.col("tx_count")).otherwise(0)).over(w)
    return per.withColumn("exempt_share", safe_ratio(exempt, F.sum("tx_count").over(w)))


def loss_reduction(kpis: DataFrame) -> DataFrame:
    """(first day's loss - last day's loss) / first day's loss over the whole mart."""
    daily = kpis.groupBy("booking_date").agg(F.sum("loss_eur").alias("loss"))
    one = daily.agg(F.min("booking_date").alias("first_date"), F.max("booking_date").alias("last_date"),
                    F.min_by("loss", "booking_date").cast(MONEY).alias("first_loss_eur"),
                    F.max_by("loss", "booking_date").cast(MONEY).alias("last_loss_eur"))
    return one.withColumn(
        "reduction",
        F.when(F.col("first_loss_eur") != 0,
               (F.col("first_loss_eur") - F.col("last_loss_eur")).cast("double") / F.col("first_loss_eur").cast("double")))


def calendar(kpis: DataFrame) -> DataFrame:
    """Date dimension from the earliest to the latest booking date (one row per day)."""
    bounds = kpis.agg(F.min("booking_date").alias("lo"), F.max("booking_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("booking_date"))
    return days.select("booking_date",
                       F.year("booking_date").alias("year"),
                       quarter_of("booking_date").alias("quarter"),
                       F.month("booking_date").alias("month"),
                       F.date_format("booking_date", "EEEE").alias("weekday"))


def star_slice(kpis: DataFrame, countries: Sequence[str] | None = None, date_from: str | None = None,
               date_to: str | None = None, instruments: Sequence[str] | None = None,
               quarters: Sequence[str] | None = None) -> DataFrame:
    """Mart rows labelled with calendar attributes and filtered through the dimensions.

    Filters apply to the dimension tables (calendar, country, instrument) and reach
    the facts by joins, never the other way. The calendar has one row per day, a
    bounded dimension that is broadcast.
    """
    cal = calendar(kpis)
    if date_from is not None:
        cal = cal.where(F.col("booking_date") >= F.to_date(F.lit(date_from)))
    if date_to is not None:
        cal = cal.where(F.col("booking_date") <= F.to_date(F.lit(date_to)))
    if quarters is not None:
        cal = cal.where(F.col("quarter").isin(*quarters))
    facts = kpis
    if countries is not None:
        facts = facts.where(F.col("issuer_country").isin(*countries))
    if instruments is not None:
        facts = facts.where(F.col("instrument_type").isin(*instruments))
    return (facts.join(F.broadcast(cal), "booking_date", "inner")
            .select("booking_date", "year", "quarter", "month", "weekday", "issuer_country", "instrument_type",
                    "tx_count", "tx_value_eur", "declined_count", "fraud_count", "fraud_value_eur", "loss_eur"))


def first_landing_counts(raw_transactions: DataFrame) -> DataFrame:
    """Landed payments per UTC booking day: each tx_id counted once, on its first landed row."""
    nulls_last = F.coalesce(F.col("booking_ts"), F.lit("9999-12-31").cast("timestamp"))
    first = (raw_transactions.where(F.col("tx_id").isNotNull())
             .groupBy("tx_id")
             .agg(F.min_by("booking_ts", F.struct(F.col("ingest_date"), nulls_last)).alias("booking_ts")))
    return (first.where(F.col("booking_ts").isNotNull())
            .groupBy(F.to_date("booking_ts").alias("day")).agg(F.count(F.lit(1)).alias("events")))


def reconcile_counts(raw_transactions: DataFrame, kpis: DataFrame, tolerance: float = 0.00001) -> DataFrame:
    """Compare landed payments per day with the mart's volume; ``matches`` within the tolerance."""
    events = first_landing_counts(raw_transactions)
    mart = kpis.groupBy(F.col("booking_date").alias("day")).agg(F.sum("tx_count").cast("long").alias("mart"))
    joined = events.join(mart, "day", "full_outer")
    e = F.coalesce("events", F.lit(0)).cast("long")
    m = F.coalesce("mart", F.lit(0)).cast("long")
    return joined.select("day", e.alias("events"), m.alias("mart"), (m - e).alias("diff"),
                         (F.abs(m - e) <= F.lit(tolerance) * e).alias("matches"))


def half_year_report(facts: DataFrame) -> DataFrame:
    """Half-year volumes per reporting country by instrument, channel, authentication,
    geography and in total; each dimension's rows sum to the total."""
    df = cube_facts(facts).withColumn("half", half_of("booking_date"))
    geo = (F.when(F.col("merchant_country") == F.col("issuer_country"), "domestic")
           .when(F.col("is_eea"), "eea").otherwise("non_eea"))
    def dim(name: str, value) -> Column:
        return F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value"))

    dims = F.array(dim("instrument", F.col("instrument")), dim("channel", F.col("channel")),
                   dim("authentication", F.col("sca_exemption")), dim("geography", geo),
                   dim("total", F.lit("all")))
    exploded = df.select("reporting_country", "half", "amount_eur", "has_case", F.inline(dims))
    return (exploded.groupBy("reporting_country", "half", "dimension", "value")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 _money_sum(F.col("amount_eur")).alias("tx_value_eur"),
                 F.count_if(F.col("has_case")).alias("fraud_count"),
                 _fraud_value().alias("fraud_value_eur")))


def review_queue(facts: DataFrame, amount_limit: float = 500.0) -> DataFrame:
    """Declined payments needing a human: over the amount limit or cross-border."""
    large = F.coalesce(F.col("amount_eur") > amount_limit, F.lit(False))
    cross = F.coalesce(F.col("merchant_country") != F.col("issuer_country"), F.lit(False))
    reasons = F.array_compact(F.array(F.when(large, F.lit("amount")), F.when(cross, F.lit("cross_border"))))
    return (facts.where(is_decline("decision") & (large | cross))
            .select("tx_id", "decision_id", "amount_eur", "issuer_country", "merchant_country",
                    reasons.alias("reasons")))


# ---------------------------------------------------------------- TRA exemption monitoring

def tra_band() -> Column:
    """The amount band of a payment, or null outside all bands."""
    a = F.col("amount_eur")
    expr = F.lit(None).cast("string")
    for name, lo, hi, _, _ in reversed(config.TRA_BANDS):
        expr = F.when((a > lo) & (a <= hi), F.lit(name)).otherwise(expr)
    return expr


def tra_figure(name: str) -> Column:
    """``cap_bps`` or ``trigger_bps`` of the row's band."""
    place = {"cap_bps": 3, "trigger_bps": 4}[name]
    m = F.create_map(*[x for b in config.TRA_BANDS for x in (F.lit(b[0]), F.lit(float(b[place])))])
    return F.element_at(m, F.col("band"))


def tra_fraud_rates(facts: DataFrame, window_days: int = config.TRA_WINDOW_DAYS) -> DataFrame:
    """Rolling fraud rate by value per issuer country and TRA amount band, with headroom to the cap.

    Daily band totals are small (days x countries x bands) whatever the traffic. Each
    is spread to the as-of dates whose window covers it, kept only for dates present
    in the data, and summed: an equi-join and aggregate instead of a range join.
    """
    banded = facts.withColumn("band", tra_band()).where(F.col("band").isNotNull())
    daily = (banded.groupBy("issuer_country", "band", "booking_date")
             .agg(_money_sum(F.col("amount_eur")).alias("value_eur"), _fraud_value().alias("fraud_value_eur")))
    dates = facts.select(F.col("booking_date").alias("as_of_date")).where("as_of_date is not null").distinct()
    spread = daily.select("issuer_country", "band", "value_eur", "fraud_value_eur",
                          F.explode(F.sequence("booking_date", F.date_add("booking_date", window_days - 1)))
                          .alias("as_of_date"))
    rolled = (spread.join(dates, "as_of_date", "left_semi")
              .groupBy("as_of_date", "issuer_country", "band")
              .agg(F.sum("value_eur").cast(MONEY).alias("value_eur"),
                   F.sum("fraud_value_eur").cast(MONEY).alias("fraud_value_eur")))
    rate = safe_ratio(F.col("fraud_value_eur"), F.col("value_eur")) * 10000
    return (rolled.withColumn("rate_bps", rate)
            .withColumn("cap_bps", tra_figure("cap_bps"))
            .withColumn("headroom_bps", F.col("cap_bps") - F.col("rate_bps")))


def tra_guard(rates: DataFrame, calm_days: int = config.TRA_CALM_DAYS) -> DataFrame:
    """Daily TRA on/off per country and band: off from a row at or over the trigger,
    on again after ``calm_days`` consecutive rows under the release level.

    The state machine is closed-form over ordered rows: a row is disabled when the
    last trip at or before it is later than the last completed calm run before it.
    """
    key = Window.partitionBy("issuer_country", "band").orderBy("as_of_date")
    upto = key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = key.rowsBetween(Window.unboundedPreceding, -1)
    df = (rates.select("as_of_date", "issuer_country", "band", "rate_bps")
          .withColumn("trigger_bps", tra_figure("trigger_bps"))
          .withColumn("release_bps", F.col("trigger_bps") * config.TRA_RELEASE_FRACTION)
          .withColumn("_i", F.row_number().over(key))
          .withColumn("tripped", F.coalesce(F.col("rate_bps") >= F.col("trigger_bps"), F.lit(False)))
          .withColumn("_calm", F.coalesce(F.col("rate_bps") < F.col("release_bps"), F.lit(False))))
    df = (df.withColumn("_last_noncalm", F.max(F.when(~F.col("_calm"), F.col("_i"))).over(upto))
          .withColumn("_run", F.col("_i") - F.coalesce("_last_noncalm", F.lit(0)))
          .withColumn("_last_trip", F.max(F.when(F.col("tripped"), F.col("_i"))).over(upto)))
    df = df.withColumn("_last_release", F.max(F.when(F.col("_run") >= calm_days, F.col("_i"))).over(before))
    enabled = F.col("_last_trip").isNull() | (F.coalesce("_last_release", F.lit(0)) > F.col("_last_trip"))
    return df.select("as_of_date", "issuer_country", "band", "rate_bps", "trigger_bps", "release_bps", "tripped",
                     enabled.alias("tra_enabled"))


def merchant_fraud_rates(facts: DataFrame, days: int = 30) -> DataFrame:
    """Payments, fraud by value and cases per merchant over the ``days`` up to each booking date.

    Each day's totals of a merchant are spread to the dates whose window holds them, so a busy
    merchant is aggregated before anything is shuffled by it.
    """
    amount = F.coalesce("amount_eur", F.lit(0))
    daily = (facts.where("merchant_id is not null and booking_date is not null").groupBy("merchant_id", "booking_date")
             .agg(F.count(F.lit(1)).alias("tx_count"), F.sum(amount).alias("value_eur"),
                  F.sum(F.when(F.col("has_case"), amount).otherwise(0)).alias("fraud_value_eur"),
                  F.sum(F.coalesce("n_cases", F.lit(0))).alias("case_count")))
    dates = facts.select(F.col("booking_date").alias("as_of_date")).where("as_of_date is not null").distinct()
    spread = daily.withColumn("as_of_date", F.explode(F.sequence("booking_date", F.date_add("booking_date", days - 1))))
    rolled = (spread.join(dates, "as_of_date", "left_semi").groupBy("merchant_id", "as_of_date")
              .agg(F.sum("tx_count").alias("tx_count"), F.sum("value_eur").cast(MONEY).alias("value_eur"),
                   F.sum("fraud_value_eur").cast(MONEY).alias("fraud_value_eur"), F.sum("case_count").alias("case_count")))
    rate = F.when(F.col("value_eur") > 0, F.col("fraud_value_eur").cast("double") / F.col("value_eur").cast("double"))
    return rolled.withColumn(f"fraud_rate_{days}d", F.coalesce(rate, F.lit(0.0)))


def card_chargebacks(cases: DataFrame, requests: DataFrame, days: int = 30) -> DataFrame:
    """Cases per card over the ``days`` before each day, on days where there are any.

    A case belongs to the card that its payment first arrived with.
    """
    owner = latest_per_key(requests.select("transaction_id", "card_id", "arrival_ts").where("transaction_id is not null"), "transaction_id",
                           [F.col("arrival_ts").asc_nulls_last(), F.col("card_id").desc_nulls_last()])
    owned = (cases.where("case_date is not null").select("case_date", F.col("tx_id").alias("transaction_id"))
             .join(owner.where("card_id != ''").select("transaction_id", "card_id"), "transaction_id"))
    counted = F.explode(F.sequence(F.date_add("case_date", 1), F.date_add("case_date", days))).alias("as_of_date")
    return owned.select("card_id", counted).groupBy("card_id", "as_of_date").agg(F.count(F.lit(1)).alias(f"chargebacks_{days}d"))
