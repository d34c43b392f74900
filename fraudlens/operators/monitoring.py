"""Operational measures over the decision log: latency, throughput, surges and alerts.

Buckets are epoch-aligned ``[start, start + interval)`` on the decision time. Exact
percentiles use ``percentile_disc`` (the smallest value with at least the given
fraction of values at or below it); its per-group state is a map of distinct
latencies (whole milliseconds), so it stays small per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import bucket_start, is_decline, safe_ratio


def _pdisc(q: float, c: str) -> Column:
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {c})")


def latency_by_interval(decisions: DataFrame, interval_seconds: int = 60) -> DataFrame:
    """Exact p50/p95/p99 latency and count of non-null latencies per time bucket."""
    df = (decisions.where(F.col("latency_ms").isNotNull() & F.col("decision_ts").isNotNull())
          .withColumn("bucket_start", bucket_start("decision_ts", interval_seconds)))
    return (df.groupBy("bucket_start")
            .agg(_pdisc(0.5, "latency_ms").cast("int").alias("p50_ms"),
                 _pdisc(0.95, "latency_ms").cast("int").alias("p95_ms"),
                 _pdisc(0.99, "latency_ms").cast("int").alias("p99_ms"),
                 F.count(F.lit(1)).alias("n")))


def throughput(decisions: DataFrame, interval_seconds: int = 60, by_decision: bool = False) -> DataFrame:
    """Decision count and rate per second in each bucket, optionally per normalised decision."""
    decision = F.upper(F.trim("decision")) if by_decision else F.lit(None).cast("string")
    df = (decisions.where(F.col("decision_ts").isNotNull())
          .select(bucket_start("decision_ts", interval_seconds).alias("bucket_start"), decision.alias("decision")))
    return (df.groupBy("bucket_start", "decision").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("rate_per_s", F.col("n") / F.lit(float(interval_seconds))))


def traffic_surges(decisions: DataFrame, floor: float = 50.0, factor: float = 1.8) -> DataFrame:
    """Per second with decisions: trailing 5 s and 60 s rates and whether the short rate surges.

    Per-second counts are windowed per day, each day's partition also holding the
    last minute of the day before as context, so no window spans the whole log.
    """
    sec = F.unix_seconds(F.date_trunc("second", "decision_ts"))
    per_sec = (decisions.where(F.col("decision_ts").isNotNull()).groupBy(sec.alias("_s"))
               .agg(F.count(F.lit(1)).alias("_n")))
    day = F.floor(F.col("_s") / 86400)
    copies = F.array(F.struct(day.alias("_day"), F.lit(True).alias("_own")),
                     F.struct((day + 1).alias("_day"), F.lit(False).alias("_own")))
    spread = per_sec.select("*", F.inline(copies)).where(
        F.col("_own") | (F.pmod(F.col("_s"), F.lit(86400)) >= 86400 - 60))
    w = Window.partitionBy("_day").orderBy("_s")
    r5 = F.sum("_n").over(w.rangeBetween(-4, 0)) / 5.0
    r60 = F.sum("_n").over(w.rangeBetween(-59, 0)) / 60.0
    out = spread.select("_s", "_own", r5.alias("rate_5s"), r60.alias("rate_60s")).where("_own")
    return out.select(F.timestamp_seconds("_s").alias("second"), "rate_5s", "rate_60s",
                      ((F.col("rate_5s") > floor) & (F.col("rate_5s") > factor * F.col("rate_60s"))).alias("surge"))


def decision_mix(decisions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count, share and payment value per normalised decision; shares sum to one."""
    d = decisions.select(F.upper(F.trim("decision")).alias("decision"), "tx_id")
    tx = transactions.select("tx_id", "amount_eur")
    per = (d.join(tx, "tx_id", "left").groupBy("decision")
           .agg(F.count(F.lit(1)).alias("n"),
                F.coalesce(F.sum("amount_eur"), F.lit(0)).cast("decimal(28,2)").alias("value_eur")))
    total = F.sum("n").over(Window.partitionBy())
    return per.select("decision", "n", (F.col("n") / total).alias("share"), "value_eur")


def decline_spikes(decisions: DataFrame, threshold: float = 0.20, interval_seconds: int = 300) -> DataFrame:
    """Five-minute buckets whose recorded decline rate exceeds ``threshold``."""
    df = decisions.where(F.col("decision_ts").isNotNull()).withColumn(
        "bucket_start", bucket_start("decision_ts", interval_seconds))
    agg = df.groupBy("bucket_start").agg(F.count(F.lit(1)).alias("n"),
                                         F.count_if(is_decline("decision")).alias("declines"))
    return agg.withColumn("decline_rate", F.col("declines") / F.col("n")).where(F.col("decline_rate") > threshold)


def latency_breaches(decisions: DataFrame, threshold_ms: float = 18.0) -> DataFrame:
    """Five-minute windows sliding each minute whose mean latency exceeds the threshold."""
    df = decisions.where(F.col("latency_ms").isNotNull() & F.col("decision_ts").isNotNull())
    agg = (df.groupBy(F.window("decision_ts", "5 minutes", "1 minute").alias("w"))
           .agg(F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("mean_latency_ms")))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n",
                      "mean_latency_ms").where(F.col("mean_latency_ms") > threshold_ms)


def latency_drift(decisions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Daily unweighted mean of per-model exact p99 latency, and its change against the latest
    date at least ``lookback_days`` earlier.

    The as-of lookup runs over the daily series (one row per day, so its single
    ordered window stays small whatever the traffic).
    """
    p99 = (decisions.where(F.col("latency_ms").isNotNull())
           .groupBy("decision_date", "model_version").agg(_pdisc(0.99, "latency_ms").alias("p99")))
    daily = (p99.where(F.col("p99").isNotNull()).groupBy("decision_date")
             .agg(F.avg(F.col("p99").cast("double")).alias("mean_p99"))
             .withColumn("_day", F.unix_date("decision_date")))
    frame = Window.orderBy("_day").rangeBetween(Window.unboundedPreceding, -lookback_days)
    out = daily.select("decision_date", "mean_p99",
                       F.max("_day").over(frame).alias("_base_day"),
                       F.max_by("mean_p99", "_day").over(frame).alias("_base"))
    return out.select("decision_date", "mean_p99", F.date_from_unix_date("_base_day").alias("base_date"),
                      safe_ratio(F.col("mean_p99") - F.col("_base"), F.col("_base")).alias("drift"))
