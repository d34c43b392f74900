"""Streaming jobs: request dedup, card spend windows and continuous scoring.

Each job is a Structured Streaming query with its own checkpoint, so a restart
resumes from the last committed micro-batch. Keyed state lives in Spark's state
store (``applyInPandasWithState``) and expires on event time. Sinks are Parquet
folders; the ``foreachBatch`` sinks write each micro-batch under its batch id with
overwrite, so replaying a batch after a failure rewrites the same files.

The jobs take the stream to read (``source``), the folder to write (``sink``) and the folder of
their progress (``checkpoint``). A job started again with the same three goes on where it stopped.
Without a source they replay a stored table in arrival order (see ``replay``), so that
a stream can be checked against its batch form.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from fraudlens.operators import clean, scoring
from fraudlens.session import fresh_path
from fraudlens.sources.tables import Lake
from fraudlens.streaming.arrivals import totals_at_arrival
from fraudlens.streaming.replay import read_slices, run_to_end, stage_slices

US = 1_000_000


def _set_timeout(state, event_ms: int | None) -> None:
    wm = state.getCurrentWatermarkMs()
    state.setTimeoutTimestamp(max(event_ms if event_ms is not None else 0, wm + 1))


# ---------------------------------------------------------------- dedup

#: Groups of transaction ids that share one state, so that a batch takes few calls however many ids it has.
ID_GROUPS = 128


def first_arrival_stream(stream: DataFrame, schema: T.StructType, ttl_seconds: int = 3600) -> DataFrame:
    """Keep the first-arriving row of each transaction id; ids are remembered for ``ttl_seconds``
    of event time. Rows of one id inside a micro-batch are ordered by arrival first."""
    def first_rows(key, frames, state):
        watermark = state.getCurrentWatermarkMs()
        ids, until = state.get if state.exists else ((), ())
        seen = pd.Series(list(until), index=list(ids), dtype="int64")
        if not state.hasTimedOut:
            pdf = pd.concat(list(frames), ignore_index=True).sort_values(["arrival_ts"], kind="stable")
            pdf = pdf.drop_duplicates("transaction_id")
            pdf = pdf[~pdf["transaction_id"].isin(seen.index)]
            # A missing event time is the least number, so its id is remembered for one batch.
            event_ms = pdf["event_ts"].astype("datetime64[ms]").astype("int64").clip(lower=watermark + 1)
            seen = pd.concat([seen, pd.Series(event_ms.to_numpy(), index=pdf["transaction_id"], dtype="int64")])
            yield pdf[schema.fieldNames()]
        seen = seen[seen > watermark]
        if seen.empty:
            state.remove()
        else:
            state.update((seen.index.tolist(), seen.tolist()))
            _set_timeout(state, int(seen.max()))

    s = stream.withWatermark("event_ts", f"{ttl_seconds} seconds").where(F.col("transaction_id").isNotNull())
    group = F.pmod(F.xxhash64("transaction_id"), F.lit(ID_GROUPS))
    return s.withColumn("_group", group).groupBy("_group").applyInPandasWithState(
        first_rows, schema, "ids array<string>, until array<bigint>", "append", GroupStateTimeout.EventTimeTimeout)


def _requests(spark: SparkSession, root: str, source: DataFrame | None, slices: int) -> Iterator[DataFrame]:
    """The request streams to run one after another: ``source``, or else the stored requests in arrival order, slice by slice."""
    if source is not None:
        yield source.select(*clean.REQUEST_COLUMNS)
        return
    req = Lake(spark, root).payment_requests.select(*clean.REQUEST_COLUMNS)
    for folder in stage_slices(req, "arrival_ts", slices, ["event_ts", "arrival_ts"]):
        yield read_slices(spark, folder, req.schema)


def stream_dedup(spark: SparkSession, root: str, ttl_seconds: int = 3600, slices: int = 8, source: DataFrame | None = None,
                 sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Payment requests with repeats dropped, first arrival winning."""
    sink, checkpoint = sink or fresh_path(spark, "stream-dedup"), checkpoint or fresh_path(spark, "stream-dedup-ckpt")
    for requests in _requests(spark, root, source, slices):
        out = first_arrival_stream(requests, requests.schema, ttl_seconds)
        run_to_end(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(requests.schema).parquet(sink)


# ---------------------------------------------------------------- card windows

def card_windows(stream: DataFrame, tolerance_seconds: int = 16, disorder_seconds: int = 5,
                 window: str = "5 minutes") -> DataFrame:
    """Five-minute tumbling spend per card on adjusted time: a row later than the tolerance is
    re-timestamped to ``arrival_ts - tolerance`` rather than dropped. The watermark
    allows tolerance + disorder."""
    adjusted = F.greatest(F.col("event_ts"), F.col("arrival_ts") - F.expr(f"INTERVAL {tolerance_seconds} SECONDS"))
    s = (stream.withColumn("adjusted_ts", adjusted)
         .withWatermark("adjusted_ts", f"{tolerance_seconds + disorder_seconds} seconds"))
    agg = s.groupBy("card_id", F.window("adjusted_ts", window).alias("w")).agg(
        F.count("card_id").alias("tx_count"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.max("amount").alias("max_amount"))
    # Rows without a card are left out here and not before: they still move the watermark on, which closes windows.
    return agg.where(F.col("tx_count") > 0).select("card_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "tx_count", "total_amount", "avg_amount", "max_amount")


def card_window_stream(spark: SparkSession, root: str, slices: int = 8, source: DataFrame | None = None,
                       sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Five-minute card spend windows over the request stream, each appended once final."""
    sink, checkpoint = sink or fresh_path(spark, "card-windows"), checkpoint or fresh_path(spark, "card-windows-ckpt")
    for requests in _requests(spark, root, source, slices):
        run_to_end(card_windows(requests).writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- continuous scoring

#: Groups of cards that share one state, so that a batch takes few calls however many cards it has.
CARD_GROUPS = 128
#: The payments of a group that later ones may still count.
COUNTER_STATE = "card_id array<string>, at array<bigint>, amount array<double>, declined array<boolean>, transaction_id array<string>"


def with_card_counters(payments: DataFrame, keep_seconds: int = 3600) -> DataFrame:
    """Add ``amount_1h``, ``count_1h`` and ``declined_1h`` to a stream of payments: those of the card in the hour before, which arrived no later.

    Payments are remembered until the watermark is ``keep_seconds`` past them. Repeats of a remembered payment are dropped.
    """
    schema = T.StructType(payments.schema.fields + [
        T.StructField("amount_1h", T.DoubleType()), T.StructField("count_1h", T.LongType()), T.StructField("declined_1h", T.LongType())])
    columns = [f.split()[0] for f in COUNTER_STATE.split(", ")]

    def count(key, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        known = pd.DataFrame(dict(zip(columns, map(list, state.get if state.exists else [()] * len(columns)))))
        pdf = pd.concat(list(frames), ignore_index=True).sort_values(["arrival_ts", "event_ts", "transaction_id"], kind="stable")
        new = pd.DataFrame({"card_id": pdf["card_id"], "at": pdf["event_ts"].astype("datetime64[us]").astype("int64"),
                            "amount": pdf["amount_eur"].astype(float), "declined": pdf["recorded_decline"].astype(bool),
                            "transaction_id": pdf["transaction_id"]})
        both = pd.concat([known, new], ignore_index=True) if len(known) else new.reset_index(drop=True)
        fresh = ~both.duplicated(["card_id", "transaction_id"]).to_numpy()
        pdf, both = pdf[fresh[len(known):]], both[fresh]
        at, card = both["at"].to_numpy("int64"), pd.factorize(both["card_id"], use_na_sentinel=False)[0]
        for name, value in (("amount_1h", "amount"), ("declined_1h", "declined")):
            counts, sums = totals_at_arrival(at, both[value].to_numpy(float), len(known), [3600 * US], entity=card, own=False)
            pdf = pdf.assign(**{name: sums[:, 0], "count_1h": counts[:, 0]})
        both = both[at >= state.getCurrentWatermarkMs() * 1000 - keep_seconds * US]
        state.update(tuple(both[c].tolist() for c in columns))
        _set_timeout(state, int(both["at"].max()) // 1000 + keep_seconds * 1000 if len(both) else None)
        yield pdf.astype({"declined_1h": "int64"})[schema.fieldNames()]

    group = F.pmod(F.xxhash64("card_id"), F.lit(CARD_GROUPS))
    return payments.withColumn("_group", group).groupBy("_group").applyInPandasWithState(
        count, schema, COUNTER_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def _late_counters(late: DataFrame, payments: DataFrame) -> DataFrame:
    """``late`` with the counters that card state would have given: earlier payments of the card, arrived no later."""
    earlier = payments.select("card_id", F.col("event_ts").alias("_event"), F.col("arrival_ts").alias("_arrival"),
                              F.col("amount_eur").cast("double").alias("_amount"), F.col("recorded_decline").cast("long").alias("_declined"))
    totals = (late.select("transaction_id", "card_id", "event_ts", "arrival_ts").join(earlier, "card_id")
              .where((F.col("_event") >= F.col("event_ts") - F.expr("INTERVAL 1 HOUR")) & (F.col("_event") < F.col("event_ts"))
                     & (F.col("_arrival") <= F.col("arrival_ts")))
              .groupBy("transaction_id").agg(F.sum("_amount").alias("amount_1h"), F.count(F.lit(1)).alias("count_1h"),
                                             F.sum("_declined").alias("declined_1h")))
    return late.join(totals, "transaction_id", "left").fillna({"amount_1h": 0.0, "count_1h": 0, "declined_1h": 0})


def stream_decisions(spark: SparkSession, root: str, slices: int = 8, model_version: str = "rules-1",
                     source: DataFrame | None = None, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Continuous scoring of arriving requests: decisions, DECLINE alerts and enforcement actions.

    Card counters come from the state of groups of cards and count only earlier payments of the card
    that arrived no later than the one being scored. A first query drops repeated requests
    of a transaction, whatever card they name, and this one reads what it wrote.
    Both pass over payments more than three hours late, so all valid requests are also kept as they
    arrived, and those still without a decision are scored from there at the end of each run.
    Profiles and recorded decisions are static tables joined per batch.
    """
    lk = Lake(spark, root)
    out_root, checkpoint = sink or fresh_path(spark, "stream-decisions"), checkpoint or fresh_path(spark, "stream-decisions-ckpt")
    for requests in _requests(spark, root, source, slices):
        first = clean.validate_requests(requests).where("valid").select(*clean.REQUEST_COLUMNS)
        stream_dedup(spark, root, ttl_seconds=3 * 3600, source=first, sink=f"{out_root}/requests", checkpoint=f"{checkpoint}/requests")
    run_to_end(first.writeStream.format("parquet").option("path", f"{out_root}/arrived").outputMode("append"), f"{checkpoint}/arrived")
    stream = spark.readStream.schema(first.schema).parquet(f"{out_root}/requests").withWatermark("event_ts", "3 hours")
    valid = clean.validate_requests(stream).where("valid").drop("errors", "valid")
    declines = scoring.recorded_declines(lk.raw_decisions)

    def with_price(payments: DataFrame) -> DataFrame:
        return scoring.payments_in_eur(payments, lk.fx_rates).join(declines, "transaction_id", "left").withColumn(
            "recorded_decline", F.coalesce("recorded_decline", F.lit(False)))

    counted = with_card_counters(with_price(valid))
    cards, merchants = lk.card_profiles, lk.merchant_profiles

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:  # a repeat may come when its payment is no longer remembered
            decided = spark.read.schema("transaction_id string, batch int").parquet(f"{out_root}/decisions").where(F.col("batch") != batch_id)
            batch = batch.join(decided, "transaction_id", "left_anti")
        scored = scoring.score(scoring.enrich(batch.drop("recorded_decline"), cards, merchants), model_version)
        scored = scored.persist()
        alerts = scoring.route_alerts(scored)
        alerts.write.mode("overwrite").parquet(f"{out_root}/alerts/batch={batch_id}")
        as_alerts = scored.where(F.col("decision") == "DECLINE").select(
            F.concat(F.lit("al-"), F.col("transaction_id")).alias("alert_id"), "transaction_id",
            F.create_map(F.lit("decision"), F.col("decision")).alias("raw"), F.col("arrival_ts").alias("received_at"))
        scoring.enforcement_actions(as_alerts).write.mode("overwrite").parquet(
            f"{out_root}/enforcement/batch={batch_id}")
        # Last, as a payment with a decision is done with.
        scored.select(*scoring.SCORE_COLUMNS).write.mode("overwrite").parquet(
            f"{out_root}/decisions/batch={batch_id}")
        scored.unpersist()

    run_to_end(counted.writeStream.foreachBatch(write_batch), f"{checkpoint}/decisions")
    decided = spark.read.parquet(f"{out_root}/decisions")
    payments = with_price(clean.first_arrival(spark.read.schema(first.schema).parquet(f"{out_root}/arrived")))
    late = payments.join(decided.select("transaction_id"), "transaction_id", "left_anti")
    if not late.isEmpty():
        # Batches of late payments count down from -1, apart from those of the stream.
        write_batch(_late_counters(late, payments), min(decided.agg(F.min("batch")).first()[0] or 0, 0) - 1)
    return spark.read.parquet(f"{out_root}/decisions").drop("batch")
