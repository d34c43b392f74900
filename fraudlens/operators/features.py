"""Rolling payment features: velocity windows, card history, counters and calendar features.

Time-range frames order by event time in microseconds. A frame ``[t - span, t]``
includes every event at exactly ``t`` (peers) and never a later one.

Hot keys: one merchant (or card, or device) may carry a large share of all
payments, and a window partition must fit in one task. Trailing frames therefore
split each key into day buckets (``time_buckets``); an event that lies within one
span of its bucket's end is also copied, as context only, into the next bucket.
A partition then holds at most two days of one key, whatever its total volume,
and a one-hour frame duplicates only the last hour of each day.

Within a partition, frames are differences of one running sum (``trailing_totals``): an event
is added when it enters a frame and taken off when it leaves. So the work grows with the number of
events, not with their square as it would if every event summed its own frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import config
from fraudlens.functions.columns import micros

DAY_SECONDS = 86_400
US = 1_000_000


#: Exact, so that what is taken off a running sum equals what was added.
EXACT = "decimal(28,8)"


def trailing_totals(df: DataFrame, keys: list[str], us: str, gap_us: int, frames: list[tuple[Column, dict[str, tuple[str, Column]]]]) -> DataFrame:
    """Add to each row sums over rows of the same ``keys`` that are inside a frame at its time ``us``.

    A row is inside from ``gap_us`` after its time until just before the frame's leaving time.
    ``frames`` lists leaving times with the sums they end: name to type and value. Null values count as 0.
    """
    values = {name: value for _, sums in frames for name, value in sums.items()}
    row = F.struct(*df.columns)

    def step(at: Column, sign: int, names, own: Column) -> Column:
        return F.struct(at.alias("at"), own.alias("row"), *[
            (F.coalesce(value, F.lit(0)) * sign if name in names else F.lit(0)).cast(dtype).alias(name)
            for name, (dtype, value) in values.items()])

    nothing = F.when(F.lit(False), row)
    steps = [step(F.col(us) + gap_us, 1, values, F.when(F.lit(gap_us == 0), row))]
    if gap_us:
        steps.append(step(F.col(us), 1, (), F.when(F.lit(True), row)))
    steps += [step(leaves, -1, sums, nothing) for leaves, sums in frames]
    timeline = df.select(*keys, F.inline(F.array(*steps)))
    so_far = Window.partitionBy(*keys).orderBy("at")
    totals = timeline.select("row", *[F.sum(name).over(so_far).alias(name) for name in values])
    return totals.where(F.col("row").isNotNull()).select("row.*", *values)


def _leaves_as_distinct(keys: list[str], what: str, us: str, gap_us: int, leaves: Column) -> Column:
    """When a row stops counting as its frame's only one of its ``what``: when it leaves, or the next such row enters."""
    following = F.lead(us).over(Window.partitionBy(*keys, what).orderBy(us))
    return F.least(leaves, following + gap_us)


def time_buckets(df: DataFrame, us: str, span_us: int, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``_bucket`` (time bucket of ``us``) and ``_own``; rows within ``span_us`` of their
    bucket's end appear a second time in the next bucket with ``_own`` false.

    A trailing frame of at most ``span_us`` over ``(key, _bucket)`` then sees every
    row it needs; keep only ``_own`` rows afterwards.
    """
    size = bucket_seconds * US
    if span_us > size:
        raise ValueError("bucket_seconds must cover the longest span")
    b = F.floor(F.col(us) / F.lit(size))
    own = F.struct(b.alias("_bucket"), F.lit(True).alias("_own"))
    ctx = F.struct((b + 1).alias("_bucket"), F.lit(False).alias("_own"))
    near_end = F.pmod(F.col(us), F.lit(size)) >= F.lit(size - span_us)
    return df.select("*", F.inline(F.when(near_end, F.array(own, ctx)).otherwise(F.array(own))))


def velocity_features(events: DataFrame, key: str, ts: str = "event_ts", amount: str = "amount",
                      merchant: str = "merchant_id", bucket_seconds: int | None = DAY_SECONDS,
                      with_unique_merchants: bool = True) -> DataFrame:
    """Per event: ``count_*`` and ``amount_*`` over 1 min, 5 min, 1 h and 24 h of the same key,
    plus ``unique_merchants_1h`` (1 for a merchant key, so its set is not built).

    ``bucket_seconds`` (at least the longest span) bounds each window partition to two
    buckets of one key; ``None`` partitions by key alone.
    """
    longest = max(s for _, s in config.VELOCITY_SPANS)
    df = events.withColumn("_us", micros(ts))
    keys = [key]
    if bucket_seconds is not None:
        df = time_buckets(df, "_us", longest * US, bucket_seconds)
        keys.append("_bucket")
    else:
        df = df.withColumn("_own", F.lit(True))
    frames = [(F.col("_us") + span * US + 1, {f"count_{name}": ("long", F.lit(1)), f"amount_{name}": (EXACT, F.col(amount))})
              for name, span in config.VELOCITY_SPANS]
    if with_unique_merchants:
        df = df.withColumn("_leaves", _leaves_as_distinct(keys, merchant, "_us", 0, F.col("_us") + 3600 * US + 1))
        frames.append((F.col("_leaves"), {"unique_merchants_1h": ("long", F.col(merchant).isNotNull().cast("long"))}))
    out = trailing_totals(df, keys, "_us", 0, frames).where("_own")
    out = out.withColumns({f"amount_{name}": F.round(F.col(f"amount_{name}").cast("double"), 4) for name, _ in config.VELOCITY_SPANS})
    if not with_unique_merchants:
        out = out.withColumn("unique_merchants_1h", F.lit(1).cast("long"))
    return out.drop("_us", "_own", "_bucket", "_leaves")


def velocity_events(first_arrived: DataFrame, key: str) -> DataFrame:
    """Events of the velocity features: non-null id, key, amount and time."""
    return first_arrived.where(F.col("transaction_id").isNotNull() & F.col(key).isNotNull()
                               & F.col("amount").isNotNull() & F.col("event_ts").isNotNull())


FEATURE_COLUMNS = tuple(c for name, _ in config.VELOCITY_SPANS for c in (f"count_{name}", f"amount_{name}")) + (
    "unique_merchants_1h",)


#: Tasks over which the events of one entity are dealt.
SALTS = 16


def feature_snapshot(card_events: DataFrame, merchant_events: DataFrame, as_of=None) -> DataFrame:
    """Velocity values per 'card:<id>' and 'merchant:<id>' entity at a reference time.

    The reference time is ``as_of`` or, without it, the entity's last event. It is a
    per-entity aggregate joined back to the events, then conditional aggregates. The join deals
    each entity's events over ``SALTS`` tasks, which combine them before the
    aggregate's own shuffle, so a busy entity is never gathered in one task.
    """
    def keyed(ev: DataFrame, kind: str, key: str) -> DataFrame:
        return ev.select(F.lit(kind).alias("entity_type"), F.col(key).alias("entity_id"),
                         F.col("event_ts"), F.col("amount"), F.col("merchant_id"))

    ev = keyed(card_events, "card", "card_id").unionByName(keyed(merchant_events, "merchant", "merchant_id"))
    ents = ["entity_type", "entity_id"]
    if as_of is None:
        ref = ev.groupBy(*ents).agg(F.max("event_ts").alias("_t"))
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
        salt = F.pmod(F.xxhash64("event_ts", "amount", "merchant_id"), F.lit(SALTS)).cast("int")
        ev = ev.withColumn("_salt", salt).join(ref.select("*", salts), [*ents, "_salt"])
    else:
        ev = ev.withColumn("_t", F.to_timestamp(F.lit(str(as_of))))
    us, t = micros("event_ts"), micros("_t")
    aggs = []
    for name, span in config.VELOCITY_SPANS:
        inside = (us >= t - span * US) & (us <= t)
        aggs += [F.count_if(inside).alias(f"count_{name}"),
                 F.coalesce(F.round(F.sum(F.when(inside, F.col("amount"))), 4), F.lit(0.0)).alias(f"amount_{name}")]
    in_hour = (us >= t - 3600 * US) & (us <= t)
    aggs += [F.count_distinct(F.when(in_hour, F.col("merchant_id"))).alias("unique_merchants_1h"),
             F.max(F.when(us <= t, F.col("event_ts"))).alias("last_seen_ts")]
    out = ev.groupBy(*ents).agg(*aggs)
    return out.select(F.concat_ws(":", "entity_type", "entity_id").alias("entity_key"), *ents,
                      *FEATURE_COLUMNS, "last_seen_ts")


def card_history(events: DataFrame, mode: str = "prior") -> DataFrame:
    """Card's 24 h payment count, spend and distinct merchants as seen before each payment.

    ``prior``: the card's other events in the open interval ``(t - 24 h, t)``.
    ``lagged``: the previous event's own frame ``(t' - 24 h, t']``, however old; 0 first.
    """
    df = events.withColumn("_us", micros("event_ts"))
    w = Window.partitionBy("card_id").orderBy("_us")
    span = DAY_SECONDS * US
    if mode == "prior":
        keys = ["card_id", "_bucket"]
        # Dealt once for both windows, before each payment becomes several steps.
        df = time_buckets(df, "_us", span).repartition(*keys)
        df = df.withColumn("_leaves", _leaves_as_distinct(keys, "merchant_id", "_us", 1, F.col("_us") + span))
        out = trailing_totals(df, keys, "_us", 1, [
            (F.col("_us") + span, {"card_txn_count_24h": ("long", F.lit(1)), "card_amount_sum_24h": (EXACT, F.col("amount"))}),
            (F.col("_leaves"), {"card_distinct_merchants_24h": ("long", F.col("merchant_id").isNotNull().cast("long"))})])
        out = out.withColumn("card_amount_sum_24h", F.col("card_amount_sum_24h").cast("double"))
        out = out.where("_own").drop("_bucket", "_own", "_leaves")
    elif mode == "lagged":
        frame = w.rangeBetween(-(span - 1), 0)
        own = df.select("*", F.count(F.lit(1)).over(frame).alias("_n"), F.sum("amount").over(frame).alias("_s"),
                        F.size(F.collect_set("merchant_id").over(frame)).cast("long").alias("_m"))
        order = Window.partitionBy("card_id").orderBy("_us", "transaction_id")
        out = own.select("*", *[F.coalesce(F.lag(c).over(order), F.lit(0)).alias(o) for c, o in
                                (("_n", "card_txn_count_24h"), ("_s", "card_amount_sum_24h"),
                                 ("_m", "card_distinct_merchants_24h"))])
        out = out.withColumn("card_amount_sum_24h", F.col("card_amount_sum_24h").cast("double"))
        out = out.drop("_n", "_s", "_m")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.drop("_us")


def card_counters(payments: DataFrame, declined: Column, mode: str = "trailing") -> DataFrame:
    """``amount_1h``, ``count_1h`` and ``declined_1h`` of each payment's card, seen before it.

    ``trailing``: other payments in ``[t - 1 h, t)``. ``idle_reset``: payments since the
    card's last gap of more than one hour, before ``t``. ``declined`` flags payments
    whose recorded decision is a decline.
    """
    df = payments.withColumn("_us", micros("event_ts")).withColumn("_declined", declined.cast("long"))
    if mode == "trailing":
        out = trailing_totals(time_buckets(df, "_us", 3600 * US), ["card_id", "_bucket"], "_us", 1, [(F.col("_us") + 3600 * US + 1, {
            "amount_1h": (EXACT, F.col("amount_eur")), "count_1h": ("long", F.lit(1)), "declined_1h": ("long", F.col("_declined"))})])
        out = out.withColumn("amount_1h", F.col("amount_1h").cast("double"))
        return out.where("_own").drop("_us", "_declined", "_bucket", "_own")
    elif mode == "idle_reset":
        order = Window.partitionBy("card_id").orderBy("_us", "transaction_id")
        gap = F.col("_us") - F.lag("_us").over(order)
        df = df.withColumn("_new", F.coalesce(gap > 3600 * US, F.lit(True)).cast("int"))
        df = df.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        frame = (Window.partitionBy("card_id", "_session").orderBy("_us")
                 .rangeBetween(Window.unboundedPreceding, -1))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    out = df.select("*",
                    F.coalesce(F.sum("amount_eur").over(frame), F.lit(0.0)).alias("amount_1h"),
                    F.count(F.lit(1)).over(frame).alias("count_1h"),
                    F.coalesce(F.sum("_declined").over(frame), F.lit(0)).cast("long").alias("declined_1h"))
    return out.drop("_us", "_declined", "_new", "_session")


def time_amount_features(payments: DataFrame, merchants: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """log amount, UTC hour, weekday (Monday 0), weekend flag, the merchant's MCC ('0000' if absent) and ``more`` of its columns."""
    m = merchants.select("merchant_id", F.col("mcc").cast("string").alias("_mcc"), *more)
    df = payments.join(m, "merchant_id", "left")
    return df.select(
        "*",
        F.log1p(F.greatest(F.col("amount"), F.lit(0.0))).alias("amount_log"),
        F.hour("event_ts").alias("hour"),
        F.weekday("event_ts").alias("dow"),
        (F.weekday("event_ts") >= 5).cast("int").alias("is_weekend"),
        F.coalesce(F.col("_mcc"), F.lit(config.DEFAULT_MCC)).alias("mcc"),
    ).drop("_mcc")


def velocity_anomalies(events: DataFrame, sizes_minutes=(1, 5, 60)) -> DataFrame:
    """Per card and bucket size: tumbling-bucket count and amount, with z-scores against the
    card's earlier non-empty buckets of that size (sample deviation, at least two buckets)."""
    us = micros("event_ts")
    parts = []
    for m in sizes_minutes:
        size = m * 60 * US
        parts.append(events.select("card_id", "amount", F.lit(m).alias("bucket_minutes"),
                                   F.timestamp_micros(us - F.pmod(us, F.lit(size))).alias("bucket_start")))
    allb = parts[0]
    for p in parts[1:]:
        allb = allb.unionByName(p)
    b = (allb.groupBy("card_id", "bucket_minutes", "bucket_start")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    prev = (Window.partitionBy("card_id", "bucket_minutes").orderBy("bucket_start")
            .rowsBetween(Window.unboundedPreceding, -1))

    def z(c: str) -> Column:
        cnt = F.count(F.col(c)).over(prev)
        sd = F.stddev_samp(F.col(c)).over(prev)
        return F.when((cnt >= 2) & (sd > 0), (F.col(c) - F.avg(F.col(c)).over(prev)) / sd)

    return b.select("card_id", F.col("bucket_minutes").cast("int"), "bucket_start", "n", "amount",
                    z("n").alias("z_count"), z("amount").alias("z_amount"))


def shared_device_bursts(payments: DataFrame, min_cards: int = 3, span_minutes: int = 90) -> DataFrame:
    """Payments where at least ``min_cards`` distinct cards used the same device at the same
    merchant within the trailing ``span_minutes`` (the payment included)."""
    span = span_minutes * 60 * US
    keys = ["device_fingerprint", "merchant_id", "_bucket"]
    df = time_buckets(payments.withColumn("_us", micros("event_ts")), "_us", span)
    df = df.withColumn("_leaves", _leaves_as_distinct(keys, "card_id", "_us", 0, F.col("_us") + span + 1))
    out = trailing_totals(df.select("transaction_id", "event_ts", "card_id", *keys, "_us", "_own", "_leaves"), keys, "_us", 0,
                          [(F.col("_leaves"), {"n_cards": ("long", F.col("card_id").isNotNull().cast("long"))})])
    return (out.where(F.col("_own") & (F.col("n_cards") >= min_cards))
            .select("transaction_id", "device_fingerprint", "merchant_id", "event_ts", "n_cards"))
