"""Model inputs, splits, evaluation, fairness and drift, on Spark ML.

Metrics that need cumulative counts over sorted scores (ROC AUC, average
precision) aggregate per distinct score first and then take running sums with
``ranking.running_totals``, so no step gathers the scored rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import config
from fraudlens.functions.columns import safe_ratio, sha_int
from fraudlens.operators import features, graph
from fraudlens.operators.clean import latest_per_key
from fraudlens.operators.ranking import ordinal, running_totals
from fraudlens.session import cut_lineage


# ---------------------------------------------------------------- inputs

def attach_graph_features(payments: DataFrame, cards: DataFrame, profile: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """Add ``card_ring_score`` and ``card_emb_0..15``; zeros for a missing card, list or element.

    ``profile`` maps further columns of ``cards`` to the names under which they are added.
    """
    c = cards.select("card_id", F.col("ring_score").alias("_rs"), F.col("gnn_embedding").alias("_emb"),
                     *[F.col(c).alias(name) for c, name in profile.items()])
    df = payments.join(c, "card_id", "left")
    return df.select("*", F.coalesce("_rs", F.lit(0.0)).alias("card_ring_score"),
                     *graph.emb_columns(F.col("_emb"))).drop("_rs", "_emb")


def model_inputs(payments: DataFrame, cards: DataFrame, merchants: DataFrame) -> DataFrame:
    """The named numeric and categorical model inputs, one feature path for training and scoring."""
    p = payments.where(F.col("card_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "transaction_id", "card_id", "merchant_id", "amount", "event_ts", "country", "channel")
    # The history carries the payments along, so they need no join with it.
    df = features.card_history(p.where(F.col("amount").isNotNull()), "prior").unionByName(
        p.where(F.col("amount").isNull()), allowMissingColumns=True)
    merch = merchants.select("merchant_id", "mcc", F.col("risk_score").alias("_mrisk"), F.col("country").alias("_mc"))
    df = features.time_amount_features(df, merch, ["_mrisk", "_mc"])
    df = attach_graph_features(df, cards, {"card_age_days": "_age", "card_brand": "_brand", "issue_country": "_cc"})

    def country(c: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.col("country")).otherwise(F.col(c))

    num = {
        "amount": F.col("amount"), "amount_log": F.col("amount_log"), "hour": F.col("hour"), "dow": F.col("dow"),
        "is_weekend": F.col("is_weekend"),
        "card_age_days": F.coalesce(F.col("_age"), F.lit(config.DEFAULT_CARD_AGE_DAYS)),
        "merchant_risk": F.coalesce(F.col("_mrisk"), F.lit(0.0)),
        "card_txn_count_24h": F.coalesce("card_txn_count_24h", F.lit(0)),
        "card_amount_sum_24h": F.coalesce("card_amount_sum_24h", F.lit(0.0)),
        "card_distinct_merchants_24h": F.coalesce("card_distinct_merchants_24h", F.lit(0)),
        "card_ring_score": F.col("card_ring_score"),
    }
    cat = {
        "card_country": country("_cc"), "merchant_country": country("_mc"), "ip_country": F.col("country"),
        "card_brand": F.coalesce(F.col("_brand"), F.lit(config.DEFAULT_CARD_BRAND)),
        "channel": F.lower("channel"), "device_os": F.lit(config.DEFAULT_DEVICE_OS), "mcc": F.col("mcc"),
    }
    return df.select("transaction_id",
                     *[num[c].cast("double").alias(c) if c in num else F.col(c).cast("double").alias(c)
                       for c in config.NUMERIC_MODEL_INPUTS],
                     *[cat[c].cast("string").alias(c) for c in config.CATEGORICAL_MODEL_INPUTS])


def training_window(payments: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    """Payments of the 90 days ending where the 60-day label quarantine starts, with labels known at ``as_of``."""
    t = F.to_timestamp(F.lit(str(as_of)))
    rows = payments.where((F.col("event_ts") >= t - F.expr("INTERVAL 150 DAYS"))
                          & (F.col("event_ts") < t - F.expr("INTERVAL 60 DAYS")))
    lab = labels.select("transaction_id", "is_fraud", "labelled_ts")
    df = rows.select("transaction_id", "event_ts").join(lab, "transaction_id", "left")
    known = F.coalesce(F.col("labelled_ts") <= t, F.lit(False))
    return df.select("transaction_id", "event_ts", F.when(known, F.col("is_fraud")).otherwise(F.lit(0))
                     .cast("long").alias("label"), known.alias("label_known"))


def stratified_split(labelled: DataFrame, seed: int = 42) -> DataFrame:
    """Seeded class-stratified split: 80% 'train' in two folds, the rest halved into
    'calibration' and 'evaluation'. Positions within a class come from a distributed
    ordinal over (class, hash, id), so the majority class is never one partition."""
    h = sha_int(F.concat(F.lit(f"{seed}:"), F.col("transaction_id")))
    df = labelled.select("transaction_id", "is_fraud", h.alias("_h"))
    pos = ordinal(df, [F.col("is_fraud"), F.col("_h"), F.col("transaction_id")], "_g")
    cls = pos.groupBy("is_fraud").agg(F.min("_g").alias("_start"), F.count(F.lit(1)).alias("_n"))
    df = pos.join(F.broadcast(cls), "is_fraud")
    r = F.col("_g") - F.col("_start")
    m = F.floor(F.col("_n") * 0.8)
    split = (F.when(r < m, "train").when(r - m < F.floor((F.col("_n") - m) / 2), "calibration")
             .otherwise("evaluation"))
    return df.select("transaction_id", "is_fraud", split.alias("split"),
                     F.when(r < m, F.pmod(r, F.lit(2))).cast("int").alias("fold"))


class Encoder:
    """Standardisation and one-hot layout fitted on training rows only.

    The fitted state is a handful of numbers and the category vocabularies, small
    enough to hold as literals in the scoring plan.
    """

    def __init__(self, means: dict, stds: dict, vocab: dict):
        self.means, self.stds, self.vocab = means, stds, vocab

    @classmethod
    def fit(cls, train: DataFrame) -> "Encoder":
        num = config.NUMERIC_MODEL_INPUTS
        row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in num],
                        *[F.stddev_pop(c).alias(f"s_{c}") for c in num]).first()
        means = {c: row[f"m_{c}"] or 0.0 for c in num}
        stds = {c: row[f"s_{c}"] or 0.0 for c in num}
        pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in config.CATEGORICAL_MODEL_INPUTS])
        counts = (train.select(F.inline(pairs)).where(F.col("v").isNotNull())
                  .groupBy("k", "v").count().collect())
        vocab = {}
        for c in config.CATEGORICAL_MODEL_INPUTS:
            seen = sorted(((r["count"], r["v"]) for r in counts if r["k"] == c), key=lambda t: (-t[0], t[1]))
            vocab[c] = [v for _, v in seen]
        return cls(means, stds, vocab)

    def columns(self) -> list[Column]:
        out = []
        for c in config.NUMERIC_MODEL_INPUTS:
            s = self.stds[c]
            z = (F.col(c) - F.lit(self.means[c])) / F.lit(s) if s > 0 else F.lit(0.0)
            out.append(F.coalesce(z, F.lit(0.0)))
        for c in config.CATEGORICAL_MODEL_INPUTS:
            out += [F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)) for v in self.vocab[c]]
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", F.array(*self.columns()))

    def slot_names(self) -> list[str]:
        return list(config.NUMERIC_MODEL_INPUTS) + [f"{c}={v}" for c in config.CATEGORICAL_MODEL_INPUTS
                                                     for v in self.vocab[c]]


# ---------------------------------------------------------------- metrics

def score_pairs(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per tx_id its latest recorded decision with a score, joined to its label."""
    latest = latest_per_key(decisions.where(F.col("tx_id").isNotNull() & F.col("score").isNotNull()), "tx_id",
                            [F.col("decision_ts").desc_nulls_last(), F.col("decision_id").desc_nulls_last()])
    return latest.select("tx_id", "score").join(
        labels.select(F.col("transaction_id").alias("tx_id"), "is_fraud"), "tx_id", "inner")


def _score_counts(pairs: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    return pairs.groupBy(*group, "score").agg(F.sum(F.col("is_fraud").cast("long")).alias("pos"),
                                              F.sum(1 - F.col("is_fraud").cast("long")).alias("neg"))


def ranking_metrics(pairs: DataFrame) -> DataFrame:
    """One row: n, positives, ROC AUC (ties count one half) and average precision (ties together).

    The two totals are scalars of one aggregate; everything else stays distributed.
    """
    spark = pairs.sparkSession
    tot = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("is_fraud").cast("long")).alias("P")).first()
    n, P = int(tot["n"] or 0), int(tot["P"] or 0)
    counts = _score_counts(pairs)
    asc = running_totals(counts, "score", ["pos", "neg"])
    neg_below = F.col("cum_neg") - F.col("neg")
    tp_at = F.lit(P) - (F.col("cum_pos") - F.col("pos"))
    fp_at = F.lit(n - P) - neg_below
    auc_part = F.col("pos") * (neg_below + 0.5 * F.col("neg"))
    ap_part = F.when(F.col("pos") > 0, F.col("pos") / F.lit(P) * tp_at / (tp_at + fp_at))
    row = asc.agg(F.sum(auc_part).alias("auc"), F.sum(ap_part).alias("ap")).first()
    auc = row["auc"] / (P * (n - P)) if P and n - P and row["auc"] is not None else None
    ap = (row["ap"] or 0.0) if P else None
    return spark.createDataFrame([(n, P, auc, ap)],
                                 "n bigint, positives bigint, roc_auc double, average_precision double")


def classification_metrics(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Ranking and threshold quality of scores against labels (one row)."""
    spark = pairs.sparkSession
    y = F.col("is_fraud") == 1
    p = F.col("score") >= threshold
    t = pairs.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                  F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"),
                  F.avg((F.col("score") - F.col("is_fraud")) ** 2).alias("brier")).first()
    tp, fp, tn, fn = t["tp"], t["fp"], t["tn"], t["fn"]
    tpr = tp / max(1, tp + fn)
    fpr = fp / max(1, fp + tn)
    total = tp + fp + tn + fn
    accuracy = (tp + tn) / total if total else None
    precision = tp / (tp + fp) if tp + fp else 0.0
    f1 = 2 * precision * tpr / (precision + tpr) if precision + tpr else 0.0
    r = ranking_metrics(pairs).first()
    return spark.createDataFrame(
        [(r["n"], r["positives"], r["roc_auc"], r["average_precision"], t["brier"], tpr, fpr, accuracy, precision, f1)],
        "n bigint, positives bigint, roc_auc double, average_precision double, brier double, tpr double, "
        "fpr double, accuracy double, precision double, f1 double")


def fairness_report(pairs: DataFrame, group: str = "country", min_frauds: int = 5, limit: float = 0.05) -> DataFrame:
    """Per group: rows, frauds and detection rate; disparity of rates across groups with enough frauds."""
    per = pairs.groupBy(F.col(group).alias("country")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_fraud").cast("long")).alias("frauds"),
        F.count_if((F.col("is_fraud") == 1) & (F.col("score") >= 0.5)).alias("_det"))
    per = per.withColumn("tpr", safe_ratio(F.col("_det"), F.col("frauds")))
    eligible = F.when(F.col("frauds") >= min_frauds, F.col("tpr"))
    w = Window.partitionBy()
    disparity = F.when(F.count(eligible).over(w) >= 2, F.max(eligible).over(w) - F.min(eligible).over(w)).otherwise(0.0)
    return per.select("country", "n", "frauds", "tpr", disparity.alias("disparity")).withColumn(
        "passes", F.col("disparity") <= limit)


def cohort_scorecard(pairs: DataFrame, dimensions: Sequence[str] = ("country", "channel")) -> DataFrame:
    """FPR, selection rate, recall and error rate per cohort of each dimension, their gaps and ranks."""
    y = F.col("is_fraud") == 1
    p = F.col("score") >= 0.5
    parts = []
    for d in dimensions:
        parts.append(pairs.groupBy(F.col(d).cast("string").alias("cohort")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
            F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn")).withColumn("dimension", F.lit(d)))
    df = parts[0]
    for x in parts[1:]:
        df = df.unionByName(x)
    df = df.select("dimension", "cohort", "n",
                   safe_ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
                   safe_ratio(F.col("tp") + F.col("fp"), F.col("n")).alias("selection_rate"),
                   safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
                   safe_ratio(F.col("fp") + F.col("fn"), F.col("n")).alias("error_rate"))
    w = Window.partitionBy("dimension")
    rank = F.rank().over(Window.partitionBy("dimension").orderBy(F.col("error_rate").desc_nulls_last()))
    return df.select("*", rank.cast("int").alias("error_rank"),
                     (F.max("fpr").over(w) - F.min("fpr").over(w)).alias("fpr_gap"),
                     (F.max("recall").over(w) - F.min("recall").over(w)).alias("recall_gap"))


def performance_drift(pairs: DataFrame, maturity_days: int = 30, window_days: int = 7, drop: float = 0.10) -> DataFrame:
    """Rolling average precision on labels at least ``maturity_days`` old, alerting on a drop.

    Each dated pair is spread to the evaluation dates whose window covers it, then
    average precision is computed per evaluation date from per-score counts.
    """
    lo, hi = maturity_days, maturity_days + window_days - 1
    spread = pairs.select("score", "is_fraud",
                          F.explode(F.sequence(F.date_add("pair_date", lo), F.date_add("pair_date", hi))).alias("eval_date"))
    counts = _score_counts(spread, ["eval_date"])
    w = Window.partitionBy("eval_date").orderBy(F.col("score").desc())
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy("eval_date")
    tp, fp = F.sum("pos").over(upto), F.sum("neg").over(upto)
    P = F.sum("pos").over(tot)
    d = counts.select("eval_date", "pos", "neg", tp.alias("tp"), fp.alias("fp"), P.alias("P"))
    per = d.groupBy("eval_date").agg(
        F.sum(F.when((F.col("pos") > 0) & (F.col("P") > 0), F.col("pos") / F.col("P") * F.col("tp")
                     / (F.col("tp") + F.col("fp")))).alias("ap"),
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.max("P").alias("_P"))
    per = per.withColumn("ap", F.when(F.col("_P") > 0, F.coalesce("ap", F.lit(0.0))))
    baseline = per.agg(F.min_by("ap", "eval_date").alias("b")).first()["b"]
    out = per.withColumn("baseline_ap", F.lit(baseline).cast("double"))
    return out.select("eval_date", F.date_sub("eval_date", hi).alias("window_start"),
                      F.date_sub("eval_date", lo).alias("window_end"), F.col("n").cast("long"), "ap", "baseline_ap",
                      F.coalesce(F.col("ap") <= (1 - drop) * F.col("baseline_ap"), F.lit(False)).alias("alert"))


def promotion_gate(champion: DataFrame, challenger: DataFrame, max_parity_worsening: float = 0.02,
                   max_gap: float = 0.10) -> DataFrame:
    """Challenger may replace the champion if AUC does not fall and FPR parity across countries
    neither worsens by more than 2 points nor exceeds 10%. Inputs: transaction_id, score,
    is_fraud, country; only payments scored by both count."""
    both = cut_lineage(
        champion.select("transaction_id", F.col("score").alias("s_champion"), "is_fraud", "country").join(
            challenger.select("transaction_id", F.col("score").alias("s_challenger")), "transaction_id")
        .select("s_champion", "s_challenger", "is_fraud", "country"))

    def model(col: str) -> tuple[int, float | None, float | None]:
        pairs = both.select(F.col(col).alias("score"), "is_fraud", "country")
        r = ranking_metrics(pairs).first()
        g = (pairs.groupBy("country").agg(F.count_if((F.col("is_fraud") == 0) & (F.col("score") >= 0.5)).alias("fp"),
                                          F.count_if(F.col("is_fraud") == 0).alias("negs"))
             .select(safe_ratio(F.col("fp"), F.col("negs")).alias("fpr"))
             .agg((F.max("fpr") - F.min("fpr")).alias("gap")).first()["gap"])
        return r["n"], r["roc_auc"], g

    n, auc1, gap1 = model("s_champion")
    _, auc2, gap2 = model("s_challenger")
    passes = (None not in (auc1, auc2, gap1, gap2) and auc2 >= auc1
              and gap2 - gap1 <= max_parity_worsening and gap2 <= max_gap)
    return both.sparkSession.createDataFrame(
        [(n, auc1, auc2, gap1, gap2, bool(passes))],
        "n bigint, champion_auc double, challenger_auc double, champion_fpr_gap double, "
        "challenger_fpr_gap double, passes boolean")


# ---------------------------------------------------------------- drift

def wasserstein(values: DataFrame) -> DataFrame:
    """W1 distance between the 'base' and 'current' empirical distributions of ``value``,
    over the sorted distinct values: the integral of |F_base - F_current|."""
    counts = values.groupBy("value").agg(F.count_if(F.col("side") == "base").alias("b"),
                                         F.count_if(F.col("side") == "current").alias("c"))
    tot = values.agg(F.count_if(F.col("side") == "base").alias("B"),
                     F.count_if(F.col("side") == "current").alias("C")).first()
    if not tot["B"] or not tot["C"]:
        return values.sparkSession.createDataFrame([(None,)], "w1 double")
    run = running_totals(counts, "value", ["b", "c"])
    gap = F.col("next_value") - F.col("value")
    part = F.abs(F.col("cum_b") / F.lit(tot["B"]) - F.col("cum_c") / F.lit(tot["C"])) * gap
    return run.agg(F.coalesce(F.sum(F.when(gap.isNotNull(), part)), F.lit(0.0)).alias("w1"))


def feature_drift(payments: DataFrame, cut: str = "2025-04-01", numeric_threshold: float = 0.2,
                  psi_threshold: float = 0.25, floor: float = 0.0001) -> DataFrame:
    """Drift of payment features between the baseline (before ``cut``) and current period.

    Numeric (amount, arrival delay): W1 distance / baseline population deviation.
    Categorical (channel, currency, country; null is a category): PSI of floored shares.
    """
    side = F.when(F.col("event_ts") < F.to_timestamp(F.lit(cut)), "base").otherwise("current")
    df = payments.where(F.col("event_ts").isNotNull()).withColumn("side", side).withColumn(
        "delay_s", (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / 1e6)
    rows = []
    for name, col in (("amount", "amount"), ("arrival_delay_s", "delay_s")):
        v = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("value"), "side")
        sd = v.where(F.col("side") == "base").agg(F.stddev_pop("value").alias("sd")).first()["sd"]
        stat = wasserstein(v).select(
            F.lit(name).alias("feature"), F.lit("numeric").alias("kind"),
            (F.col("w1") / F.lit(sd) if sd else F.lit(None).cast("double")).alias("statistic"))
        rows.append(stat.withColumn("alert", F.coalesce(F.col("statistic") > numeric_threshold, F.lit(False))))
    for name in ("channel", "currency", "country"):
        shares = df.groupBy(F.coalesce(F.col(name), F.lit("\u0000null")).alias("cat")).agg(
            F.count_if(F.col("side") == "base").alias("b"), F.count_if(F.col("side") == "current").alias("c"))
        w = Window.partitionBy()
        b = F.greatest(F.col("b") / F.sum("b").over(w), F.lit(floor))
        c = F.greatest(F.col("c") / F.sum("c").over(w), F.lit(floor))
        psi = shares.select(((c - b) * F.log(c / b)).alias("t")).agg(F.sum("t").alias("statistic"))
        rows.append(psi.select(F.lit(name).alias("feature"), F.lit("categorical").alias("kind"), "statistic",
                               F.coalesce(F.col("statistic") > psi_threshold, F.lit(False)).alias("alert")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
