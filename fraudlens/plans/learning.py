"""Model jobs: inputs, splits, training, scoring, calibration, evaluation, fairness and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import calibration, clean, models, training
from fraudlens.operators.models import Encoder
from fraudlens.plans import common
from fraudlens.session import cut_lineage, fresh_path
from fraudlens.sources.tables import Lake

MODEL_VERSION = "stack-1"


def _first(lk: Lake) -> DataFrame:
    return clean.first_arrival(lk.payment_requests)


def _inputs(lk: Lake) -> DataFrame:
    return models.model_inputs(_first(lk), lk.card_profiles, lk.merchant_profiles)


def _split(lk: Lake, seed: int = 42) -> DataFrame:
    return models.stratified_split(_first(lk).join(lk.txn_labels, "transaction_id"), seed)


def model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Named numeric and categorical model inputs per payment."""
    return _inputs(Lake(spark, root))


def attach_graph_features(spark: SparkSession, root: str) -> DataFrame:
    """Each payment's card ring score and sixteen embedding values."""
    lk = Lake(spark, root)
    out = models.attach_graph_features(_first(lk).select("transaction_id", "card_id"), lk.card_profiles)
    return out.select("transaction_id", "card_id", "card_ring_score", *[f"card_emb_{i}" for i in range(16)])


def stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded class-stratified split of labelled payments."""
    return _split(Lake(spark, root), seed)


def training_window(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Labelled training rows of the 90 days before the 60-day label quarantine."""
    lk = Lake(spark, root)
    as_of = as_of or common.scalar(lk.payment_requests, "arrival_ts")
    return models.training_window(_first(lk), lk.txn_labels, as_of)


def encode_features(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Standardised numeric and one-hot categorical model inputs, fitted on the training split."""
    lk = Lake(spark, root)
    path = fresh_path(spark, "model-inputs")
    _inputs(lk).write.parquet(path)  # read for the statistics and again for the result
    inputs = spark.read.parquet(path)
    train_ids = _split(lk, seed).where(F.col("split") == "train").select("transaction_id")
    enc = Encoder.fit(inputs.join(train_ids, "transaction_id", "left_semi"))
    return enc.transform(inputs).select("transaction_id", "features")


def _prepared(lk: Lake, seed: int = 42):
    return training.prepare(_inputs(lk), _split(lk, seed))


def fit_base_models(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Held-out average precision of each base-learner setting and which one is chosen."""
    _, df = _prepared(Lake(spark, root), seed)
    _, _, report = training.fit_base_models(df.where(F.col("split") == "train"))
    return report


def fit_stack(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Meta-learner over out-of-fold base probabilities: its weights and the stack's
    out-of-fold average precision."""
    _, df = _prepared(Lake(spark, root), seed)
    tr = df.where(F.col("split") == "train")
    chosen, fitted, _ = training.fit_base_models(tr)
    _, meta, oof = training.fit_stack(tr, chosen, fitted)
    scored = training.positive_probability(
        meta, oof.withColumn("mv", F.array(*[F.col(f"p_{n}") for n in training.BASE_NAMES]))
        .withColumn("mv", training.array_to_vector("mv")), "score")
    ap = models.ranking_metrics(scored.select("score", F.col("label").cast("long").alias("is_fraud"))).first()
    weights = list(meta.coefficients.toArray())
    rows = [(n, float(w)) for n, w in zip(training.BASE_NAMES, weights)] + [("intercept", float(meta.intercept))]
    return spark.createDataFrame([(n, w, ap["average_precision"]) for n, w in rows],
                                 "input string, weight double, oof_average_precision double")


def train_fraud_model(spark: SparkSession, root: str, seed: int = 42, path: str | None = None) -> DataFrame:
    """Train the stacked, calibrated classifier, save it, and return its evaluation metrics."""
    lk = Lake(spark, root)
    model, metrics = training.train(_inputs(lk), _split(lk, seed), MODEL_VERSION)
    path = path or fresh_path(spark, f"models/{MODEL_VERSION}")
    model.save(path)
    return metrics.withColumn("model_path", F.lit(path))


def score_with_model(spark: SparkSession, root: str, path: str | None = None, seed: int = 42) -> DataFrame:
    """Positive-class probability and model version per payment, from a saved model
    (trained first when ``path`` is not given)."""
    lk = Lake(spark, root)
    if path is None:
        model, _ = training.train(_inputs(lk), _split(lk, seed), MODEL_VERSION)
        path = fresh_path(spark, f"models/{MODEL_VERSION}")
        model.save(path)
    model = training.FraudModel.load(path)
    return model.score(_inputs(lk)).select("transaction_id", "probability", "model_version")


def retrain_model(spark: SparkSession, root: str, as_of: str | None = None, registry: str | None = None) -> DataFrame:
    """Train a challenger on the current training window and promote it if it passes against the champion.

    Both are judged on payments of the sixty days before ``as_of`` (default: the latest arrival) whose
    label was known by then. The champion's scores are the recorded ones. Challengers are saved
    under ``registry``. With no payment to learn from, there is no challenger.
    """
    lk = Lake(spark, root)
    as_of = str(as_of or common.scalar(lk.payment_requests, "arrival_ts"))
    now = F.to_timestamp(F.lit(as_of))
    window = cut_lineage(models.training_window(_first(lk), lk.txn_labels, as_of))
    recent = _first(lk).where((F.col("event_ts") >= now - F.expr("INTERVAL 60 DAYS")) & (F.col("event_ts") < now))
    judged = cut_lineage(
        _pairs(lk).withColumnRenamed("tx_id", "transaction_id").join(recent.select("transaction_id", "country"), "transaction_id")
        .join(lk.txn_labels.where(F.col("labelled_ts") <= now), "transaction_id", "left_semi"))
    learnt = window.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("frauds")).first()
    known = judged.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("is_fraud"), F.lit(0)).alias("frauds")).first()

    if learnt["n"]:
        gate = training.challenge(_inputs(lk), window, judged, registry or fresh_path(spark, "models")).asDict()
    else:
        alone = models.promotion_gate(judged, judged).first()
        gate = alone.asDict() | {"challenger_auc": None, "challenger_fpr_gap": None, "passes": False}
    counts = (learnt["n"], learnt["frauds"], known["n"], known["frauds"])
    return spark.createDataFrame(
        [(as_of, *counts, gate["champion_auc"], gate["challenger_auc"], gate["champion_fpr_gap"], gate["challenger_fpr_gap"], gate["passes"])],
        "as_of string, training_rows long, training_frauds long, evaluation_rows long, evaluation_frauds long, champion_auc double, "
        "challenger_auc double, champion_fpr_gap double, challenger_fpr_gap double, promoted boolean").withColumn(
            "as_of", F.to_timestamp("as_of"))


def feature_attribution(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Global top-ten and per-row importance of the model's inputs (score change at baseline)."""
    lk = Lake(spark, root)
    model, _ = training.train(_inputs(lk), _split(lk, seed), MODEL_VERSION)
    return training.feature_attribution(model, _inputs(lk))


# ---------------------------------------------------------------- recorded-score quality

def _pairs(lk: Lake) -> DataFrame:
    return models.score_pairs(lk.raw_decisions, lk.txn_labels)


def _pairs_with_request(lk: Lake) -> DataFrame:
    req = _first(lk).select(F.col("transaction_id").alias("tx_id"), "country", "channel",
                            F.to_date("event_ts").alias("pair_date"))
    return _pairs(lk).join(req, "tx_id", "inner")


def calibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Isotonic calibration of recorded scores into fraud probabilities."""
    return calibration.calibrate_scores(_pairs(Lake(spark, root)))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC, average precision, Brier score and threshold metrics of recorded scores."""
    return models.classification_metrics(_pairs(Lake(spark, root)))


def fairness_report(spark: SparkSession, root: str) -> DataFrame:
    """Fraud detection rate per payment country and its spread."""
    return models.fairness_report(_pairs_with_request(Lake(spark, root)))


def cohort_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Error rates by country and channel cohort, gaps and ranks."""
    return models.cohort_scorecard(_pairs_with_request(Lake(spark, root)))


def performance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rolling seven-day average precision on matured labels, alerting on a 10% drop."""
    return models.performance_drift(_pairs_with_request(Lake(spark, root)))


def feature_drift(spark: SparkSession, root: str, cut: str = "2025-04-01") -> DataFrame:
    """Distribution drift of payment features between the baseline and current period."""
    return models.feature_drift(_first(Lake(spark, root)), cut)


def fraud_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payments, frauds and fraud rate per card issuing country over labelled payments."""
    lk = Lake(spark, root)
    df = _first(lk).join(lk.txn_labels, "transaction_id").join(
        lk.card_profiles.select("card_id", F.col("issue_country").alias("card_country")), "card_id", "left")
    return (df.groupBy("card_country").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum("is_fraud").cast("long").alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("n")))


def amount_histogram(spark: SparkSession, root: str, cap: float = 1500.0, bins: int = 80) -> DataFrame:
    """Equal-width histogram of payment amounts capped at ``cap``, empty bins included."""
    fa = _first(Lake(spark, root)).where(F.col("amount").isNotNull())
    v = fa.select(F.least(F.col("amount"), F.lit(cap)).alias("v"))
    b = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    width = (hi - lo) / bins if hi > lo else 0.0
    if width > 0:
        idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        idx = F.lit(1)
    counts = v.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("id") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("id") * F.lit(width)).alias("upper"))
    return edges.join(counts, "bin", "left").select("bin", "lower", "upper",
                                                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FRAUD_PROFILE_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + """
SELECT c.issue_country AS card_country, count(*) AS n, CAST(sum(l.is_fraud) AS BIGINT) AS frauds,
       sum(l.is_fraud) / count(*) AS fraud_rate
FROM fa JOIN txn_labels l USING (transaction_id) LEFT JOIN card_profiles c ON c.card_id = fa.card_id
GROUP BY 1
"""

AMOUNT_HISTOGRAM_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + """,
v AS (SELECT least(amount, 1500.0) AS v FROM fa WHERE amount IS NOT NULL),
p AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN max(v) > min(v) THEN (max(v) - min(v)) / 80 ELSE 0.0 END AS w FROM v),
c AS (SELECT CASE WHEN p.w > 0 THEN CAST(least(floor((v.v - p.lo) / p.w) + 1, 80) AS INT) ELSE 1 END AS bin,
             count(*) AS n
      FROM v CROSS JOIN p GROUP BY 1),
e AS (SELECT CAST(r.i AS INT) AS bin, p.lo + (r.i - 1) * p.w AS lower,
             CASE WHEN r.i = 80 THEN p.hi ELSE p.lo + r.i * p.w END AS upper
      FROM range(1, 81) r(i) CROSS JOIN p WHERE p.lo IS NOT NULL)
SELECT e.bin, e.lower, e.upper, coalesce(c.n, 0) AS n FROM e LEFT JOIN c ON c.bin = e.bin
"""

ATTACH_GRAPH_FEATURES_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + """
SELECT fa.transaction_id, fa.card_id, coalesce(CAST(c.ring_score AS DOUBLE), 0.0) AS card_ring_score, """ + ", ".join(
    f"coalesce(CAST(c.gnn_embedding[{i + 1}] AS DOUBLE), 0.0) AS card_emb_{i}" for i in range(16)) + """
FROM fa LEFT JOIN card_profiles c ON c.card_id = fa.card_id
"""

_PAIRS_CTE = """
pairs AS (SELECT d.tx_id, d.score, l.is_fraud FROM (
            SELECT tx_id, score, row_number() OVER (PARTITION BY tx_id ORDER BY decision_ts DESC NULLS LAST,
                                                    decision_id DESC NULLS LAST) AS rn
            FROM raw_decisions WHERE tx_id IS NOT NULL AND score IS NOT NULL) d
          JOIN txn_labels l ON l.transaction_id = d.tx_id WHERE d.rn = 1)
"""

FAIRNESS_REPORT_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + "," + _PAIRS_CTE + """,
per AS (SELECT fa.country, count(*) AS n, CAST(sum(p.is_fraud) AS BIGINT) AS frauds,
               count(*) FILTER (WHERE p.is_fraud = 1 AND p.score >= 0.5) AS det
        FROM pairs p JOIN fa ON fa.transaction_id = p.tx_id GROUP BY fa.country),
r AS (SELECT country, n, frauds, CASE WHEN frauds = 0 THEN NULL ELSE det / frauds END AS tpr FROM per),
e AS (SELECT CASE WHEN count(*) >= 2 THEN max(tpr) - min(tpr) ELSE 0.0 END AS disparity FROM r WHERE frauds >= 5)
SELECT country, n, frauds, tpr, e.disparity, e.disparity <= 0.05 AS passes FROM r CROSS JOIN e
"""

TRAINING_WINDOW_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + """,
t AS (SELECT max(arrival_ts) AS as_of FROM payment_requests)
SELECT fa.transaction_id, fa.event_ts,
       CAST(CASE WHEN l.labelled_ts <= t.as_of THEN l.is_fraud ELSE 0 END AS BIGINT) AS label,
       coalesce(l.labelled_ts <= t.as_of, false) AS label_known
FROM fa CROSS JOIN t LEFT JOIN txn_labels l ON l.transaction_id = fa.transaction_id
WHERE fa.event_ts >= t.as_of - INTERVAL 150 DAY AND fa.event_ts < t.as_of - INTERVAL 60 DAY
"""

COHORT_SCORECARD_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + "," + _PAIRS_CTE + """,
j AS (SELECT p.score, p.is_fraud, fa.country, fa.channel FROM pairs p JOIN fa ON fa.transaction_id = p.tx_id),
d AS (SELECT 'country' AS dimension, country AS cohort, score, is_fraud FROM j
      UNION ALL SELECT 'channel', channel, score, is_fraud FROM j),
c AS (SELECT dimension, cohort, count(*) AS n,
             count(*) FILTER (WHERE score >= 0.5 AND is_fraud = 0) AS fp, count(*) FILTER (WHERE score < 0.5 AND is_fraud = 0) AS tn,
             count(*) FILTER (WHERE score >= 0.5 AND is_fraud = 1) AS tp, count(*) FILTER (WHERE score < 0.5 AND is_fraud = 1) AS fn
      FROM d GROUP BY ALL),
r AS (SELECT dimension, cohort, n, CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS fpr,
             (tp + fp) / n AS selection_rate, CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
             (fp + fn) / n AS error_rate FROM c)
SELECT dimension, cohort, n, fpr, selection_rate, recall, error_rate,
       CAST(rank() OVER (PARTITION BY dimension ORDER BY error_rate DESC NULLS LAST) AS INT) AS error_rank,
       max(fpr) OVER (PARTITION BY dimension) - min(fpr) OVER (PARTITION BY dimension) AS fpr_gap,
       max(recall) OVER (PARTITION BY dimension) - min(recall) OVER (PARTITION BY dimension) AS recall_gap
FROM r
"""
