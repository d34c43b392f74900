"""Graph jobs: the payment graph, paths from alerts, embeddings, fraud rings and publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import clean, graph
from fraudlens.plans import common
from fraudlens.sources import sinks
from fraudlens.sources.tables import Lake


def _edges(lk: Lake) -> DataFrame:
    return graph.entity_edges(clean.first_arrival(lk.payment_requests))


def _labelled(lk: Lake) -> DataFrame:
    return clean.first_arrival(lk.payment_requests).join(lk.txn_labels, "transaction_id", "inner")


def entity_edges(spark: SparkSession, root: str) -> DataFrame:
    """Payment, device and IP edges of the card graph."""
    return _edges(Lake(spark, root))


def card_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per card: ring membership, labelled payments and frauds."""
    return graph.card_labels(_labelled(Lake(spark, root)))


def ring_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled fraud ring: payments, distinct cards and devices."""
    return graph.ring_summary(_labelled(Lake(spark, root)))


def top_ring_cards(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The cards with the highest ring scores and how many exceed one half."""
    return graph.top_ring_cards(Lake(spark, root).card_profiles, n)


def two_hop(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Up to ``limit`` two-edge paths from each alert's anchor entity."""
    lk = Lake(spark, root)
    return graph.two_hop(_edges(lk), graph.alert_anchors(lk.alert_queue), limit)


def _links(lk: Lake) -> DataFrame:
    fa = clean.first_arrival(lk.payment_requests).where(F.col("card_id").isNotNull())
    dev = fa.where(F.col("device_fingerprint").isNotNull()).select(
        "card_id", F.concat(F.lit("device:"), F.col("device_fingerprint")).alias("entity"))
    ip = fa.where(F.col("ip").isNotNull()).select("card_id", F.concat(F.lit("ip:"), F.col("ip")).alias("entity"))
    return dev.unionByName(ip).distinct()


def ring_components(spark: SparkSession, root: str, max_degree: int = 50) -> DataFrame:
    """Groups of cards connected through shared devices or IPs, hub devices and IPs ignored."""
    return graph.ring_components(_links(Lake(spark, root)), max_degree)


def exposed_cards(spark: SparkSession, root: str, max_degree: int = 50) -> DataFrame:
    """Watch list of cards without confirmed fraud that share a device or IP with cards that have it."""
    lk = Lake(spark, root)
    cases = common.clean_cases(lk).select(F.col("tx_id").alias("transaction_id"))
    fraud = clean.first_arrival(lk.payment_requests).join(cases, "transaction_id", "left_semi").where("card_id is not null")
    return graph.exposed_cards(_links(lk), fraud, max_degree)


def spectral_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen-value spectral embedding of each card of the payment graph."""
    return graph.spectral_embedding(_edges(Lake(spark, root)))


def neighbour_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Two-layer neighbour-mean propagation embedding of each card."""
    return graph.neighbour_embedding(_edges(Lake(spark, root)))


def graph_ring_features(spark: SparkSession, root: str, seed: int = 42, lake: str | None = None) -> DataFrame:
    """Per card: spectral embedding and ring probability, ready to publish into card profiles.

    The ring classifier learns on a seeded 80% of cards. With a lake, the features are
    patched into the card profiles (a new snapshot with all their columns) and the patch counts written.
    """
    lk = Lake(spark, root)
    edges = _edges(lk).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    emb = graph.spectral_embedding(edges)
    labels = graph.card_labels(_labelled(lk))
    scores = graph.ring_scores(emb, labels, seed)
    out = emb.join(scores, "card_id").select(
        "card_id", "ring_score",
        F.transform("embedding", lambda x: F.round(x, 6)).alias("gnn_embedding"))
    if lake:
        patched = graph.patch_card_profiles(lk.card_profiles, out, create_missing=False)
        new = out.select("card_id", F.col("ring_score").alias("_score"), F.col("gnn_embedding").alias("_embedding"))
        profiles = lk.card_profiles.join(new, "card_id", "left").withColumns(
            {"ring_score": F.coalesce("_score", "ring_score"), "gnn_embedding": F.coalesce("_embedding", "gnn_embedding")})
        sinks.write_snapshot(profiles.select(*lk.card_profiles.columns), f"{lake}/card_profiles")
        patched.groupBy("status").count().write.mode("overwrite").parquet(f"{lake}/card_profile_patch_counts")
    return out


def merge_graph_features(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Card ring scores and embeddings packaged for publication; short embeddings reported."""
    good, bad = graph.merge_graph_features(Lake(spark, root).card_profiles)
    if lake:
        bad.write.mode("overwrite").parquet(f"{lake}/graph_feature_errors")
    return good


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EDGE_SELECT = """
SELECT 'card:' || card_id AS src, 'paid_at' AS rel, 'merchant' AS dst_type, 'merchant:' || merchant_id AS dst,
       transaction_id, amount, event_ts FROM fa WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'card:' || card_id, 'used_device', 'device', 'device:' || device_fingerprint, NULL, NULL, NULL
FROM fa WHERE card_id IS NOT NULL AND device_fingerprint IS NOT NULL
UNION ALL
SELECT DISTINCT 'card:' || card_id, 'used_ip', 'ip', 'ip:' || ip, NULL, NULL, NULL
FROM fa WHERE card_id IS NOT NULL AND ip IS NOT NULL
"""

ENTITY_EDGES_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + _EDGE_SELECT

EXPOSED_CARDS_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + ", " + common.CLEAN_TX_CTE + """,
links AS (SELECT DISTINCT card_id, 'device' AS kind, device_fingerprint AS entity FROM fa WHERE card_id IS NOT NULL AND device_fingerprint IS NOT NULL
          UNION ALL SELECT DISTINCT card_id, 'ip', ip FROM fa WHERE card_id IS NOT NULL AND ip IS NOT NULL),
kept AS (SELECT * FROM links WHERE (kind, entity) IN (SELECT (kind, entity) FROM links GROUP BY kind, entity HAVING count(*) <= 50) AND card_id <> ''),
fraud AS (SELECT DISTINCT card_id FROM fa WHERE transaction_id IN (SELECT tx_id FROM clean_cases) AND card_id IS NOT NULL)
SELECT k.card_id, count(DISTINCT f.card_id) AS fraud_cards, count(DISTINCT k.entity) FILTER (WHERE k.kind = 'device') AS shared_devices,
       count(DISTINCT k.entity) FILTER (WHERE k.kind = 'ip') AS shared_ips
FROM kept k JOIN kept f ON f.kind = k.kind AND f.entity = k.entity AND f.card_id IN (SELECT card_id FROM fraud)
WHERE k.card_id NOT IN (SELECT card_id FROM fraud) GROUP BY k.card_id
"""

TWO_HOP_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + ", edges AS (" + _EDGE_SELECT + """),
links AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
al AS (SELECT alert_id, coalesce('card:' || card_id, 'device:' || device_id, 'merchant:' || merchant_id) AS anchor
       FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY received_at DESC,
                                          transaction_id DESC NULLS LAST) AS rn FROM alert_queue) WHERE rn = 1),
paths AS (SELECT al.alert_id, al.anchor, l1.b AS mid, l2.b AS "end"
          FROM al JOIN links l1 ON l1.a = al.anchor JOIN links l2 ON l2.a = l1.b WHERE l2.b <> al.anchor)
SELECT alert_id, anchor, CAST(row_number() OVER (PARTITION BY alert_id ORDER BY mid, "end") AS INT) AS path_rank,
       mid, "end"
FROM paths QUALIFY path_rank <= 50
"""

CARD_LABELS_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + """
SELECT card_id, bool_or(coalesce(ring_id <> '', false)) AS in_ring, count(*) AS n, CAST(sum(is_fraud) AS BIGINT) AS frauds
FROM fa JOIN txn_labels USING (transaction_id) WHERE card_id IS NOT NULL GROUP BY card_id
"""

RING_SUMMARY_SQL = "WITH " + common.FIRST_ARRIVAL_CTE + """
SELECT ring_id, count(*) AS n, count(DISTINCT card_id) AS cards, count(DISTINCT device_fingerprint) AS devices
FROM fa JOIN txn_labels USING (transaction_id) WHERE ring_id <> '' GROUP BY ring_id
"""

TOP_RING_CARDS_SQL = """
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY ring_score DESC, card_id ASC) AS INT) AS rank, card_id, ring_score,
                  ring_score > 0.5 AS above_half
           FROM card_profiles WHERE ring_score IS NOT NULL QUALIFY rank <= 100)
SELECT *, count(*) FILTER (WHERE above_half) OVER () AS n_above_half FROM r
"""

MERGE_GRAPH_FEATURES_SQL = """
SELECT card_id, least(greatest(ring_score, 0.0), 1.0) AS ring_score,
       list_transform(gnn_embedding[1:16], lambda x: round_even(x, 6)) AS gnn_embedding
FROM card_profiles WHERE ring_score IS NOT NULL AND gnn_embedding IS NOT NULL AND len(gnn_embedding) >= 16
"""
