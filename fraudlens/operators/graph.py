"""The card, merchant, device and IP graph: edges, paths, embeddings, rings and components.

Vertices are typed ids ('card:c1', 'merchant:m1', 'device:d1', 'ip:i1'); every edge
leaves a card. All traversals are joins and aggregates; no edge list is collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import config
from fraudlens.functions.columns import sha_int
from fraudlens.operators import linalg
from fraudlens.operators.components import connected_components
from fraudlens.operators.clean import latest_per_key
from fraudlens.operators.ranking import ordinal
from fraudlens.session import cut_lineage

EMB = config.EMBEDDING_SIZE


def entity_edges(payments: DataFrame) -> DataFrame:
    """One 'paid_at' edge per payment (with amount and time) and distinct 'used_device' and
    'used_ip' edges, all from the card."""
    p = payments.where(F.col("card_id").isNotNull())
    src = F.concat(F.lit("card:"), F.col("card_id"))
    paid = p.where(F.col("merchant_id").isNotNull()).select(
        src.alias("src"), F.lit("paid_at").alias("rel"), F.lit("merchant").alias("dst_type"),
        F.concat(F.lit("merchant:"), F.col("merchant_id")).alias("dst"),
        "transaction_id", F.col("amount").cast("double").alias("amount"), "event_ts")

    def distinct_links(col: str, rel: str, kind: str) -> DataFrame:
        return (p.where(F.col(col).isNotNull()).select(src.alias("src"), F.col(col).alias("_v")).distinct()
                .select("src", F.lit(rel).alias("rel"), F.lit(kind).alias("dst_type"),
                        F.concat(F.lit(f"{kind}:"), F.col("_v")).alias("dst"),
                        F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("double").alias("amount"),
                        F.lit(None).cast("timestamp").alias("event_ts")))

    return (paid.unionByName(distinct_links("device_fingerprint", "used_device", "device"))
            .unionByName(distinct_links("ip", "used_ip", "ip")))


def card_labels(labelled: DataFrame) -> DataFrame:
    """Per card: in a labelled ring, labelled payments and frauds."""
    return (labelled.where(F.col("card_id").isNotNull()).groupBy("card_id")
            .agg(F.bool_or(F.coalesce(F.col("ring_id") != "", F.lit(False))).alias("in_ring"),
                 F.count(F.lit(1)).alias("n"), F.sum("is_fraud").cast("long").alias("frauds")))


def ring_summary(labelled: DataFrame) -> DataFrame:
    """Per non-empty ring id: payments, distinct cards and distinct devices."""
    return (labelled.where(F.col("ring_id") != "").groupBy("ring_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("card_id").alias("cards"),
                 F.count_distinct("device_fingerprint").alias("devices")))


def top_ring_cards(cards: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest ring scores (0 = all), ranked, with how many returned exceed one half."""
    scored = cards.where(F.col("ring_score").isNotNull()).select("card_id", "ring_score")
    order = [F.col("ring_score").desc(), F.col("card_id").asc()]
    if n > 0:
        top = scored.orderBy(*order).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        above = F.count_if(F.col("ring_score") > 0.5).over(Window.partitionBy())
        return ranked.select(F.col("rank").cast("int"), "card_id", "ring_score",
                             (F.col("ring_score") > 0.5).alias("above_half"), above.alias("n_above_half"))
    ranked = ordinal(scored, order, "_pos")
    n_above = scored.where(F.col("ring_score") > 0.5).count()
    return ranked.select((F.col("_pos") + 1).cast("int").alias("rank"), "card_id", "ring_score",
                         (F.col("ring_score") > 0.5).alias("above_half"), F.lit(n_above).cast("long").alias("n_above_half"))


# ---------------------------------------------------------------- paths

def undirected_links(edges: DataFrame) -> DataFrame:
    """Distinct (a, b) node pairs, both directions, of the edge list."""
    pairs = edges.select("src", "dst").distinct()
    return pairs.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        pairs.select(F.col("dst").alias("a"), F.col("src").alias("b"))).distinct()


def alert_anchors(alerts: DataFrame) -> DataFrame:
    """Latest posting per alert with its anchor: card, else device, else merchant."""
    latest = latest_per_key(alerts, "alert_id", [F.col("received_at").desc(), F.col("transaction_id").desc()])
    anchor = F.coalesce(F.concat(F.lit("card:"), F.col("card_id")), F.concat(F.lit("device:"), F.col("device_id")),
                        F.concat(F.lit("merchant:"), F.col("merchant_id")))
    return latest.select("alert_id", anchor.alias("anchor"))


def two_hop(edges: DataFrame, anchors: DataFrame, limit: int = 50) -> DataFrame:
    """Up to ``limit`` paths anchor - mid - end (end != anchor) per alert, in (mid, end) order.

    Both hops are cut exactly: a mid with at least two neighbours yields at least one
    path, so only the first ``limit`` such mids per anchor are needed; and a mid
    never needs more than ``limit + 1`` ends (one may be the anchor). Hub merchants
    therefore never multiply the join, and the per-key top-k runs as a group limit
    before the shuffle. The links feed three branches, so they are written once to
    the checkpoint folder instead of being derived from the payments three times.
    """
    links = cut_lineage(undirected_links(edges))
    degree = links.groupBy("a").agg(F.count(F.lit(1)).alias("_deg"))
    # Alerts on the same anchor have the same paths, so these are found once per anchor.
    first = (anchors.select("anchor").distinct().join(links, F.col("anchor") == links["a"])
             .select("anchor", F.col("b").alias("mid"))
             .join(degree.where(F.col("_deg") >= 2).select(F.col("a").alias("mid")), "mid", "left_semi"))
    first = first.withColumn("_r", F.row_number().over(Window.partitionBy("anchor").orderBy("mid")))
    first = first.where(F.col("_r") <= limit).drop("_r")
    ends = links.withColumn("_r", F.row_number().over(Window.partitionBy("a").orderBy("b")))
    ends = ends.where(F.col("_r") <= limit + 1).select(F.col("a").alias("mid"), F.col("b").alias("end"))
    paths = first.join(ends, "mid").where(F.col("end") != F.col("anchor"))
    w = Window.partitionBy("anchor").orderBy("mid", "end")
    ranked = paths.withColumn("path_rank", F.row_number().over(w)).where(F.col("path_rank") <= limit)
    return anchors.join(ranked, "anchor").select("alert_id", "anchor", F.col("path_rank").cast("int"), "mid", "end")


# ---------------------------------------------------------------- components

def ring_components(links: DataFrame, max_degree: int = 50) -> DataFrame:
    """Connected groups of cards sharing devices or IPs, hubs (more than ``max_degree``
    cards) removed. Returns cards in components of at least two cards, named by their smallest card."""
    deg = links.groupBy("entity").agg(F.count_distinct("card_id").alias("_d"), F.min("card_id").alias("first"))
    # The cards of an entity are connected through its smallest card.
    edges = links.join(deg.where(F.col("_d") <= max_degree), "entity").select("card_id", "first")
    labels = cut_lineage(connected_components(edges, "card_id", "first"))
    size = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(size, "component").select(
        F.col("node").alias("card_id"), F.col("component").alias("component_id"), "component_size")


def exposed_cards(links: DataFrame, fraud_cards: DataFrame, max_degree: int = 50) -> DataFrame:
    """Cards outside ``fraud_cards`` that share a device or IP with one of them, and how many of each they share.

    ``links`` are distinct pairs of ``card_id`` and ``entity``, the latter led by its kind. Entities of more than ``max_degree`` cards
    are hubs and tell nothing. Without them, and joined from the side of the few fraud cards, an entity gives a bounded number of pairs.
    """
    degree = links.groupBy("entity").agg(F.count_distinct("card_id").alias("_d")).where(F.col("_d") <= max_degree)
    kept = links.where(F.col("card_id") != "").join(degree.select("entity"), "entity", "left_semi")
    fraud = fraud_cards.select("card_id").distinct()
    risky = kept.join(fraud, "card_id", "left_semi").select("entity", F.col("card_id").alias("fraud_card"))

    def shared(kind: str) -> Column:
        return F.count_distinct(F.when(F.col("entity").startswith(f"{kind}:"), F.col("entity"))).alias(f"shared_{kind}s")

    return (kept.join(risky, "entity").join(fraud, "card_id", "left_anti").groupBy("card_id")
            .agg(F.count_distinct("fraud_card").alias("fraud_cards"), shared("device"), shared("ip")))


# ---------------------------------------------------------------- embeddings

def adjacency(edges: DataFrame) -> DataFrame:
    """Distinct (card, other node) pairs of the edge list: the binary card x entity matrix."""
    return edges.select(F.col("src").alias("row_id"), F.col("dst").alias("col_id")).distinct()


# Widest card x entity matrix whose right singular basis (about 2k doubles per
# column) is decomposed on the driver by ``computeSVD``; about 50 MB at k = 16.
DRIVER_SVD_MAX_COLUMNS = 200_000


def spectral_embedding(edges: DataFrame, k_max: int = EMB,
                       driver_max_columns: int = DRIVER_SVD_MAX_COLUMNS) -> DataFrame:
    """Card embedding U x S of the rank-k truncated SVD of the binary card x entity matrix.

    k = min(k_max, min(rows, columns) - 1), zero-padded to ``k_max``. Rows and columns
    are numbered with distributed ordinals. Up to ``driver_max_columns`` entity
    columns, each card's sparse row is built by a ``groupBy`` and decomposed by
    Spark's ``computeSVD``, whose Lanczos basis lives on the driver. Wider matrices
    use the block Lanczos method of ``linalg.truncated_svd``, which keeps
    only inner products of vectors on the driver. Each singular vector's sign is made deterministic
    (largest-magnitude entry of its right vector positive).
    """
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import IndexedRow, IndexedRowMatrix

    spark = edges.sparkSession
    adj = cut_lineage(adjacency(edges))
    rows = ordinal(adj.select("row_id").distinct(), [F.col("row_id")], "r")
    cols = ordinal(adj.select("col_id").distinct(), [F.col("col_id")], "c")
    n_rows, n_cols = rows.count(), cols.count()
    k = min(k_max, min(n_rows, n_cols) - 1)
    card_id = F.regexp_replace("row_id", "^card:", "")
    if k <= 0:
        zeros = F.array(*[F.lit(0.0) for _ in range(k_max)])
        return rows.select(card_id.alias("card_id"), zeros.alias("embedding"),
                           F.array().cast("array<double>").alias("singular_values"))
    if n_cols > driver_max_columns:
        positions = cut_lineage(adj.join(rows, "row_id").join(cols, "col_id").select("r", "c"))
        s, scaled = linalg.truncated_svd(positions, k)
        pad = F.concat(F.col("v"), F.array_repeat(F.lit(0.0), k_max - len(s)))
        return rows.join(scaled.withColumnRenamed("id", "r"), "r", "left").select(
            card_id.alias("card_id"), F.coalesce(pad, F.array_repeat(F.lit(0.0), k_max)).alias("embedding"),
            F.array(*[F.lit(x) for x in s]).cast("array<double>").alias("singular_values"))
    entries = (adj.join(rows, "row_id").join(cols, "col_id")
               .groupBy("r").agg(F.sort_array(F.collect_list("c")).alias("cs")))
    width = n_cols
    mat = IndexedRowMatrix(entries.rdd.map(
        lambda row: IndexedRow(row["r"], Vectors.sparse(width, row["cs"], [1.0] * len(row["cs"])))))
    svd = mat.computeSVD(k, computeU=True)
    s = [float(x) for x in svd.s.toArray()]
    v = svd.V.toArray()
    signs = [1.0 if v[np.argmax(np.abs(v[:, j])), j] >= 0 else -1.0 for j in range(v.shape[1])]
    scale = [s[j] * signs[j] for j in range(len(s))]
    u_rows = svd.U.rows.map(lambda r: (int(r.index), [float(x) * scale[j] for j, x in enumerate(r.vector.toArray())]))
    u = spark.createDataFrame(u_rows, "r long, u array<double>")
    pad = F.concat(F.col("u"), F.array_repeat(F.lit(0.0), k_max - len(s)))
    emb = rows.join(u, "r", "left").select(
        card_id.alias("card_id"),
        F.coalesce(pad, F.array_repeat(F.lit(0.0), k_max)).alias("embedding"),
        F.array(*[F.lit(x) for x in s]).alias("singular_values"))
    return emb


def hash_vectors(nodes: DataFrame, node: str = "node", size: int = EMB) -> DataFrame:
    """Deterministic initial vectors in [-1, 1] from SHA-256 of the node id."""
    vals = [(sha_int(F.concat(F.col(node), F.lit(f"#{i}"))) / F.lit(0xFFFFFFFF)) * 2 - 1 for i in range(size)]
    return nodes.select(node, F.array(*vals).alias("h"))


def _mean_vectors(df: DataFrame, key: list[str], vec: str, size: int) -> DataFrame:
    return df.groupBy(*key).agg(*[F.avg(F.col(vec)[i]).alias(f"_m{i}") for i in range(size)]).select(
        *key, F.array(*[F.col(f"_m{i}") for i in range(size)]).alias("m"))


def neighbour_embedding(edges: DataFrame, size: int = EMB, layers: int = 2) -> DataFrame:
    """Neighbour-mean propagation over the three relations and their reverses.

    Per layer and node: its own vector plus, summed over relations and directions,
    the mean of its neighbours' vectors; ReLU between layers and L2 normalisation
    after each. Weights are fixed (identity), so the embedding is a deterministic
    graph feature; the ring classifier on top is the trained part. Means are
    ``groupBy`` aggregates, which combine map-side even around hub merchants.
    """
    e = edges.select("src", "rel", "dst").distinct()
    directed = e.select(F.col("src").alias("node"), F.col("dst").alias("nbr"), F.col("rel")).unionByName(
        e.select(F.col("dst").alias("node"), F.col("src").alias("nbr"), F.concat(F.col("rel"), F.lit("_rev")).alias("rel")))
    nodes = directed.select("node").distinct()
    h = hash_vectors(nodes, "node", size)
    for layer in range(layers):
        msgs = directed.join(h.select(F.col("node").alias("nbr"), F.col("h").alias("hn")), "nbr")
        per_rel = _mean_vectors(msgs, ["node", "rel"], "hn", size)
        summed = _mean_vectors(per_rel.select("node", "m"), ["node"], "m", size).select(
            "node", F.col("m").alias("agg"))
        counts = per_rel.groupBy("node").agg(F.count(F.lit(1)).alias("nrel"))
        nxt = (h.join(summed, "node", "left").join(counts, "node", "left")
               .select("node", F.zip_with("h", F.coalesce("agg", F.array_repeat(F.lit(0.0), size)),
                                          lambda a, b: a + b * F.coalesce(F.col("nrel"), F.lit(0))).alias("h")))
        if layer < layers - 1:
            nxt = nxt.select("node", F.transform("h", lambda x: F.greatest(x, F.lit(0.0))).alias("h"))
        norm = F.sqrt(F.aggregate("h", F.lit(0.0), lambda acc, x: acc + x * x))
        h = cut_lineage(nxt.select("node", F.transform("h", lambda x: F.when(norm > 0, x / norm)
                                                      .otherwise(F.lit(0.0))).alias("h")))
    return (h.where(F.col("node").startswith("card:"))
            .select(F.regexp_replace("node", "^card:", "").alias("card_id"), F.col("h").alias("embedding")))


def emb_columns(emb: Column, size: int = EMB) -> list[Column]:
    return [F.coalesce(F.try_element_at(emb, F.lit(i + 1)), F.lit(0.0)).alias(f"card_emb_{i}") for i in range(size)]


def ring_scores(embeddings: DataFrame, labels: DataFrame, seed: int = 42, train_share: int = 80) -> DataFrame:
    """Ring probability per card from a class-balanced logistic regression on the embedding.

    Trained on a seeded ``train_share`` percent of cards (hash split); all zeros when
    the training cards hold one class. Returns card_id, ring_score, in_train.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    df = (embeddings.join(labels.select("card_id", "in_ring"), "card_id", "left")
          .withColumn("label", F.coalesce(F.col("in_ring"), F.lit(False)).cast("double"))
          .withColumn("in_train", F.pmod(sha_int(F.concat(F.lit(f"{seed}:"), F.col("card_id"))), F.lit(100))
                      < train_share)
          .withColumn("features", array_to_vector("embedding")))
    train = df.where("in_train")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = stats["n"] or 0, stats["pos"] or 0
    if pos == 0 or pos == n:
        return df.select("card_id", F.lit(0.0).alias("ring_score"), "in_train")
    w_pos, w_neg = n / (2.0 * pos), n / (2.0 * (n - pos))
    train = train.withColumn("weight", F.when(F.col("label") == 1.0, w_pos).otherwise(w_neg))
    model = LogisticRegression(weightCol="weight", maxIter=100, regParam=0.01).fit(train)
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.select("card_id", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("ring_score"), "in_train")


def merge_graph_features(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publishable (card_id, ring_score clipped to [0, 1], first 16 embedding values rounded
    half-even to 6 places) and the error rows of cards whose embedding is shorter."""
    src = cards.where(F.col("ring_score").isNotNull() & F.col("gnn_embedding").isNotNull())
    ok = F.size("gnn_embedding") >= EMB
    good = src.where(ok).select(
        "card_id", F.least(F.greatest("ring_score", F.lit(0.0)), F.lit(1.0)).alias("ring_score"),
        F.transform(F.slice("gnn_embedding", 1, EMB), lambda x: F.bround(x, 6)).alias("gnn_embedding"))
    bad = src.where(~ok).select("card_id", F.size("gnn_embedding").alias("embedding_length"),
                                F.lit("embedding_shorter_than_16").alias("error"))
    return good, bad


# Profile values of a card created from graph features alone.
CARD_DEFAULTS = {"risk_tier": 0, "is_blocked": False, "customer_segment": "retail",
                 "card_age_days": config.DEFAULT_CARD_AGE_DAYS, "card_brand": config.DEFAULT_CARD_BRAND}


def patch_card_profiles(cards: DataFrame, feats: DataFrame, create_missing: bool = False) -> DataFrame:
    """Overwrite only the graph fields of known cards from ``feats``.

    status: 'patched' (in both), 'created' or 'skipped' (feature card without a profile,
    by ``create_missing``), 'unchanged' (profile without features).
    """
    f = feats.select("card_id", F.col("ring_score").alias("_fs"), F.col("gnn_embedding").alias("_fe"),
                     F.lit(True).alias("_hasf"))
    c = cards.withColumn("_hasc", F.lit(True))
    j = c.join(f, "card_id", "full_outer")
    hasc, hasf = F.coalesce("_hasc", F.lit(False)), F.coalesce("_hasf", F.lit(False))
    status = (F.when(hasc & hasf, "patched").when(hasc, "unchanged")
              .when(F.lit(create_missing), "created").otherwise("skipped"))
    j = j.withColumn("status", status)
    created = F.col("status") == "created"
    skipped = F.col("status") == "skipped"

    def field(name: str, dtype: str) -> Column:
        base = F.when(created, F.lit(CARD_DEFAULTS[name])).otherwise(F.col(name))
        return F.when(skipped, F.lit(None)).otherwise(base).cast(dtype).alias(name)

    graph_score = F.when(F.col("status").isin("patched", "created"), F.col("_fs")).when(
        F.col("status") == "unchanged", F.col("ring_score"))
    graph_emb = F.when(F.col("status").isin("patched", "created"), F.col("_fe")).when(
        F.col("status") == "unchanged", F.col("gnn_embedding"))
    return j.select("card_id", "status", graph_score.alias("ring_score"),
                    graph_emb.cast("array<double>").alias("gnn_embedding"),
                    field("risk_tier", "int"), field("is_blocked", "boolean"), field("customer_segment", "string"),
                    field("card_age_days", "int"), field("card_brand", "string"))
