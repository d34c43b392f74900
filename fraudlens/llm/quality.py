"""Quality scores from a generalised additive model with pairwise interactions.

Boosting goes round the features in turn and fits one shallow tree on a single feature (later:
on a pair) to what is still unexplained. Trees on the same feature add up to one lookup table over its
bins, so the model is a handful of tables and a score is a sum of looked-up values.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.corpus import in_test_fold, read, small_batches

#: Most labelled documents of each class that the model learns from.
TRAINING_DOCS = 10_000
BINS, PAIR_BINS, PAIRS = 64, 12, 10
ROUNDS, PAIR_ROUNDS, RATE = 200, 60, 0.08
#: A document is good from this score on.
GOOD = 0.7

FEATURES = ("log_bytes", "upper_share", "lower_share", "digit_share", "space_share", "newline_share",
            "sentence_end_share", "comma_share", "symbol_share", "non_ascii_share", "control_share", "word_length",
            "distinct_words", "words_with_symbols", "repeated_lines", "words_per_sentence", "most_frequent_word")

_CLASSES = ("upper", "lower", "digit", "space", "newline", "end", "comma", "symbol", "non_ascii", "control")


def _byte_classes() -> np.ndarray:
    out = np.full(256, _CLASSES.index("symbol"))
    out[:32] = out[127] = _CLASSES.index("control")
    out[128:] = _CLASSES.index("non_ascii")
    for name, members in {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": b" \t",
                          "newline": b"\n\r", "end": b".!?", "comma": b",;:'-"}.items():
        out[list(members)] = _CLASSES.index(name)
    return out


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per whole text. Null counts as empty, whose features are all 0."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(r) for r in raw])
    classes = _byte_classes()[np.frombuffer(b"".join(raw), np.uint8)] + np.repeat(np.arange(len(raw)) * len(_CLASSES), sizes)
    counts = np.bincount(classes, minlength=len(raw) * len(_CLASSES)).reshape(len(raw), -1)
    share = counts / np.maximum(sizes, 1)[:, None]
    out = np.zeros((len(raw), len(FEATURES)))
    out[:, 0] = np.log1p(sizes)
    out[:, 1:11] = share[:, [_CLASSES.index(c) for c in ("upper", "lower", "digit", "space", "newline", "end", "comma",
                                                          "symbol", "non_ascii", "control")]]
    for n, text in enumerate(texts):
        words = (text or "").split()
        if not words:
            continue
        different = Counter(words)
        lines = [x for x in text.split("\n") if x.strip()]
        sample = sum(not w.strip(".,;:!?").isalnum() for w in different)
        out[n, 11:] = (len(text) / len(words), len(different) / len(words), sample / len(different),
                       1 - len(set(lines)) / max(len(lines), 1),
                       len(words) / (1 + counts[n, _CLASSES.index("end")]),
                       max(different.values()) / len(words))
    return out


@dataclass
class AdditiveModel:
    """Edges of the bins and a table per feature; coarser edges and a two-way table per pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for n, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, n], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[a], features[:, a], side="right"),
                           np.searchsorted(self.pair_edges[b], features[:, b], side="right")]
        return 1 / (1 + np.exp(-total))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two (0: no cut is better than none)."""
    g, w = np.cumsum(gradient), np.cumsum(weight) + 1.0
    gain = g[:-1] ** 2 / w[:-1] + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1.0)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of a tree of depth two over a feature's bins: one cut, then one in each part."""
    out = np.zeros(len(gradient))
    _, first = _best_cut(gradient, weight)
    for start, end in ((0, first), (first, len(gradient))):
        cut = start + (_best_cut(gradient[start:end], weight[start:end])[1] if end - start > 1 else 0)
        for a, b in ((start, cut), (cut, end)):
            out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1.0)
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree over the cells of two features: a cut of the first, then of the second in each part."""
    out, gain = np.zeros(gradient.shape), 0.0
    _, first = _best_cut(gradient.sum(1), weight.sum(1))
    for rows in (slice(0, first), slice(first, None)):
        g, w = gradient[rows].sum(0), weight[rows].sum(0)
        more, cut = _best_cut(g, w)
        gain += more
        out[rows, :cut] = g[:cut].sum() / (w[:cut].sum() + 1.0)
        out[rows, cut:] = g[cut:].sum() / (w[cut:].sum() + 1.0)
    return gain, out


def fit_additive(features: np.ndarray, label: np.ndarray, weight: np.ndarray) -> AdditiveModel:
    """Fit the tables to labels 0 and 1. One class alone gives a constant score."""
    share = np.clip(np.average(label, weights=weight), 1e-3, 1 - 1e-3)

    def quantiles(bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in features.T]

    model = AdditiveModel(float(np.log(share / (1 - share))), quantiles(BINS), [], quantiles(PAIR_BINS))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    at = [np.searchsorted(e, x, side="right") for e, x in zip(model.edges, features.T)]
    total = np.full(len(label), model.base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return weight * (label - p), weight * p * (1 - p)

    for _ in range(ROUNDS):
        for n, bins in enumerate(at):
            if len(model.tables[n]) < 2:
                continue
            g, w = unexplained()
            step = RATE * _shallow_tree(np.bincount(bins, g, len(model.tables[n])), np.bincount(bins, w, len(model.tables[n])))
            model.tables[n] += step
            total += step[bins]

    coarse = [np.searchsorted(e, x, side="right") for e, x in zip(model.pair_edges, features.T)]
    shape = [len(e) + 1 for e in model.pair_edges]

    def cells(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        g, w = unexplained()
        cell = coarse[a] * shape[b] + coarse[b]
        return (np.bincount(cell, g, shape[a] * shape[b]).reshape(shape[a], shape[b]),
                np.bincount(cell, w, shape[a] * shape[b]).reshape(shape[a], shape[b]))

    able = [n for n, size in enumerate(shape) if size > 1]
    chosen = sorted(combinations(able, 2), key=lambda p: -_pair_tree(*cells(*p))[0])[:PAIRS]
    model.pairs = {p: np.zeros((shape[p[0]], shape[p[1]])) for p in chosen}
    for _ in range(PAIR_ROUNDS):
        for a, b in chosen:
            step = RATE * _pair_tree(*cells(a, b))[1]
            model.pairs[a, b] += step
            total += step[coarse[a], coarse[b]]
    return model


def fit(docs: DataFrame, labels: DataFrame, docs_per_class: int = TRAINING_DOCS) -> AdditiveModel:
    """Learn ``labels.quality`` from the texts of ``docs``.

    At most about ``docs_per_class`` labelled documents of each class are used, by a hash of
    their id; weights restore the classes' true shares. Labels other than 0 and 1, null ids and
    null texts are left out. The features of this bounded sample are fitted on the driver.
    """
    small_batches(docs.sparkSession, megabytes=1)
    labels = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    sizes = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if not sizes:
        raise ValueError("no document has a quality label")
    share = {q: min(1.0, docs_per_class / n) for q, n in sizes.items()}
    kept = F.when(F.col("quality") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < kept * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_features(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(values))], ["quality", "features"])

    # The sample's size is bounded above, so it may be broadcast to the scan of the texts.
    found = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(sample), "doc_id")
             .select("quality", "text").mapInArrow(run, "quality int, features array<double>").toPandas())
    if found.empty:
        raise ValueError("no labelled document has a text")
    label = found["quality"].to_numpy(float)
    return fit_additive(np.stack(found["features"]), label, np.where(label == 1, 1 / share.get(1, 1.0), 1 / share.get(0, 1.0)))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1: how likely the whole ``text`` is good.

    Null and empty texts are scored like any other, from features that are all 0. An existing
    column of that name is replaced; all other columns and all rows stay.
    """
    small_batches(docs.sparkSession, megabytes=1)

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts.to_pylist())))

    return docs.withColumn("quality_score", predict.asNondeterministic()("text"))


def fit_training_fold(spark: SparkSession, root: str) -> AdditiveModel:
    training = ~in_test_fold(F.col("doc_id"))
    return fit(read(spark, root, "documents").where(training), read(spark, root, "labels").where(training))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels of the training fold."""
    scored = score(read(spark, root, "documents").select("doc_id", "text"), fit_training_fold(spark, root))
    return scored.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The documents that score as good, with the columns they came with."""
    return score(docs, model).where(F.col("quality_score") >= GOOD).select(docs.columns)
