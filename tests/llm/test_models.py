"""Language and quality models: held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm import language, quality


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_language_of_held_out_documents(spark, tables):
    found = language.document_languages(spark, tables).where("held_out")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_unseen_words_fall_back_to_ngrams(spark):
    rows = [(n, "the thing that thinks", "en") for n in range(5)] + [(9, "que quiero querer", "es"), (10, "words", None), (11, None, "xx")]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["en", "es"]
    texts = ["thinker", "quieres", "", None, " 12 !? ", "щ", "The the QUE", "que " * 50_000]
    docs = spark.createDataFrame([(n, t, "old") for n, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    found = [(r["lang_pred"], r["lang_score"]) for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert [name for name, _ in found] == ["en", "es", "und", "und", "und", "en", "en", "es"]
    assert all(score == 0 if name == "und" else 0.5 <= score <= 1 for name, score in found)
    assert language.identify(docs.limit(0), model).count() == 0


def test_every_language_is_learned(spark):
    # Made up: 250 languages with two words of their own each.
    rows = [(250 * copy + n, f"w{chr(0x4E00 + n)}x q{chr(0x4E00 + n)}", f"l{n:03}") for n in range(250) for copy in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs)).where("lang = lang_pred").count()
    assert found == len(rows)


def test_number_signs_are_no_letters_and_nothing_learned_tells_nothing(spark):
    docs = spark.createDataFrame([(0, "½ ² ①", "kept"), (1, "the thing", "kept"), (3, "a thing", "kept")], "doc_id long, text string, lang_pred string")
    model = language.fit(docs.withColumn("lang", F.lit("en")))
    assert [r["lang_pred"] for r in language.identify(docs, model).orderBy("doc_id").collect()] == ["und", "en", "en"]
    labelled = docs.withColumn("lang", F.lit("en"))
    assert {r["lang_pred"] for r in language.identify(docs, language.fit(labelled.limit(0))).collect()} == {"und"}
    assert language.keep_identified(labelled.limit(0)).count() == 0
    kept = language.keep_identified(labelled)
    assert {r["lang_pred"] for r in kept.collect()} == {"kept"}


def test_texts_in_unlearned_letters_go_and_short_ones_stay(spark):
    rows = [(n, "the thing that thinks", "en") for n in range(40)] + [(50 + n, "que quiero querer", "es") for n in range(20)]
    odd = {100: "привет " * 100, 101: "привет", 102: "γειά σου the", 103: "thing", 104: "quiet", 105: "que, привет: quiero querer"}
    docs = spark.createDataFrame(rows + [(n, t, None) for n, t in odd.items()], "doc_id long, text string, lang string")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {n for n, *_ in rows} | {103, 104, 105}


def test_language_needs_labels(spark):
    with pytest.raises(ValueError):
        language.fit(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"))


def test_quality_of_held_out_documents(spark, tables):
    found = quality.document_quality(spark, tables).where("held_out")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = found.join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_pair_tables_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    label = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive(features[:3000], label[:3000], np.ones(3000))
    accuracy = lambda m: np.mean((m.score(features[3000:]) > 0.5) == label[3000:])
    assert accuracy(model) > accuracy(quality.AdditiveModel(model.base, model.edges, model.tables)) + 0.25


def test_the_most_frequent_word_may_start_late():
    late = " ".join([*(f"w{n}" for n in range(60)), *["again"] * 40])
    features = quality.text_features([late, late[::-1]])
    assert features[:, quality.FEATURES.index("most_frequent_word")].tolist() == [0.4, 0.4]


def test_quality_scores_odd_rows(spark):
    texts = ["", None, "fine words here.", "x" * 200_000, "fine words here."]
    features = quality.text_features(texts)
    assert (features[0] == 0).all() and (features[1] == 0).all() and np.isfinite(features).all()
    model = quality.fit_additive(features, np.array([0, 0, 1, 0, 1.0]), np.ones(5))
    docs = spark.createDataFrame([(n, t, 5) for n, t in enumerate(texts)], "doc_id long, text string, quality_score int")
    scores = [r["quality_score"] for r in quality.score(docs, model).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] and scores[2] == scores[4] and all(0 <= s <= 1 for s in scores)
    assert quality.score(docs.limit(0), model).count() == 0
