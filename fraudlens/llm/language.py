"""Language identification by known words first, then by ever shorter character n-grams.

Each word adds its log frequency in every language. A word that no language's list holds is
scored by its n-grams of the greatest length that the model knows, so an unseen word still
tells something, and one of unknown letters tells nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.corpus import in_test_fold, read, small_batches

#: Prediction for texts without any letter.
UNDETERMINED = "und"
#: Bounds of the model: documents learned from per language, words and n-grams of each length kept
#: per language, and the longest n-gram.
TRAINING_DOCS, WORDS, NGRAMS, LONGEST_NGRAM = 3000, 20_000, 5_000, 4
#: Scores of a model, which is a table of words and n-grams by languages. With very many languages, each keeps shorter lists.
CELLS = 32_000_000
#: Chunks of text whose scores a worker remembers.
_REMEMBERED = 300_000

_LETTERS = regex.compile(r"\p{L}+").findall


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray  # log share of each language
    words: dict[str, int]  # row of each known word in ``scores``
    ngrams: dict[str, int]
    scores: np.ndarray  # log frequency of each word or n-gram in each language

    def word(self, word: str) -> np.ndarray:
        """Evidence of one lower-case word for each language."""
        if (row := self.words.get(word)) is not None:
            return self.scores[row]
        padded = f" {word} "
        for length in range(LONGEST_NGRAM, 0, -1):
            rows = [r for n in range(len(padded) - length + 1)
                    if (r := self.ngrams.get(padded[n:n + length])) is not None]
            if rows:
                return self.scores[rows].mean(0)
        return np.zeros(len(self.languages), np.float32)

    def predictor(self) -> Callable[[list[str | None]], tuple[list[str], list[float], list[float]]]:
        """A function from texts to languages, scores and shares of known letters that remembers what it has scored."""
        rows: dict[str, int] = {}
        evidence = np.zeros((1024, len(self.languages) + 2), np.float32)

        def add(chunk: str) -> None:
            """Evidence of the text between two white spaces; the last columns count its known letters and all its letters."""
            nonlocal evidence
            row = len(rows)
            if row == len(evidence):
                evidence = np.concatenate([evidence, np.zeros_like(evidence)])
            words = _LETTERS(chunk.lower())
            evidence[row, :-2] = sum(map(self.word, words), np.zeros(len(self.languages), np.float32))
            evidence[row, -2:] = sum(letter in self.ngrams for word in words for letter in word), sum(map(len, words))
            rows[chunk] = row

        def predict(texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
            names, scores, known = [], [], []
            for text in texts:
                chunks = (text or "").split()
                if len(rows) > _REMEMBERED:
                    rows.clear()
                for chunk in set(chunks).difference(rows):
                    add(chunk)
                total = evidence[list(map(rows.__getitem__, chunks))].sum(0, dtype=np.float64)
                known.append(float(total[-2] / max(total[-1], 1)))
                if not total[-1] or not self.languages:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                log_odds = total[:-2] + self.prior
                odds = np.exp(log_odds - log_odds.max())
                best = int(odds.argmax())
                names.append(self.languages[best])
                scores.append(float(odds[best] / odds.sum()))
            return names, scores, known

        return predict


def fit(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of at most about ``docs_per_language`` documents per language.

    Rows without text or language are left out; a table with no others raises ``ValueError``. A model of an empty table knows no
    language and calls all texts ``und``.
    The sample is taken by a hash of ``doc_id``. Word and n-gram counts are aggregated in Spark; only the kept lists reach the driver.
    """
    given = labelled
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not sizes:
        if not given.isEmpty():
            raise ValueError("no document has both a text and a language")
        return LanguageModel([], np.zeros(0), {}, {}, np.zeros((0, 0), np.float32))
    languages = [r["lang"] for r in sizes]
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, docs_per_language / r["count"]))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
             .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST_NGRAM)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1))), lambda at: F.substring(padded, at, size))))
    # The blank alone is no letter and stands in every word, so it tells nothing.
    ngrams = (words.select("lang", "n", F.explode(grams).alias("word")).where(F.col("word") != " ").groupBy("lang", "word").agg(F.sum("n").alias("n")))

    def top(counts: DataFrame, kind: str, keep: int, *by: str) -> DataFrame:
        group = Window.partitionBy("lang", *by)
        ranked = (counts.withColumn("size", F.length("word")).withColumn("total", F.sum("n").over(group))
                  .withColumn("place", F.row_number().over(group.orderBy(F.desc("n"), "word"))))
        return ranked.where(F.col("place") <= keep).select(F.lit(kind).alias("kind"), "lang", "word", "n", "total")

    room = max(CELLS // len(languages) ** 2, 2 * LONGEST_NGRAM)
    rows = (top(words, "word", min(WORDS, room // 2))
            .union(top(ngrams, "ngram", min(NGRAMS, room // (2 * LONGEST_NGRAM)), "size")).toPandas())
    column = {name: n for n, name in enumerate(languages)}
    known: dict[str, dict[str, int]] = {"word": {}, "ngram": {}}
    for kind, word in zip(rows["kind"], rows["word"]):
        known[kind].setdefault(word, len(known["word"]) + len(known["ngram"]))
    at = np.array([known[k][w] for k, w in zip(rows["kind"], rows["word"])], np.int64)
    language = rows["lang"].map(column).to_numpy(np.int64)
    # A word missing from a language's list counts as seen half a time there.
    most = max(rows["total"].max(), 1) if len(rows) else 1
    scores = np.full((len(known["word"]) + len(known["ngram"]), len(languages)), np.log(0.5 / most), np.float32)
    scores[at, language] = np.log(rows["n"].to_numpy(float) / rows["total"].to_numpy(float))
    prior = np.log(np.array([r["count"] for r in sizes], float) / sum(r["count"] for r in sizes))
    return LanguageModel(languages, prior, known["word"], known["ngram"], scores)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score``, the posterior probability of that language, and ``lang_known``,
    the share of the text's letters that the model has learned.

    Every whole ``text`` is scored. A text that is null or has no letter gives ``und``, 0 and 0. One whose
    letters the model doesn't know gives the most frequent language. Equal scores go to the
    more frequent language. Existing columns of these names are replaced; all others and all rows stay.
    """
    small_batches(docs.sparkSession, megabytes=1)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the constants above

    @F.arrow_udf("struct<lang_pred: string, lang_score: double, lang_known: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = shared.value.predictor()
        for texts in batches:
            names, scores, known = predictor(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(known, pa.float64())], ["lang_pred", "lang_score", "lang_known"])

    found = docs.withColumn("_language", predict.asNondeterministic()("text"))
    return found.withColumns({name: F.col(f"_language.{name}") for name in ("lang_pred", "lang_score", "lang_known")}).drop("_language")


def fit_training_fold(docs: DataFrame) -> LanguageModel:
    return fit(docs.where(~in_test_fold(F.col("doc_id"))))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the documents of the training fold."""
    docs = read(spark, root, "documents")
    found = identify(docs.select("doc_id", "text"), fit_training_fold(docs))
    return found.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def keep_identified(docs: DataFrame, least_score: float = 0.3, least_known: float = 0.5) -> DataFrame:
    """The documents whose language can be told, with the columns they came with.

    Some language always scores best, so texts mostly in letters that no language of ``docs`` uses are told by ``least_known``.
    """
    # Kept apart, so that a column named like a prediction stays what it was.
    found = identify(docs.select("text", F.struct("*").alias("document")), fit_training_fold(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= least_score)
                       & (F.col("lang_known") >= least_known)).select("document.*")
