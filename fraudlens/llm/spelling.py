"""Spelling variants: words one edited letter apart, found in the sorted rotations of all words.

Each word is closed by a terminator and rotated, so that any letter can come last. Two words
that differ in one letter share the rotation that starts behind it, up to that last letter. If the letter
is missing in one of them, this shared part is a whole rotation of the shorter word. Sorted by the shared
part, near words therefore stand together, and no group is larger than the alphabet allows.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage, fresh_path

#: Runs of Latin letters, once A to Z are lower-cased.
WORD = r"[a-z\x{C0}-\x{FF}]+"
#: Closes a word before it is rotated. It can't be part of a word.
TERMINATOR = "\0"
#: Words this short or this rare are left out, and a form is at least so many times as frequent as its variant.
LEAST_LETTERS, LEAST_COUNT, RATIO = 6, 5, 5


def words_of(docs: DataFrame) -> DataFrame:
    """Every word of every whole ``text``, as ``doc_id`` and ``word``; a null text has none.

    Only A to Z are lower-cased. Other columns are not read.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))


def _near_words(counts: DataFrame) -> DataFrame:
    """For each word and each of its rotations with company: how many near words, and the most frequent one."""
    letters = F.char_length("word")
    # Behind letter i: the rest of the word, the terminator and what comes before the letter.
    without = F.transform(F.sequence(F.lit(0), letters - 1), lambda i: F.struct(
        F.concat(F.substring(F.col("word"), i + 2, letters), F.lit(TERMINATOR), F.substring(F.col("word"), F.lit(1), i)).alias("shared"),
        F.lit(1).alias("longer"),
        # A letter that repeats the one before it is the same deletion again.
        (F.substring(F.col("word"), i, F.lit(1)) != F.substring(F.col("word"), i + 1, F.lit(1))).__or__(i == 0).cast("int").alias("deletes")))
    whole = F.transform(F.sequence(F.lit(0), letters), lambda i: F.struct(
        F.concat(F.substring(F.col("word"), i + 1, letters), F.lit(TERMINATOR), F.substring(F.col("word"), F.lit(1), i)).alias("shared"),
        F.lit(0).alias("longer"), F.lit(0).alias("deletes")))
    rotations = counts.select("word", "n", F.inline(F.concat(without, whole)))
    group = Window.partitionBy("shared")
    ranked = group.orderBy(F.desc("n"), "word")
    candidate = F.struct((-F.col("n")).alias("minus_n"), F.col("word"))
    return (rotations
            .withColumns({"place": F.row_number().over(ranked), "first": F.first(candidate).over(ranked),
                          "second": F.lead(candidate).over(ranked), "members": F.count("*").over(group),
                          "longest": F.sum("longer").over(group), "deletions": F.sum("deletes").over(group)})
            .where("members > 1")
            .select("word", "n", F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first")).alias("best"),
                    F.when(F.col("longer") == 0, F.col("deletions"))
                    .otherwise(F.col("longest") - 1 + F.col("deletes") * (F.col("members") - F.col("longest"))).alias("near")))


def group_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """The frequent words of a column ``word``, one row per occurrence, each with the word it is a variant of.

    Words are near if one inserted, deleted or replaced code point turns one into the other. ``form`` is the
    most frequent near word (of equals, the first in code-point order) if it occurs at least ``ratio`` times as often,
    else null. ``root`` is where the chain of forms ends, the word itself if it has none. ``n``, ``n_near`` and
    ``form_n`` count the word, its near words and its form. Null words are left out, as are words with
    fewer than ``least_letters`` letters or ``least_count`` occurrences. No words give no rows.
    Other columns are not read.
    """
    spark = words.sparkSession
    path = fresh_path(spark, "word-counts")
    (words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
     .where(F.col("n") >= least_count).write.parquet(path))
    counts = spark.read.parquet(path)
    alone = counts.select("word", "n", F.lit(None).cast("struct<minus_n:bigint,word:string>").alias("best"), F.lit(0).cast("long").alias("near"))
    best_n = -F.col("best.minus_n")
    near = (alone.union(_near_words(counts)).groupBy("word")
            .agg(F.first("n").alias("n"), F.min("best").alias("best"), F.sum("near").alias("n_near"))
            .withColumn("has_form", F.coalesce(best_n >= ratio * F.col("n"), F.lit(False)))
            .select("word", "n", "n_near", F.when(F.col("has_form"), F.col("best.word")).alias("form"),
                    F.when(F.col("has_form"), best_n).alias("form_n")))
    path = fresh_path(spark, "word-forms")
    near.write.parquet(path)
    near = spark.read.parquet(path)
    return (near.join(_roots(near.where("form is not null").select("word", "form")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's forms to the last one. Each step doubles the distance covered."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = cut_lineage(reached.join(onward, "root", "left")
                              .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")
