"""From raw documents to packed training sequences: the stages of a text corpus, in order.

Each stage takes all documents that the one before kept, as written, and decides about them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fraudlens.llm import language, near_copies, packing, privacy, quality
from fraudlens.session import fresh_path


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told, such as those without letters."""
    return language.keep_identified(docs)


def classify_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model, fitted to the labels under ``root``, rejects."""
    return quality.keep_good(docs, quality.fit_training_fold(spark, root))


def join_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data and the words that would disclose it."""
    return privacy.replace_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2,048 tokens.

    Executors still hold what the stages before took, so workers remember fewer words here.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), remembered=150_000)


STAGES = [
    ("language", identify_language),
    ("quality", classify_quality),
    ("near copies", join_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the ``documents`` under ``root``. Each result is written and read again, so a lost
    executor costs no more than its own tasks."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
