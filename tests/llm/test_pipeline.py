"""The corpus stages one after another, on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_hand_on_documents_and_pack_the_rest(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    given = docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = [docs.count()]
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        if n < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == given.columns
            sizes.append(docs.count())
            assert docs.where("text is null").isEmpty()
    # Texts without letters, bad ones and copies go; personal data goes without its document.
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > sizes[0] / 2
    assert spark.read.parquet(f"{scratch}/3").where(r"text rlike '[a-z0-9]@[a-z0-9]+[.]example'").isEmpty()
    assert docs.select("doc_id").distinct().count() == spark.read.parquet(f"{scratch}/3").select("doc_id").distinct().count()
