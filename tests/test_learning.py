"""The stacked fraud model: held-out quality well above the base rate, and a saved model
that scores the same after loading twice."""

from __future__ import annotations

import os

from tests.compare import spark_rows

from fraudlens import config
from fraudlens.plans import learning


def test_trained_model_beats_the_base_rate_and_reloads_identically(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    report = learning.train_fraud_model(spark, root).first()
    assert report["n"] > 0 and report["positives"] > 0
    base_rate = report["positives"] / report["n"]
    assert report["roc_auc"] > 0.7
    assert report["average_precision"] > 5 * base_rate
    first = learning.score_with_model(spark, root, path=report["model_path"])
    second = learning.score_with_model(spark, root, path=report["model_path"])
    assert spark_rows(first) == spark_rows(second)
    assert first.where("probability < 0 or probability > 1 or probability is null").count() == 0
