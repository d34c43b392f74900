"""The fit by ranges of scores equals a fit over all scores at once."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from fraudlens.operators import calibration
from fraudlens.plans import learning


def whole_fit(pairs):
    data = pairs.select("tx_id", "score", F.col("is_fraud").cast("double").alias("label"))
    fit = IsotonicRegression(featuresCol="score", labelCol="label").fit(data)
    return {r["tx_id"]: r["prediction"] for r in fit.transform(data).collect()}


@pytest.mark.parametrize("levels", [5, 400, 10**6])
def test_equals_a_fit_over_all_scores(spark, levels):
    draw = random.Random(levels)
    rows = [(str(i), s := draw.randrange(levels) / levels, int(draw.random() < s * s)) for i in range(4000)]
    pairs = spark.createDataFrame([*rows, *[(f"same{i}", 0.5, i % 2) for i in range(2000)]], "tx_id string, score double, is_fraud long")
    got = calibration.calibrate_scores(pairs).collect()
    assert {r["tx_id"]: r["probability"] for r in got} == pytest.approx(whole_fit(pairs), abs=1e-12)
    ordered = [r["probability"] for r in sorted(got, key=lambda r: r["score"])]
    assert ordered == sorted(ordered)


def test_no_pairs_give_no_rows(spark):
    assert calibration.calibrate_scores(spark.createDataFrame([], "tx_id string, score double, is_fraud long")).isEmpty()


def test_recorded_scores_keep_the_fraud_rate(spark, data_dir):
    out = learning.calibrate_scores(spark, os.path.join(data_dir, "odd"))
    means = out.agg(F.avg("probability").alias("p"), F.avg("is_fraud").alias("f")).first()
    assert means["p"] == pytest.approx(means["f"], abs=1e-12)
