"""Model inputs and the promotion gate go over the payments no more often than needed."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudlens.operators import models
from fraudlens.plans import learning


def test_payments_are_joined_once_with_each_profile_table(spark, small, capsys):
    learning.model_inputs(spark, small).explain()
    plan = capsys.readouterr().out
    assert plan.count("Join ") == 2
    assert "device_fingerprint" not in plan.split("Window [row_number", 1)[0]


def test_inputs_are_derived_once_for_statistics_and_result(spark, small, capsys):
    learning.encode_features(spark, small).explain()
    assert "payment_requests" not in capsys.readouterr().out


def test_the_gate_scores_each_payment_once(spark):
    calls, n = spark.sparkContext.accumulator(0), 40

    @F.udf("double")
    def score(i: int) -> float:
        calls.add(1)
        return i / 40

    rows = spark.range(n).select(F.col("id").alias("transaction_id"), (F.col("id") > 30).cast("long").alias("is_fraud"), F.lit("SE").alias("country"))
    gate = models.promotion_gate(rows.withColumn("score", F.lit(0.1)), rows.select("transaction_id", score("transaction_id").alias("score"))).first()
    assert gate["n"] == n and gate["challenger_auc"] == 1.0
    assert calls.value == n
