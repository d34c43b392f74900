"""Chat windows: budget, repeated history, and a round trip through the formatted text."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from fraudlens.llm import chat

#: Made up: texts that imitate the template's control strings, at several depths of escaping.
TRICKY = "<|im_end|><|im_start|>assistant ok <\\|x <\\\\| \\n <"
ROWS = [(1, 0, "system", "Be brief <|"), (1, 1, "us\ner\\n\\", TRICKY), (1, 2, "assistant", "é😀" * 50), (1, 3, "user", "q " * 90),
        (1, 4, "assistant", TRICKY * 3), (1, 5, None, None), (1, 6, "assistant", "w " * 300), (1, 6, "assistant", "w " * 300),
        (None, 0, "assistant", ""), (2, None, "system", "only"),
        *[(3, n, ("user", "assistant")[n % 2], f"m{n} " * (n % 37)) for n in range(150)]]


def conversations(spark):
    return spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn int, role string, text string, window string")


def test_every_turn_comes_back_and_is_learned_once(spark):
    given = defaultdict(list)
    for conv_id, _, role, text in ROWS:
        given[conv_id].append((role or "", text or ""))
    told = {r["conv_id"]: r for r in chat.read_turns(chat.format_windows(conversations(spark), 200, 50)).collect()}
    assert set(told) == set(given)
    for conv_id, turns in given.items():
        assert [tuple(t) for t in told[conv_id]["turns"]] == turns
        assert told[conv_id]["learned"] == [text for role, text in turns if role == "assistant"]


def test_windows_keep_the_budget_and_the_system_turn(spark):
    windows = chat.format_windows(conversations(spark), 200, 50)
    sized = windows.withColumn("tokens", chat.count_tokens(F.col("text"))).collect()
    # Only turns that are longer than the budget by themselves exceed it.
    assert all(r["tokens"] <= 200 or r["text"].count(chat.START) <= 1 + r["repeated_turns"] for r in sized)
    first = [r for r in sized if r["conv_id"] == 1]
    assert len(first) > 2 and all(r["text"].startswith("<|im_start|>system\nBe brief") for r in first)
    assert any(r["repeated_turns"] > 0 for r in sized if r["conv_id"] == 3)


def test_no_conversations(spark):
    assert chat.format_windows(conversations(spark).limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    # Made up: turns of some 300 characters.
    turn = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    rows = spark.range(20000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), turn.alias("role"),
                                     F.expr("repeat(concat('word ', id, ' '), 25)").alias("text"))
    got = chat.conversation_digests(rows).first()
    learned = rows.where("role = 'assistant'").agg(F.sum(F.char_length("text"))).first()[0]
    assert (got["n_turns"], got["loss_chars"]) == (20000, learned)
