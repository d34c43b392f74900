"""Repaired conversations against a search over all sequences of edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from fraudlens.llm import turn_repair

SCHEMA = "conv_id long, turn int, role string, text string, edit string"
VISIBLE = " \t\n\x0b\x0c\r"


def cheapest(turns: list[tuple]) -> tuple:
    """Cost, letters and result of the best edits, by searching in the order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(VISIBLE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, n, last, result = heapq.heappop(queue)
        if n == len(turns) and last in ("", "a"):
            return cost, letters, result
        if (n, last) in done:
            continue
        done.add((n, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, letters + "I", n, due[0], (*result, (due, ""))))
        if n < len(turns):
            _, role, text = turns[n]
            heapq.heappush(queue, (cost + 2, letters + "D", n + 1, last, result))
            if faults[n] in ("", "truncated"):
                extra = 5 if faults[n] else 0
                if role[:1] == due[0] or (role[:1] == "s" and last == ""):
                    heapq.heappush(queue, (cost + extra, letters + "K", n + 1, role[0], (*result, (role, text))))
                heapq.heappush(queue, (cost + 1 + extra, letters + "R", n + 1, due[0], (*result, (due, text))))
    raise AssertionError("there is always a repair")


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(7)
    # Made up: turns with missing parts, foreign roles, repeated texts and texts that stop short.
    texts = ["Yes.", "No!", "Why", "", " \n", None, "Go on?", "é😀", "So. ", "a\x85"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = [(conv if conv else None, rng.choice([None, n, n, n, n + 2]), rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"t{n}.", "x")
            for conv in range(120) for n in range(rng.randrange(1, 14))]
    rows += [(1000, n, "assistant", f"{n}.", "x") for n in range(3000)]
    rows += [(1001, n, "user", "same", "x") for n in range(500)]
    given: dict = {}
    for conv, turn, role, text, _ in rows:
        given.setdefault(conv, []).append((turn, role or "", text or ""))
    got = {r["conv_id"]: r for r in turn_repair.summarise_repairs(turn_repair.repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert set(got) == set(given)
    for conv, turns in given.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, letters, result = cheapest(turns)
        numbers = {t[0] for t in turns} - {None}
        told = got[conv]
        assert (told["cost"], told["audit"]) == (cost, letters)
        assert told["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
        assert told["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert told["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_repaired_turns_come_whole(spark):
    rows = [(1, 0, "system", "Be brief.", "x"), (1, 1, "assistant", "Hi " * 100_000 + ".", "x"), (1, 2, "assistant", "Bye.", "x"), (1, 3, "user", "", "x")]
    turns = turn_repair.repair_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["edit"], r["role"], r["fault"]) for r in turns] == [
        ("K", "system", None), ("R", "user", None), ("K", "assistant", None), ("D", None, "blank")]
    assert turns[1]["text"] == rows[1][3] and turns[1]["given_role"] == "assistant"


def test_no_conversations(spark):
    nothing = turn_repair.repair_turns(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == 0 and turn_repair.summarise_repairs(nothing).count() == 0
