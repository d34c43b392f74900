"""Spelling variants against a version that tries every single edit."""

from __future__ import annotations

from collections import Counter

from fraudlens.llm import spelling


def by_trying_edits(counts: dict[str, int]) -> dict[str, tuple]:
    letters = {x for w in counts for x in w}
    form, near = {}, {}
    for word, n in counts.items():
        shorter = {word[:i] + word[i + 1:] for i in range(len(word))}
        replaced = {word[:i] + x + word[i + 1:] for i in range(len(word)) for x in letters}
        longer = {word[:i] + x + word[i:] for i in range(len(word) + 1) for x in letters}
        found = {w for w in shorter | replaced | longer if w in counts and w != word}
        near[word] = len(found)
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= spelling.RATIO * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, near[w], counts.get(form[w])) for w, n in counts.items()}


def test_variants_are_those_of_all_single_edits(spark):
    # Made up: runs of one letter, chains of ever more frequent forms, ties, and letters outside ASCII.
    counts = {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaab": 625, "banana": 30, "bananas": 6, "bnanana": 6, "banane": 30,
              "canana": 5, "lettér": 5, "letter": 40, "lettßr": 40, "alone÷": 7, "×alone": 7, "zzzzzzzzzzzz": 5}
    rare = {"bananb": 4, "short": 50, "": 9}
    rows = [(w, n) for w, n in (counts | rare).items() for _ in range(n)] + [(None, 1)] * 9
    words = spark.createDataFrame(rows, "word string, n int")
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(words).collect()}
    assert got == by_trying_edits(counts)
    assert got["aaaaaa"][1] == "aaaaaab"


def test_words_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Ab cÀD-é×x 7q", "x"), (2, None, "x"), (3, "", "x"), (None, "long " * 30_000, "x")],
                                 "doc_id long, text string, word string")
    words = spelling.words_of(docs).collect()
    assert Counter((r["doc_id"], r["word"]) for r in words) == {(1, "ab"): 1, (1, "cÀd"): 1, (1, "é×x"): 1, (1, "q"): 1, (None, "long"): 30_000}


def test_no_words(spark):
    words = spark.createDataFrame([], "word string")
    assert spelling.group_variants(words).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling.group_variants(words).count() == 0
