"""Near-copy groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from fraudlens.llm import near_copies
from fraudlens.llm.shingles import shingle_sets


def word_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset({tuple(words)} if 0 < len(words) < 5 else {tuple(words[n:n + 5]) for n in range(len(words) - 4)})


def all_pairs(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    sets = [word_set(t) if n is not None else frozenset() for n, t in rows]
    parent = list(range(len(rows)))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            same = len(sets[a] & sets[b])
            if same and 100 * same >= 75 * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    first: dict[int, int] = {}
    for n, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            first[root(n)] = min(first.get(root(n), doc_id), doc_id)
    return [(doc_id, len(word_set(t)), None if doc_id is None else first[root(n)]) for n, (doc_id, t) in enumerate(rows)]


def sample() -> list[tuple[int | None, str | None]]:
    """Made-up texts: a large group of near copies, chains of edits, a passage that many share, and odd rows."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(3000)]
    base, passage = rng.choices(words, k=120), rng.choices(words, k=60)
    texts: list[str | None] = []
    for _ in range(90):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    chain = rng.choices(words, k=100)
    for n in range(12):
        chain = chain[3:] + rng.choices(words, k=3)
        texts.append(" ".join(chain))
    texts += [" ".join(passage + rng.choices(words, k=rng.randint(5, 60))) for _ in range(80)]
    texts += [None, "", "  \n", "one", "One ", "one two three four", "one two three four five", "ONE two  three\nfour FIVE", texts[0], "z " * 30_000]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[3]), (3, texts[3])]


def test_components_match_all_pairs(spark):
    rows = sample()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, near_copies.near_copies(docs).collect())) == sorted(map(key, all_pairs(rows)))


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(4, "a b c d e f", "x"), (2, "a b c d e f", "y"), (7, None, "z"), (8, "other", "z")],
                                 "doc_id long, text string, source string")
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 7, 8]


def test_no_documents(spark):
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hashed_sets_intersect_like_word_sets():
    texts = [t for _, t in sample()]
    hashed, exact = shingle_sets(texts), [word_set(t) for t in texts]
    for a in range(0, len(texts), 7):
        for b in range(len(texts)):
            assert len(set(hashed[a].tolist()) & set(hashed[b].tolist())) == len(exact[a] & exact[b])
