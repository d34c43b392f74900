"""Token ids, token files and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from fraudlens.llm import byte_pairs, packing, token_files
from fraudlens.llm.token_cache import BYTE_LEVEL_PATTERN, library_cache

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, BYTES, WORDS = (os.path.join(FOLDER, f) for f in ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"))

#: Made up: white space in every position, runs, symbols, control strings of vocabularies.
TEXTS = ["", None, " ", "a ", " a", "a  b", "a   b", "a  ", "foo\n \nbar", "foo \nbar", "x\n\n y", "　 a  　 b", "İSTANBUL ΣΑΣ <|endoftext|> x",
         "a\x1c \x1c b", "it's  'S don't", "12 345 \n\n", "😀 👩‍👩‍👧 x", "a" * 3000, " " * 700, "ab" * 400, "日本語テスト" * 30,
         "The same sentence. The same sentence! The same sentence?", "The same sentence. The same sentence! The same sentence?"]


def library_ids(path: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(n, t, "kept") for n, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_cache_gives_the_library_ids(path):
    cache = library_cache(path)
    for _ in range(2):  # the second time from memory
        assert [np.frombuffer(x, "<u4").tolist() for x in cache.ids(pa.array(TEXTS))] == library_ids(path)


def test_byte_pairs_match_tiktoken_and_decode(spark, docs):
    codec = byte_pairs.BytePairs(RANKS)
    reference = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).orderBy("doc_id").collect()
    for text, row in zip(TEXTS, rows):
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == reference.encode_ordinary(text or "")
        assert bytes(row["decoded"]).decode() == (text or "")
    assert byte_pairs.encode(docs.limit(0), RANKS).count() == 0


def test_code_lengths_are_complete_limited_and_optimal():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 0, 21, 34])
    free = token_files.code_lengths(counts)
    assert (counts * free).sum() == 88 + 54 + 33 + 20 + 12 + 7 + 4 + 2  # the sums that Huffman's merges make
    short = token_files.code_lengths(counts, 4)
    for lengths in (free, short):
        used = lengths[counts > 0].astype(float)
        assert (lengths[counts == 0] == 0).all() and (0.5 ** used).sum() == 1
    assert short.max() == 4
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(17, int), 4)


def test_token_files_give_back_every_id_in_order(spark, docs, scratch):
    token_files.write_tokens(docs.union(docs.limit(1)), f"{scratch}/tokens", WORDS)
    rows = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert len(rows) == len(TEXTS) + 1
    want, start = library_ids(WORDS), 0
    for row in rows:
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == want[row["doc_id"]] + [1] and len(ids) == row["n_tokens"]
        assert row["start"] == start
        start += len(ids)
    assert [r["doc_id"] for r in rows] == sorted(r["doc_id"] for r in rows)


def test_token_files_of_nothing(spark, docs, scratch):
    token_files.write_tokens(docs.limit(0), f"{scratch}/none", WORDS)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_packing_places_each_token_once(spark, docs):
    window = 64
    pieces = packing.pack(docs, BYTES, window).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["token_ids"], "<u4").tolist()
        by_doc[p["doc_id"]][p["start"]] = ids
        by_sequence[p["sequence_id"]].append((p["offset"], len(ids)))
    for n, ids in enumerate(library_ids(BYTES)):
        assert [x for start in sorted(by_doc[n]) for x in by_doc[n][start]] == ids + [1]
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
    assert packing.pack(docs.limit(0), BYTES).count() == 0


def test_cuts_cost_least():
    """Against all ways to cut a short stream."""
    rng = np.random.default_rng(3)
    for _ in range(50):
        at = [0, *np.cumsum(rng.integers(1, 6, 9)).tolist()]
        penalty, window = [0, *rng.integers(0, 4, 9).tolist()], 8
        cuts = packing.choose_cuts(at, penalty, window)

        def cost(chosen: list[int]) -> int:
            places = [0, *chosen]
            gaps = np.diff(places)
            return int((window - gaps).sum() + sum(penalty[at.index(c)] for c in chosen)) if (gaps <= window).all() else 10 ** 6

        ways = [[at[n + 1] for n in range(9) if bits >> n & 1] for bits in range(512)]
        assert cost(cuts) == min(cost(w) for w in ways if at[-1] - (w[-1] if w else 0) < window)


def test_byte_pairs_look_up_ids_in_arrays():
    codec = byte_pairs.BytePairs(RANKS)
    ids = np.array([300, 7, 300, max(codec.tokens)], "<u4")
    assert codec.decimals(ids) == ",".join(map(str, ids.tolist()))
    assert codec.decode(ids) == b"".join(codec.tokens[i] for i in ids.tolist())
    assert codec.decimals(ids[:0]) == "" and codec.decode(ids[:0]) == b""
