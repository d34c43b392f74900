"""Byte-level byte-pair encoding with a segment tree per pre-token, and decoding.

The leaves of the tree are the byte positions of a pre-token. Each holds the rank of the pair
of live tokens that starts there, and each inner node the smallest pair rank below it, the
leftmost one of equals. A merge takes the root's pair, joins the two tokens and updates the
leaves of the merged token and its live neighbours, so a pre-token of n bytes costs
O(n log n) even when it is one very long run.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.corpus import read, small_batches
from fraudlens.llm.token_cache import BYTE_LEVEL_PATTERN, ChunkCache

#: No pair starts here. Pair ranks stay below 2**31, so a rank and a position fit one integer.
_NONE = np.int64(1) << 62
#: Pre-tokens of at most this many bytes are merged side by side, one tree per row.
_SHORT = 32


class BytePairs:
    """Encoder and decoder for the ranks of ``path`` (lines of a base64 token and its rank)."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
        self.tokens = {r: t for t, r in self.ranks.items()}
        # By id, so that many are looked up in one step.
        self._bytes = np.full(max(self.tokens) + 1, None, object)
        for rank, token in self.tokens.items():
            self._bytes[rank] = token
        self._decimals = np.array([str(r) for r in range(len(self._bytes))], object)
        self._pieces = regex.compile(BYTE_LEVEL_PATTERN).findall
        self._pairs = {self.ranks[t[:n]] << 32 | self.ranks[t[n:]]: r
                       for t, r in self.ranks.items() for n in range(1, len(t))
                       if t[:n] in self.ranks and t[n:] in self.ranks}
        self._keys = np.array(sorted(self._pairs), np.int64)
        self._values = np.array([self._pairs[k] for k in self._keys.tolist()], np.int64)
        self._byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self._bytes[ids].tolist())

    def decimals(self, ids: np.ndarray) -> str:
        """The ids in decimal digits, joined by commas."""
        return ",".join(self._decimals[ids].tolist())

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each pre-token, as little-endian unsigned 32-bit integers."""
        out: dict[bytes, bytes] = {}
        by_width: dict[int, list[bytes]] = {}
        for piece in set(pieces):
            if piece in self.ranks:
                out[piece] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > _SHORT:
                out[piece] = self._merge_long(piece)
            else:
                by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(piece)
        for width, group in by_width.items():
            for n in range(0, len(group), 20_000):
                out.update(zip(group[n:n + 20_000], self._merge_short(group[n:n + 20_000], width)))
        return [out[p] for p in pieces]

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        # A space and a word are one pre-token.
        pieces = [[t] if t[:1] == " " and t[1:].isalpha() else self._pieces(t) for t in texts]
        ids = iter(self.encode_pieces([p.encode("utf-8", "replace") for own in pieces for p in own]))
        return [next(ids) if len(own) == 1 else b"".join([next(ids) for _ in own]) for own in pieces]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of token pairs; ``_NONE`` where a token is missing or the pair has no rank."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self._keys[at] == key), self._values[at], _NONE)

    def _merge_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """One tree per row, all rows merging their own next pair at each step."""
        count, lengths = len(pieces), np.array([len(p) for p in pieces])
        if not count or not lengths.any():
            return [b""] * count
        at = np.arange(width)
        live = at < lengths[:, None]
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        # One column more than positions: the neighbour before the first and after the last token.
        ids = np.full((count, width + 1), -1, np.int64)
        ids[:, :width][live] = self._byte[raw[live]]
        after = np.where(at + 1 < lengths[:, None], at + 1, width)
        after = np.hstack([after, np.full((count, 1), width)])
        before = np.tile(np.append(np.where(at > 0, at - 1, width), width), (count, 1))
        tree = np.full((count, 2 * width), _NONE)
        ranks = self._rank(ids[:, :width], np.take_along_axis(ids, after[:, :width], 1))
        tree[:, width:] = np.where(ranks < _NONE, ranks * width + at, _NONE)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            best = tree[rows, 1]
            left = best % width
            right = after[rows, left]
            follower, leader = after[rows, right], before[rows, left]
            ids[rows, left], ids[rows, right] = best // width, -1
            after[rows, left], before[rows, follower] = follower, left
            leader = np.where(leader == width, left, leader)
            tree[rows, width + right] = _NONE  # its token is part of the left one now
            for node in (left, leader):
                ranks = self._rank(ids[rows, node], ids[rows, after[rows, node]])
                tree[rows, width + node] = np.where(ranks < _NONE, ranks * width + node, _NONE)
            for node in (right, left, leader):
                node = (width + node) // 2
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node // 2
            rows = rows[tree[rows, 1] < _NONE]
        kept = ids[:, :width] >= 0
        flat, ends = ids[:, :width][kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same tree for one long pre-token."""
        size, none, pairs = len(piece), int(_NONE), self._pairs
        width = 1 << (size - 1).bit_length()
        ids = [*self._byte[np.frombuffer(piece, np.uint8)].tolist(), -1]
        after, before = [*range(1, size + 1), size], [*range(-1, size)]

        def leaf(n: int) -> int:
            rank = pairs.get(ids[n] << 32 | ids[after[n]]) if ids[n] >= 0 and after[n] < size else None
            return none if rank is None else rank * width + n

        tree = [none] * width + [leaf(n) for n in range(size)] + [none] * (width - size)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, left = divmod(tree[1], width)
            right = after[left]
            ids[left], ids[right] = rank, -1
            after[left] = after[right]
            before[after[right]] = left
            for n in (right, left, before[left]):
                if n >= 0:
                    node, value = width + n, leaf(n)
                    while node and tree[node] != value:
                        tree[node] = value
                        value = min(value, tree[node ^ 1]) if node > 1 else value
                        node >>= 1
        return np.array([t for t in ids if t >= 0], "<u4").tobytes()


@lru_cache(maxsize=2)
def _worker_codec(path: str) -> tuple[BytePairs, ChunkCache]:
    codec = BytePairs(path)
    return codec, ChunkCache(codec.encode_texts)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of its whole ``text`` (binary, unsigned 32-bit little-endian).

    A null or empty text has no ids. Rows, their order and all other columns stay as they are;
    a column already named ``token_ids`` is replaced. ``ranks_path`` must be readable on every executor.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(_worker_codec(ranks_path)[1].ids(texts), pa.binary())

    return docs.withColumn("token_ids", ids("text"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``token_ids`` stand for; null ids give null."""

    @F.arrow_udf("binary")
    def text(ids: pa.Array) -> pa.Array:
        codec = _worker_codec(ranks_path)[0]
        return pa.array([None if x is None else codec.decode(np.frombuffer(x, "<u4"))
                         for x in ids.to_pylist()], pa.binary())

    return encoded.withColumn("decoded", text("token_ids"))


def token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's token count with digests of its ids and of the text decoded from them."""
    import os

    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = decode(encode(read(spark, root, "documents").select("doc_id", "text"), path), path)

    @F.arrow_udf("string")
    def ids_sha256(ids: pa.Array) -> pa.Array:
        decimals = _worker_codec(path)[0].decimals
        return pa.array([hashlib.sha256(decimals(np.frombuffer(x, "<u4")).encode()).hexdigest()
                         for x in ids.to_pylist()])

    return tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         ids_sha256("token_ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
