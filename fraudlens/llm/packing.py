"""Packing documents, in their order, into training sequences of one length.

A task reads its documents as one stream of tokens and chooses where sequences end by
dynamic programming. Candidate cuts are the ends of documents and sentences. A sequence
costs its padding, plus a penalty when its cut truncates a document. The cheapest
predecessor of each cut is the head of a monotone queue, so the choice takes linear time.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.corpus import read, small_batches
from fraudlens.llm.token_cache import library_cache

#: Tokens of padding that truncating a document after a sentence, or within one, is worth.
SENTENCE_PENALTY, WORD_PENALTY = 2, 64
#: Tokens that a task gathers before it chooses their cuts. What is left after the last cut is carried on.
STREAM_TOKENS = 1 << 20

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("token_ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


@lru_cache(maxsize=2)
def _sentence_ends(path: str) -> np.ndarray:
    """For each id of a byte-level vocabulary, whether its token ends a sentence or a line."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[n for token, n in vocabulary.items() if token.endswith((".", "!", "?", "Ċ"))]] = True
    return ends


def choose_cuts(at: list[int], penalty: list[int], window: int) -> list[int]:
    """Positions from ``at`` where sequences end, at the least padding plus penalties.

    ``at`` begins with 0 and rises by at most ``window`` from one position to the next. The
    last cut is the cheapest one that leaves less than a window of tokens after it.
    """
    cost, value, back = [0] * len(at), [0] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        end = at[j]
        while end - at[queue[0]] > window:
            queue.popleft()
        back[j] = queue[0]
        cost[j] = value[queue[0]] + window - end + penalty[j]
        value[j] = cost[j] + end
        while queue and value[queue[-1]] >= value[j]:
            queue.pop()
        queue.append(j)
    last = min((j for j in range(len(at) - 1, -1, -1) if at[-1] - at[j] < window), key=cost.__getitem__)
    cuts = []
    while last:
        cuts.append(at[last])
        last = back[last]
    return cuts[::-1]


def _powers(start: int, count: int) -> list[int]:
    """Cuts of the ``count`` tokens after ``start`` into lengths that are powers of two, largest first."""
    cuts = []
    while count:
        length = 1 << (count.bit_length() - 1)
        start, count = start + length, count - length
        cuts.append(start)
    return cuts


class _Stream:
    """The documents of a task that wait for their cuts: id, token ids, and how many are packed already."""

    def __init__(self, sentence_ends: np.ndarray, window: int, first_sequence: int):
        self.ends, self.window, self.sequence = sentence_ends, window, first_sequence
        self.docs: list[tuple[int | None, np.ndarray, int]] = []

    def cut(self, final: bool) -> pa.RecordBatch:
        ids = np.concatenate([x[done:] for _, x, done in self.docs])
        done = np.array([d for _, _, d in self.docs])
        totals = np.array([len(x) for _, x, _ in self.docs])
        doc_ends = np.cumsum(totals - done)
        sentences = np.flatnonzero(self.ends[np.minimum(ids, len(self.ends) - 1)]) + 1
        at = np.union1d(sentences, np.append(doc_ends, 0))
        forced = [p for a, b in zip(at[:-1][np.diff(at) > self.window], at[1:][np.diff(at) > self.window])
                  for p in range(a + self.window, b, self.window)]
        at = np.union1d(at, np.array(forced, np.int64))
        penalty = np.where(np.isin(at, doc_ends), 0, np.where(np.isin(at, forced), WORD_PENALTY, SENTENCE_PENALTY))
        cuts = choose_cuts(at.tolist(), penalty.tolist(), self.window)
        if final:
            packed = cuts[-1] if cuts else 0
            cuts += _powers(packed, len(ids) - packed)
        packed = cuts[-1] if cuts else 0
        # A piece lies between neighbouring cuts or document ends.
        ends = np.union1d(np.array(cuts, np.int64), doc_ends[doc_ends <= packed])
        starts = np.append(0, ends[:-1])[:len(ends)]
        doc = np.searchsorted(doc_ends, starts, side="right")
        sequence = np.searchsorted(cuts, starts, side="right")
        out = pa.RecordBatch.from_arrays([
            pa.array([self.docs[n][0] for n in doc.tolist()], pa.int64()),
            pa.array(done[doc] + starts - np.append(0, doc_ends)[doc], pa.int64()),
            pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
            pa.array(totals[doc], pa.int64()),
            pa.array(self.sequence + sequence, pa.int64()),
            pa.array(starts - np.append(0, cuts).astype(np.int64)[sequence], pa.int64())], schema=_PIECES)
        self.sequence += len(cuts)
        left = int(np.searchsorted(doc_ends, packed, side="right"))
        rest = self.docs[left:]
        if rest:
            doc_id, x, d = rest[0]
            rest[0] = doc_id, x, d + packed - (int(doc_ends[left - 1]) if left else 0)
        self.docs = rest
        return out


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
         remembered: int = 800_000) -> DataFrame:
    """Pieces of the documents' tokens (``text``, then ``end_id``), placed in sequences.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``token_ids``
    (unsigned 32-bit little-endian), ``doc_tokens`` (of the whole document), ``sequence_id``
    and ``offset`` in the sequence. Each token lies in exactly one piece, and a sequence holds
    at most ``window`` tokens, without gaps.

    Documents keep their order in the input's partitions, so nothing is shuffled. The last
    tokens of a partition are cut to lengths that are powers of two, which need no padding.
    A null or empty text is a document of the end id alone. Repeated rows are packed each by
    itself. An empty table gives no pieces. Other columns are not read. ``remembered`` bounds
    the words whose ids a worker keeps: fewer take less memory and more time.
    """
    small_batches(docs.sparkSession, megabytes=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(_sentence_ends(tokenizer_path), window, TaskContext.get().partitionId() << 36)
        cache, end, waiting = library_cache(tokenizer_path, remembered), end_id.to_bytes(4, "little"), 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), cache.ids(batch.column(1))):
                stream.docs.append((doc_id, np.frombuffer(ids + end, "<u4"), 0))
                waiting += len(ids) // 4 + 1
                if waiting >= STREAM_TOKENS:
                    yield stream.cut(final=False)
                    waiting = 0
        if stream.docs:
            yield stream.cut(final=True)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, start long, token_ids binary, doc_tokens long, sequence_id long, offset long"))


def packed_pieces(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: the place and a checksum of each piece."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(read(spark, root, "documents"), path)
    return pieces.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
