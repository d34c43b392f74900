"""Token ids on disk: canonical Huffman codes of limited length, from counts over the whole corpus.

A token file set is a folder with two Parquet tables. ``codebook`` holds the code length of
each id, which is all that a canonical code needs. ``blocks`` holds one row per document, in
ascending order of ``doc_id`` over numbered parts: the code bits, which start at a byte of
their own, and the number of bits in each run of 64 ids. These run lengths give the bit
offsets of checkpoints, so a reader decodes all runs of many documents side by side through
one lookup table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.corpus import read, small_batches
from fraudlens.llm.token_cache import library_cache
from fraudlens.session import fresh_path

#: Ids between two checkpoints.
RUN = 64
#: Longest code in bits. The decoder's table has two to this power entries.
LONGEST_CODE = 20


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of each id for the least total bits at ``longest`` bits a code; 0 for unused ids.

    Package-merge: at each of ``longest`` levels, neighbours of the sorted list are paired
    and merged with the single ids. An id's length is the number of levels that take it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids can't have codes of at most {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    level, from_single = single, [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        from_single.append(order < len(single))
    take = 2 * len(used) - 2
    for flags in reversed(from_single):
        singles = int(flags[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray, longest: int = LONGEST_CODE) -> tuple[np.ndarray, np.ndarray]:
    """The code of each id, and the used ids in the order of their codes: by length, then by id."""
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    room = np.int64(1) << (longest - lengths[used].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[used] = (np.cumsum(room) - room) >> (longest - lengths[used].astype(np.int64))
    return codes, used


def encode_block(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Code bits and run lengths of documents whose ``ids`` lie one after another, ``sizes[n]`` each."""
    if not len(ids):
        return [b""] * len(sizes), [b""] * len(sizes)
    bits = lengths[ids].astype(np.int64)
    through = np.append(0, np.cumsum(bits))
    last = np.cumsum(sizes)
    first = last - sizes
    words = (through[last] - through[first] + 31) // 32
    base = np.cumsum(words) - words
    at = through[:-1] + np.repeat(base * 32 - through[first], sizes)
    value = codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
    word = at >> 5
    starts = np.append(0, np.flatnonzero(np.diff(word)) + 1)
    out = np.zeros(int(words.sum()) + 1, np.uint64)
    out[word[starts]] += np.add.reduceat(value >> np.uint64(32), starts)
    out[word[starts] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), starts)
    packed = out[:-1].astype(">u4").tobytes()
    runs = -(-sizes // RUN)
    run_first = np.cumsum(runs) - runs
    inside = np.arange(int(runs.sum())) - np.repeat(run_first, runs)
    run_start = np.repeat(first, runs) + inside * RUN
    run_bits = (through[np.minimum(run_start + RUN, np.repeat(last, runs))] - through[run_start]).astype("<u2").tobytes()
    return ([packed[4 * a:4 * (a + n)] for a, n in zip(base.tolist(), words.tolist())],
            [run_bits[2 * a:2 * (a + n)] for a, n in zip(run_first.tolist(), runs.tolist())])


def decode_blocks(bits: list[bytes], runs: list[bytes], sizes: np.ndarray, table: np.ndarray,
                  table_bits: np.ndarray, longest: int = LONGEST_CODE) -> list[bytes]:
    """The ids of each document, by a table lookup per id in all runs at once."""
    # Any four bytes from anywhere in the data, read as one big-endian number.
    data = b"".join(bits) + b"\0" * 8
    window = np.ndarray((len(data) - 3,), ">u4", data, strides=(1,))
    count = np.array([len(r) // 2 for r in runs])
    run_bits = np.frombuffer(b"".join(runs), "<u2").astype(np.int64)
    through = np.append(0, np.cumsum(run_bits))
    first = np.cumsum(count) - count
    starts = np.cumsum([0, *map(len, bits)])[:-1] * 8
    at = through[:-1] + np.repeat(starts - through[first], count)
    inside = np.arange(len(run_bits)) - np.repeat(first, count)
    size = np.minimum(np.repeat(sizes, count) - inside * RUN, RUN)
    ids = np.zeros((len(run_bits), RUN), "<u4")
    stop = len(data) * 8 - 33
    for n in range(int(size.max(initial=0))):
        code = (window[at >> 3] >> (32 - longest - (at & 7))) & ((1 << longest) - 1)
        ids[:, n] = table[code]
        at = np.minimum(at + table_bits[code], stop)
    flat = ids[np.arange(RUN) < size[:, None]].tobytes()
    ends = np.cumsum(sizes) * 4
    return [flat[b - 4 * n:b] for b, n in zip(ends.tolist(), sizes.tolist())]


def _tokens(docs: DataFrame, tokenizer_path: str, end_id: int, width: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = library_cache(tokenizer_path), end_id.to_bytes(4, "little")
        for batch in batches:
            ids = [np.frombuffer(x + end, "<u4").astype(width).tobytes() for x in cache.ids(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def _counts(tokens: DataFrame, width: str, vocabulary: int) -> np.ndarray:
    """How often each id occurs in all documents. At most one row per id reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    found = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Write the ids of every whole ``text``, each followed by ``end_id``, as a token file set at ``path``.

    A null or empty text is the end id alone. Null doc_ids come first; repeated ids lie side
    by side. An empty table gives an empty file set. Other columns are not read.
    """
    spark = docs.sparkSession
    small_batches(spark, rows=4000, megabytes=8)
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = max(max(json.load(file)["model"]["vocab"].values()), end_id) + 1
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    scratch = fresh_path(spark, "token-ids")
    _tokens(docs, tokenizer_path, end_id, width).write.option("compression", "zstd").parquet(scratch)
    tokens = spark.read.parquet(scratch)
    lengths = code_lengths(_counts(tokens, width, vocabulary))
    codes, used = canonical_codes(lengths)
    spark.createDataFrame([(int(n), int(lengths[n])) for n in used], "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(1).to_pylist()
            sizes = np.array([len(x) for x in raw], np.int64) // np.dtype(width).itemsize
            bits, runs = encode_block(np.frombuffer(b"".join(raw), width), sizes, lengths, codes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(bits, pa.binary()),
                                              pa.array(runs, pa.binary())], ["doc_id", "n_tokens", "bits", "run_bits"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [n / parts for n in range(1, parts)], 0.1 / parts)))
    part = F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: b <= F.coalesce(F.col("doc_id"), F.lit(-float("inf")))))
    blocks = tokens.mapInArrow(run, "doc_id long, n_tokens long, bits binary, run_bits binary").withColumn("part", part)
    before = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "bits").rowsBetween(Window.unboundedPreceding, -1)
    (blocks.repartitionById(len(bounds) + 1, F.col("part"))
     .withColumn("part_start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file set: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the number of ids in all documents before this one. ``token_ids`` are unsigned
    32-bit little-endian integers.
    """
    small_batches(spark)
    lengths = np.zeros(0, np.uint8)
    if book := spark.read.parquet(f"{path}/codebook").collect():  # a row per id of the vocabulary
        lengths = np.zeros(max(r["id"] for r in book) + 1, np.uint8)
        lengths[[r["id"] for r in book]] = [r["bits"] for r in book]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, used = canonical_codes(lengths)
        room = 1 << (LONGEST_CODE - lengths[used].astype(np.int64))
        table, table_bits = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.uint8)
        table[:room.sum()], table_bits[:room.sum()] = np.repeat(used, room), np.repeat(lengths[used], room)
        for batch in batches:
            doc_id, start, size, bits, runs = batch.columns
            ids = decode_blocks(bits.to_pylist(), runs.to_pylist(), size.to_numpy(), table, table_bits)
            yield pa.RecordBatch.from_arrays([doc_id, start, size, pa.array(ids, pa.binary())],
                                             ["doc_id", "start", "n_tokens", "token_ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    # One row per part, of which there are as many as the writer had tasks.
    offsets = sizes.select("part", (F.sum("_size").over(Window.orderBy("part")) - F.col("_size")).alias("_offset"))
    return (blocks.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("_offset") + F.col("part_start")).alias("start"), "n_tokens", "bits", "run_bits")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, token_ids binary"))


def token_offsets(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ids of all documents as token files; return the place and a checksum of each, as read back."""
    path = fresh_path(spark, "token-files")
    write_tokens(read(spark, root, "documents"), path,
                 tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
