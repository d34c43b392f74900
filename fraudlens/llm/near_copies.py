"""Groups of near copies: an exact Jaccard join of shingle sets with adaptive multi-match prefixes.

All sets are sorted in one global order, rare shingles first. Two sets with a similarity of
at least 0.75 share at least L shingles among the first ``size - ceil(0.75 * size) + L`` of each.
With L = 1 that is the plain prefix filter. Where a prefix reaches frequent shingles, which would bring many
candidates, a longer prefix with a greater L is cheaper. Each document picks its own L, and a pair
must share the smaller L of the two before its whole sets are compared.

Equal sets are joined as one. A group of near copies isn't expanded into pairs either:
its members are first compared with a few others each, and afterwards only
pairs that this leaves apart are candidates. So no link between groups is lost, and
what is found are the exact connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.corpus import read, small_batches
from fraudlens.llm.shingles import shingle_sets
from fraudlens.operators.components import connected_components
from fraudlens.session import cut_lineage, fresh_path

#: Least similarity of linked documents, in hundredths.
SIMILARITY = 75
#: Shingles are counted in blocks of about this many. One that fewer than ``REPEATS`` documents of
#: every block share counts as rare. The order knows this many of the most frequent others.
BLOCK, REPEATS, FREQUENT = 2_000_000, 3, 500_000
#: Greatest L, and the cost of comparing two sets, in candidates looked up.
MOST_MATCHES, COMPARISON = 4, 8
#: Sets that each one is compared with before the rest of the pairs are sought.
FIRST_TRIES = 6


def _digest(shingles: np.ndarray) -> int:
    """Stands for a set. The lowest two bits are free for L - 1."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) & ~3


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each of two to four bits per shingle, whether an odd number of shingles falls on it.

    Where the bits of two sets differ, so do the sets. That bounds their similarity at a
    small part of the sets' size. The number of bits is a power of two.
    """
    bits = 64 << max(0, (len(shingles) - 1) // 32).bit_length()
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _survey(docs: DataFrame) -> DataFrame:
    """A row per document (id, number of shingles, digest and parities of the set), and rows of repeated shingles with counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[np.ndarray] = []

        def repeated() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(block), return_counts=True)
            often = counts >= REPEATS
            found, counts = found[often].view(np.int64), counts[often]
            none = pa.nulls(len(found), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(found), pa.list_(pa.int64())), pa.array(found),
                                               pa.array(counts)], names)

        names, held = ["doc_id", "n_shingles", "digest", "parities", "shingle", "n"], 0
        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist())
            digests = [_digest(s) if len(s) else None for s in sets]
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array(digests, pa.int64()), pa.array([_parities(s) for s in sets], pa.list_(pa.int64())),
                                              none, none], names)
            block += sets
            held += sum(map(len, sets))
            if held >= BLOCK:
                yield repeated()
                block, held = [], 0
        if block:
            yield repeated()

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest long, parities array<long>, shingle long, n long")


def prefix(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The prefix of one set and its L. ``counts`` are of the sorted shingles ``frequent``; others are rare."""
    size = len(shingles)
    need = -(-SIMILARITY * size // 100)
    known = np.zeros(size, np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        known = np.where(frequent[at] == shingles, counts[at], 0)
    order = np.argsort(known, kind="stable")  # equals stay in the order of their hashes
    candidates = np.cumsum(known[order])
    most = min(MOST_MATCHES, need)
    costs = [candidates[size - need + n - 1] * (1 + COMPARISON / n) for n in range(1, most + 1)]
    matches = int(np.argmin(costs)) + 1
    return shingles[order[:size - need + matches]], matches


def _postings(docs: DataFrame, frequent: np.ndarray, counts: np.ndarray) -> DataFrame:
    """A row per prefix shingle and document, with its place in the order; ``owner`` is the digest of the set plus L - 1."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, counts))  # at most FREQUENT entries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0).to_pylist()) if len(s)]
            if not sets:
                continue
            found = [prefix(s, *shared.value) for s in sets]
            owner = np.array([_digest(s) + matches - 1 for s, (_, matches) in zip(sets, found)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([p for p, _ in found]).view(np.int64)),
                                              pa.array(np.repeat(owner, [len(p) for p, _ in found])),
                                              pa.array(np.concatenate([np.arange(len(p), dtype=np.int32) for p, _ in found]))],
                                             ["shingle", "owner", "place"])

    return docs.select("text").mapInArrow(run, "shingle long, owner long, place int")


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``owner`` and the whole set of the ``wanted`` documents (``doc_id``, ``owner``).

    A bitmap of fixed size tells the scan which texts it can skip, so texts are not shuffled.
    Where it lets others pass, the join drops them.
    """
    bits = 1 << 23
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    maps = (wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    # Buckets are numbered from 1 and hold 2**15 slots each.
    bitmap = np.zeros(bits >> 15, "V4096")
    for row in maps:
        bitmap[row["bucket"] - 1] = np.void(bytes(row["bits"]))
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            at = batch.column(2).to_numpy() - 1
            batch = batch.filter(pa.array((present[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1).to_pylist())]
            digests = [_digest(s) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "digest", "shingles"])

    found = docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id long, digest long, shingles array<long>")
    path = fresh_path(docs.sparkSession, "shingle-sets")
    (found.join(wanted, (found["doc_id"] == wanted["doc_id"]) & (found["digest"] == F.col("owner").bitwiseAND(F.lit(~3))))
     .select("owner", "shingles").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _alike(size: Column, other: Column) -> Column:
    return 100 * F.least(size, other) >= SIMILARITY * F.greatest(size, other)


def _differing_bits(x: Column, y: Column) -> Column:
    """In how many parities two sets differ. The longer array is folded to the length of the other."""
    def fold(long: Column, short: Column) -> Column:
        half = F.size(short)
        return F.when(F.size(long) == 2 * half, F.zip_with(F.slice(long, 1, half), F.slice(long, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(long)

    return F.aggregate(F.zip_with(fold(x, y), fold(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, m: n + m)


def _least_overlap(size: Column, other: Column) -> Column:
    """Shingles that two sets of these sizes share if they are similar."""
    return F.ceil(SIMILARITY * (size + other) / (100 + SIMILARITY))


def _promising(candidates: DataFrame, infos: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that can be similar by their sizes and parities."""
    for side in "ab":
        candidates = candidates.join(infos.select(F.col("owner").alias(side), *[
            F.col(c).alias(f"{side}_{c}") for c in ("doc_id", "size", "parities")]), side)
    sizes = [F.col("a_size"), F.col("b_size")]
    return (candidates.where(_alike(*sizes))
            .where(_differing_bits(F.col("a_parities"), F.col("b_parities")) <= sizes[0] + sizes[1] - 2 * _least_overlap(*sizes)))


def _similar(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = cut_lineage(pairs.select("a", "b", "a_doc_id", "b_doc_id"))
    wanted = pairs.select(F.col("a").alias("owner"), F.col("a_doc_id").alias("doc_id")).union(pairs.select("b", "b_doc_id")).distinct()
    sets = _sets_of(docs, cut_lineage(wanted))
    both = (pairs.join(sets.select(F.col("owner").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("owner").alias("b"), F.col("shingles").alias("y")), "b"))
    same = F.size(F.array_intersect("x", "y"))
    return cut_lineage(both.where(100 * same >= SIMILARITY * (F.size("x") + F.size("y") - same))
                       .select("a", "b", "a_doc_id", "b_doc_id").distinct())


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest ``doc_id`` that links reach, itself included. Null and empty texts, and
    texts of white space, have no shingles and no links. Repeated rows give repeated results.
    Rows without a ``doc_id`` link nothing and have a null component. Other columns are not read.
    """
    spark = docs.sparkSession
    small_batches(spark, megabytes=1)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    path = fresh_path(spark, "shingle-survey")
    _survey(docs).write.parquet(path)
    survey = spark.read.parquet(path)
    listed = survey.where("n_shingles is not null").select("doc_id", "n_shingles", "digest")
    repeated = (survey.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    frequent, counts = repeated["shingle"].to_numpy(np.int64).view(np.uint64), repeated["n"].to_numpy(np.int64)
    order = np.argsort(frequent)
    frequent, counts = frequent[order], counts[order]

    # One document stands for all with the same set.
    classes = cut_lineage(survey.where("digest is not null and doc_id is not null").groupBy("digest")
                          .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("parities").alias("parities")))

    # Shingles that only one set has in its prefix lead nowhere.
    group = Window.partitionBy("shingle")
    path = fresh_path(spark, "shared-shingles")
    (_postings(docs.where("doc_id is not null"), frequent, counts)
     .withColumns({"low": F.min("owner").over(group), "high": F.max("owner").over(group)})
     .where("low < high").select("shingle", "owner", "place").distinct().write.parquet(path))
    shared = spark.read.parquet(path)
    infos = cut_lineage(shared.select("owner").distinct().withColumn("digest", F.col("owner").bitwiseAND(F.lit(~3)))
                        .join(classes, "digest").select("owner", "doc_id", "size", "parities"))

    # First, each set against a few others. A group's most typical members, whose shingles most others have,
    # are similar to more of it than any two members are to each other, so every shingle's list picks its most typical set.
    lists = cut_lineage(shared.join(shared.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "shingle"))
    typical = lists.groupBy("owner").agg(F.sum("n").alias("n")).join(infos, "owner").select("owner", (F.col("n") / F.col("size")).alias("typical"))
    picks = (lists.select("shingle", "owner").join(typical, "owner").groupBy("shingle")
             .agg(F.max_by("owner", F.struct("typical", "owner")).alias("b")))
    votes = (shared.join(picks, "shingle").where("owner != b").groupBy(F.col("owner").alias("a"), "b").agg(F.count(F.lit(1)).alias("votes"))
             .withColumn("place", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("votes"), "b"))))
    met = votes.where(F.col("place") <= FIRST_TRIES).select("a", "b")
    first = _similar(docs, _promising(met, infos))

    # Then the pairs that are still apart. In each shingle's list, all sets meet those outside its largest group.
    linked = connected_components(first, "a", "b").select(F.col("node").alias("owner"), "component")
    groups = infos.join(linked, "owner", "left").select("owner", "size", F.coalesce("component", "owner").alias("label"))
    members = cut_lineage(shared.join(groups, "owner"))
    homes = (members.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
             .agg(F.max(F.struct("n", "label")).alias("largest"), F.count(F.lit(1)).alias("labels"))
             .where("labels > 1").select("shingle", F.col("largest.label").alias("home")))
    members = cut_lineage(members.join(homes, "shingle"))
    others = members.where("label != home").select("shingle", F.col("owner").alias("other"), F.col("label").alias("other_label"),
                                                   F.col("size").alias("other_size"), F.col("place").alias("other_place"))
    # The lowest two bits of an owner are its L - 1. With both sizes known, the prefixes in which a pair must share L are shorter.
    matches = F.least(F.col("owner").bitwiseAND(F.lit(3)), F.col("other").bitwiseAND(F.lit(3))) + 1
    beyond = matches - _least_overlap(F.col("size"), F.col("other_size"))
    apart = (members.join(others, "shingle").where("label != other_label and (label = home or owner < other)")
             .where(_alike(F.col("size"), F.col("other_size")) & (F.col("place") < F.col("size") + beyond)
                    & (F.col("other_place") < F.col("other_size") + beyond)))
    candidates = (apart.groupBy(F.least("owner", "other").alias("a"), F.greatest("owner", "other").alias("b"))
                  .agg(F.count(F.lit(1)).alias("n"), F.first(matches).alias("least")).where("n >= least").select("a", "b"))
    second = _similar(docs, _promising(candidates, infos))

    found = connected_components(first.union(second), "a_doc_id", "b_doc_id")
    component = cut_lineage(classes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                            .select("digest", F.coalesce("component", "doc_id").alias("component_id")))
    return listed.join(component, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies(read(spark, root, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with the smallest id of their near-copy group, with the columns they came with.

    Repeated rows of one id and rows without an id all stay.
    """
    first = near_copies(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id is null")).select(docs.columns)
