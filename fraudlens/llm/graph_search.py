"""Approximate nearest neighbours by hierarchical navigable small-world graphs, one per shard.

A shard's vectors lie in random order. The lowest layer links all of them, and each layer above links the first
sixteenth of the one below, as flat arrays of neighbours. A search descends from the top and
ends with a wide search of the lowest layer. Vectors are inserted, and queries answered, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.corpus import read, small_batches
from fraudlens.llm.vectors import TILE, best, blocks, unpack, usable
from fraudlens.session import fresh_path

#: Vectors of a shard, about; links of a node (twice as many in the lowest layer); how many
#: nearest nodes an insertion and a search keep in view.
SHARD, LINKS, BUILD_WIDTH, SEARCH_WIDTH = 5000, 16, 48, 96


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of each a[n] to all of b[n]."""
    return np.maximum((a * a).sum(-1)[:, None] + (b * b).sum(-1) - 2 * np.einsum("nd,nkd->nk", a, b, optimize=True), 0)


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, nearest first, and their squared distances (-1, inf: none)."""
    count = len(queries)
    row = np.arange(count)
    ids = np.full((count, width), -1, np.int64)
    near = np.full((count, width), np.inf, np.float32)
    ids[:, 0] = entry
    near[:, 0] = _distances(queries, vectors[entry][:, None])[:, 0]
    done = np.zeros((count, width), bool)
    seen = np.zeros((count, len(links)), bool)
    seen[row, entry] = True
    while True:
        open_ = np.where(done | (ids < 0), np.inf, near)
        at = open_.argmin(1)
        live = np.flatnonzero(open_[row, at] < np.inf)
        if not len(live):
            return ids, near
        at = at[live]
        done[live, at] = True
        step = links[ids[live, at]]
        fresh = (step >= 0) & ~seen[live[:, None], step]
        seen[live[:, None], np.where(fresh, step, entry[live][:, None])] = True
        far = np.where(fresh, _distances(queries[live], vectors[step]), np.inf)
        all_near = np.concatenate([near[live], far], 1)
        order = np.argsort(all_near, 1, kind="stable")[:, :width]
        near[live] = np.take_along_axis(all_near, order, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], np.where(fresh, step, -1)], 1), order, 1)
        done[live] = np.take_along_axis(np.concatenate([done[live], np.zeros(step.shape, bool)], 1), order, 1)


def _spread(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` links of each node: near candidates, none nearer to a chosen one than to the node."""
    far = np.where((candidates >= 0) & (candidates != nodes[:, None]), _distances(vectors[nodes], vectors[candidates]), np.inf)
    order = np.argsort(far, 1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
    own = vectors[candidates]
    norms = (own * own).sum(-1)
    between = norms[:, :, None] + norms[:, None] - 2 * own @ own.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for n in range(candidates.shape[1]):
        blocked = (chosen & (between[:, n] < far[:, n, None])).any(1)
        chosen[:, n] = (far[:, n] < np.inf) & ~blocked & (chosen.sum(1) < count)
    # Room that is left goes to the nearest of the others.
    place = np.argsort(np.where(chosen, 0, np.where(far < np.inf, 1, 2)), 1, kind="stable")[:, :count]
    out = np.full((len(nodes), count), -1, np.int32)
    out[:, :place.shape[1]] = np.where(np.take_along_axis(far, place, 1) < np.inf, np.take_along_axis(candidates, place, 1), -1)
    return out


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The link arrays of all layers, lowest first."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        width = 2 * LINKS if size == len(vectors) else LINKS
        links = np.full((size, width), -1, np.int32)
        done = min(size, 2 * LINKS)
        links[:done] = _spread(vectors, np.arange(done), np.tile(np.arange(done), (done, 1)), width)
        while done < size:
            batch = np.arange(done, min(size, 2 * done, done + 256))
            entry = descend(vectors, layers, vectors[batch])
            found, _ = search_layer(vectors, links, vectors[batch], np.where(entry < done, entry, 0), BUILD_WIDTH)
            each_other = np.argsort(_distances(vectors[batch], np.broadcast_to(vectors[batch], (len(batch), *vectors[batch].shape))), 1)
            new = _spread(vectors, batch, np.hstack([found, batch[each_other[:, 1:LINKS]]]), LINKS)
            links[batch, :LINKS] = new
            # The way back: a node that gets more links than it has room for chooses anew.
            source, target = np.repeat(batch, LINKS)[new.ravel() >= 0], new.ravel()[new.ravel() >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            place = np.arange(len(target)) - np.searchsorted(target, target)
            source, target, place = source[place < width], target[place < width], place[place < width]
            nodes, at = np.unique(target, return_inverse=True)
            offered = np.full((len(nodes), int(place.max(initial=0)) + 1), -1, np.int64)
            offered[at, place] = source
            offered[(offered[:, :, None] == links[nodes][:, None]).any(2)] = -1
            room, more = (links[nodes] < 0).sum(1), (offered >= 0).sum(1)
            both = np.hstack([links[nodes], offered])
            both = np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)
            fits = more <= room
            links[nodes[fits]] = both[fits, :width]
            for part in np.array_split(np.flatnonzero(~fits), max(1, (~fits).sum() // 512)):
                links[nodes[part]] = _spread(vectors, nodes[part], both[part], width)
            done = int(batch[-1]) + 1
        layers.insert(0, links)
    return layers


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The nearest node that a greedy walk through ``layers``, from the last one, finds for each query."""
    entry = np.zeros(len(queries), np.int64)
    for links in reversed(layers):
        entry = search_layer(vectors, links, queries, entry, 4)[0][:, 0]
    return entry


def build_index(vectors: DataFrame, path: str, count: int, shard: int = SHARD) -> None:
    """Write a graph per shard of ``vectors`` (``vec_id``, ``embedding``) at ``path``, for searches of up to ``count``.

    Equal vectors are one node with their ``count + 1`` smallest ids, which is all that a search can return
    of them. Vectors of each length have their own shards.
    """
    spark = vectors.sparkSession
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (vectors.select("vec_id", "embedding").distinct().withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= count + 1)
             .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    scratch = fresh_path(spark, "vector-nodes")
    nodes.write.parquet(scratch)
    nodes = spark.read.parquet(scratch)
    shards = max(1, -(-nodes.count() // shard))

    def run(table: pa.Table) -> pa.Table:
        own = np.stack(table["embedding"].to_pylist()).astype(np.float32)
        order = np.lexsort(own.T)
        order = order[np.random.default_rng(len(own)).permutation(len(own))]
        own, ids = own[order], [table["ids"][n].as_py() for n in order.tolist()]
        members = np.full((len(ids), count + 1), -1, np.int64)
        for n, x in enumerate(ids):
            members[n, :len(x)] = x
        layers = [links.tobytes() for links in build(own)]
        return pa.table({"vectors": [own.tobytes()], "members": [members.tobytes()], "links": [layers], "nodes": [len(own)]},
                        pa.schema([("vectors", pa.binary()), ("members", pa.binary()), ("links", pa.list_(pa.binary())), ("nodes", pa.int64())]))

    (nodes.withColumns({"size": F.size("embedding"), "shard": F.pmod(F.xxhash64("embedding"), F.lit(shards))}).groupBy("size", "shard")
     .applyInArrow(run, "vectors binary, members binary, links array<binary>, nodes long").write.parquet(path))


def search(spark: SparkSession, path: str, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest rows found for each query (``vec_id``, ``embedding``) in the index at ``path``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in double
    precision; equal distances by smaller ``vec_id``. A query never finds its own id. All shards are searched.
    """
    small_batches(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, wanted = unpack(row["query_ids"], row["query_vectors"])
                vectors = np.frombuffer(row["vectors"], np.float32).reshape(row["nodes"], -1)
                if vectors.shape[1] != wanted.shape[1]:
                    continue
                members = np.frombuffer(row["members"], np.int64).reshape(row["nodes"], -1)
                sizes = [len(vectors)]
                while len(sizes) < len(row["links"]):
                    sizes.append(sizes[-1] // LINKS)
                layers = [np.frombuffer(x, np.int32).reshape(size, -1) for x, size in zip(row["links"], sizes)]
                for part in np.array_split(np.arange(len(wanted)), -(-len(wanted) // 256)):
                    entry = descend(vectors, layers[1:], wanted[part])
                    found, _ = search_layer(vectors, layers[0], wanted[part], entry, max(SEARCH_WIDTH, 2 * count))
                    found = found[:, :2 * count]
                    gap = wanted[part].astype(np.float64)[:, None] - vectors[found].astype(np.float64)
                    exact = np.where(found >= 0, np.sqrt((gap * gap).sum(-1)), np.inf)
                    vec_ids = members[found]
                    ok = (vec_ids >= 0) & (vec_ids != query_ids[part][:, None, None]) & (exact < np.inf)[:, :, None]
                    at, node, member = np.nonzero(ok)
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[part][at]), pa.array(vec_ids[at, node, member]),
                                                      pa.array(exact[at, node])], ["query_id", "vec_id", "score"])

    pairs = spark.read.parquet(path).crossJoin(blocks(queries.distinct(), TILE, "query"))
    return best(pairs.mapInArrow(run, "query_id long, vec_id long, score double"), count, F.asc("score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector among all others.

    Rows without an id, and vectors that are null, zero or hold null or non-finite components take no part.
    """
    small_batches(spark)
    vectors = read(spark, root, "embeddings").select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    path = fresh_path(spark, "vector-index")
    build_index(vectors, path, 10)
    return search(spark, path, vectors.where(F.col("vec_id") % 100 == 0), 10)
