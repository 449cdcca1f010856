"""Approximate nearest neighbours by inner product, over robust-pruned graphs.

Vectors are dealt to shards of bounded size and every shard gets a directed
graph.  Each vector's greedy search through the graph proposes its neighbours;
relaxed distance pruning keeps those that lead in different directions.  A beam
search through each shard then answers queries, and the shards' answers meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import saved

SHARD_VECTORS = 2_500
QUERIES_AT_ONCE = 20_000
DEGREE, BEAM, RELAXED = 32, 100, 1.2
_BATCH = 256


def beam_search(points: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph from ``start`` towards each query, keeping the ``beam`` best points met.

    Many queries take their steps together.  Returns places and inner products,
    best first; unused entries have the place -1 and the product -inf.
    """
    n, count = len(points), len(queries)
    seen = np.zeros((count, n + 1), bool)
    seen[:, n] = seen[:, start] = True
    places = np.full((count, beam), -1)
    near = np.full((count, beam), -np.inf, points.dtype)
    worst = np.full(count, -np.inf, points.dtype)
    waiting = np.zeros((count, beam), bool)
    places[:, 0], near[:, 0], waiting[:, 0] = start, queries @ points[start], True
    while True:
        best = np.where(waiting, near, -np.inf).argmax(1)
        rows = np.flatnonzero(waiting[np.arange(count), best])
        if not len(rows):
            break
        waiting[rows, best[rows]] = False
        new = links[places[rows, best[rows]]]
        old = seen[rows[:, None], new]
        seen[rows[:, None], new] = True
        products = np.matmul(points.take(new, 0, mode="clip"), queries[rows][:, :, None])[:, :, 0]
        products[old] = -np.inf
        # Most steps meet no point better than the worst that is kept; they leave the beam as it is.
        better = ~(products <= worst[rows, None]).all(1)
        rows, new, old, products = rows[better], new[better], old[better], products[better]
        all_near = np.concatenate((near[rows], products), 1)
        keep = np.argpartition(-all_near, beam - 1, 1)[:, :beam]
        near[rows] = kept = np.take_along_axis(all_near, keep, 1)
        worst[rows] = kept.min(1)
        places[rows] = np.take_along_axis(np.concatenate((places[rows], new), 1), keep, 1)
        waiting[rows] = np.take_along_axis(np.concatenate((waiting[rows], ~old), 1), keep, 1) & (kept > -np.inf)
    places[near == -np.inf] = -1
    order = np.argsort(-near, 1, kind="stable")
    return np.take_along_axis(places, order, 1), np.take_along_axis(near, order, 1)


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray,
                 degree: int = DEGREE, relaxed: float = RELAXED) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours of each node among its candidates.

    The nearest candidate stays and removes all that are nearer to it, by the
    factor ``relaxed``, than to the node; then the nearest of the rest, and so
    on.  Places equal to the number of points are empty.
    """
    n = len(points)
    among = points[np.minimum(candidates, n - 1)]
    lengths = np.square(among).sum(2)
    own = points[nodes]
    far = lengths + np.square(own).sum(1)[:, None] - 2 * np.matmul(among, own[:, :, None])[:, :, 0]
    far[(candidates >= n) | (candidates == nodes[:, None])] = np.inf
    apart = lengths[:, :, None] + lengths[:, None, :] - 2 * np.matmul(among, among.transpose(0, 2, 1))
    chosen = np.full((len(nodes), degree), n)
    rows = np.arange(len(nodes))
    left = far.copy()
    for i in range(degree):
        best = left.argmin(1)
        some = left[rows, best] < np.inf
        if not some.any():
            break
        chosen[some, i] = candidates[rows, best][some]
        left[relaxed ** 2 * apart[rows, best] <= far] = np.inf
        left[rows, best] = np.inf
    return chosen


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbours of every vector and the place where searches start.

    One more coordinate gives all vectors the same length, so that near means a
    large inner product.  Vectors join the graph in growing batches.
    """
    n = len(vectors)
    lengths = np.square(vectors).sum(1)
    points = np.hstack((vectors, np.sqrt(lengths.max() - lengths)[:, None])).astype(np.float32)
    start = int((points @ points.mean(0)).argmax())
    links = np.full((n, DEGREE), n)
    order = np.random.default_rng(n).permutation(n)
    order = np.concatenate(([start], order[order != start]))
    done = 1
    while done < n:
        nodes = order[done:done + min(done, _BATCH)]
        found, _ = beam_search(points, links, start, points[nodes])
        links[nodes] = robust_prune(points, nodes, np.where(found < 0, n, found))
        sources, targets = np.repeat(nodes, DEGREE), links[nodes].ravel()
        sources, targets = sources[targets < n], targets[targets < n]
        by_target = np.argsort(targets, kind="stable")
        sources, targets = sources[by_target], targets[by_target]
        turn = np.arange(len(targets)) - np.searchsorted(targets, targets)
        for first in range(0, int(turn.max(initial=-1)) + 1, DEGREE):
            now = (turn >= first) & (turn < first + DEGREE)
            back, inverse = np.unique(targets[now], return_inverse=True)
            more = np.full((len(back), DEGREE), n)
            more[inverse, turn[now] - first] = sources[now]
            links[back] = robust_prune(points, back, np.hstack((links[back], more)))
        done += len(nodes)
    return links, start


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """``size``, packed ``vector`` and the ``copies`` smallest ids of every different vector.

    Vectors that are NULL, empty or zero or that hold NULL or non-finite
    components are left out.  Tasks cut their lists of ids first, so a vector
    with very many copies stays small.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids: dict[bytes, list[int]] = {}
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                numbers = vector.values.to_numpy(zero_copy_only=False)
                if np.isfinite(numbers).all() and numbers.any():
                    ids.setdefault(numbers.tobytes(), []).append(vec_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(v) for v in ids], pa.binary()), pa.array(ids, pa.binary()),
                 pa.array([sorted(i)[:copies] for i in ids.values()], pa.list_(pa.int64()))],
                ["name", "vector", "ids"])

    return (vectors.select("vec_id", F.col("embedding").cast("array<double>"))
            .mapInArrow(run, "name binary, vector binary, ids array<long>")
            .groupBy("name").agg(F.first("vector").alias("vector"), F.collect_list("ids").alias("ids"))
            .select(F.octet_length("vector").alias("size"), "vector",
                    F.slice(F.array_sort(F.flatten("ids")), 1, copies).alias("ids")))


def graph_index(vectors: DataFrame, copies: int) -> tuple[DataFrame, int]:
    """One row per shard with its vectors, ids and graph; also the number of shards."""
    points = saved(distinct_vectors(vectors, copies), "vectors")
    sizes = {r["size"]: r["count"] for r in points.groupBy("size").count().collect()}
    shards = max(ceil(sum(sizes.values()) / SHARD_VECTORS), 1)
    dealt = points.repartitionById(shards, F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        for size in table.column("size").unique().to_pylist():
            same = table.filter(pa.compute.equal(table.column("size"), size))
            packed = b"".join(same.column("vector").to_pylist())
            links, start = build_graph(np.frombuffer(packed).reshape(-1, size // 8))
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([size], pa.int32()),
                 pa.array([packed], pa.binary()), pa.array([same.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
                 pa.array([links.astype("<i4").tobytes()], pa.binary()), pa.array([start], pa.int32())],
                ["shard", "size", "vectors", "ids", "links", "start"])

    return saved(dealt.mapInArrow(run, "shard int, size int, vectors binary, ids array<array<long>>, links binary, "
                                       "start int"), "graphs"), shards


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner products found for each query.

    Both tables have ``vec_id`` and ``embedding``.  A vector is no neighbour of
    a query with its own vec_id.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the product in double precision; ties go to the
    smaller vec_id.  Vectors that are NULL, empty, zero or not finite take no
    part, and only vectors of equal length are compared.  Queries go to all
    shards in blocks of bounded size.
    """
    spark = vectors.sparkSession
    index, shards = graph_index(vectors, count + 1)
    spread = index.repartitionById(shards, F.col("shard")).drop("shard")
    asked = saved(distinct_vectors(queries, 2 ** 31 - 1).select("size", "vector", F.explode("ids").alias("id")),
                  "queries")
    blocks = max(ceil(asked.count() / QUERIES_AT_ONCE), 1)
    results = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        by_size = {size: ([r["id"] for r in rows if r["size"] == size],
                          b"".join(r["vector"] for r in rows if r["size"] == size))
                   for size in {r["size"] for r in rows}}
        shared = spark.sparkContext.broadcast(by_size)
        results.append(spread.mapInArrow(_search(shared, count),
                                         "query_id long, found array<struct<away:double,vec_id:long>>"))
    while len(results) > 1:
        results.append(results.pop(0).union(results.pop(0)))
    best = results[0].groupBy("query_id").agg(F.flatten(F.collect_list("found")).alias("found"))
    return (best.select("query_id", F.posexplode(F.slice(F.array_sort("found"), 1, count)).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"),
                    (-F.col("hit.away")).alias("score")))


def _search(shared, count: int):
    """Search all shards of a task and keep its ``count`` best vectors per query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for size, packed, ids, links, start in zip(*(c.to_pylist() for c in batch.columns)):
                if size not in shared.value:
                    continue
                asked, wanted = shared.value[size]
                wanted = np.frombuffer(wanted).reshape(-1, size // 8)
                points = np.frombuffer(packed).reshape(-1, size // 8)
                links = np.frombuffer(links, "<i4").reshape(len(points), -1)
                for first in range(0, len(asked), _BATCH):
                    part = wanted[first:first + _BATCH]
                    places, near = beam_search(points, links, start, part, max(BEAM, 2 * count))
                    for query, where, products in zip(asked[first:first + _BATCH], places.tolist(), near.tolist()):
                        hits = best.get(query, [])
                        # One vector more than wanted, as the query's own vector may be among them.
                        hits += [(-product, vec_id) for place, product in zip(where[:count + 1], products)
                                 if place >= 0 for vec_id in ids[place] if vec_id != query]
                        best[query] = sorted(hits)[:count]
        hit = pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(best, pa.int64()),
             pa.array([[{"away": a, "vec_id": v} for a, v in hits] for hits in best.values()], hit)],
            ["query_id", "found"])

    return run
