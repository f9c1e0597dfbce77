"""Exact nearest neighbours by inner product: a ball tree per shard, searched by branch and bound."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chorus.llm.common import save

#: Vectors per shard: a shard's tree must fit a task's memory, and every query visits every shard.
SHARD_ROWS = 8192
LEAF_ROWS = 256
#: Scores above this are not exact in floating point.
EXACT = 2.0 ** 53


def nearest(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): per query the k vectors with the highest inner product.

    Both tables hold vec_id and an integer `vector` (array of long). Candidates are all
    vectors but those with the query's own id; ties go to the smaller vec_id, and a query with fewer
    candidates returns them all. A shorter vector counts as filled up with zeros. Rows with a
    null id or vector take no part. A query id that repeats is asked once, with the smallest of
    its vectors; repeated vectors are candidates each. Scores beyond 64 bits are held at its ends.

    The vectors are dealt into shards of about `shard_rows`. A query first searches one shard;
    its k-th score there bounds the k-th score of all, so the search of the others starts with
    it and skips every ball whose upper bound is lower. Only queries are copied, once per shard.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    queries = queries.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(
        F.min("vector").alias("vector"))
    shards = max(1, -(-vectors.count() // shard_rows))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    rows = vectors.select(home.alias("shard"), F.lit(0).alias("asks"), "vec_id", "vector", F.lit(None).cast("long").alias("floor"))
    asks = queries.select("vec_id", "vector", home.alias("home"))
    first = save(_search(rows.unionByName(asks.select(
        F.col("home").alias("shard"), F.lit(1).alias("asks"), "vec_id", "vector",
        F.lit(None).cast("long").alias("floor"))), shards, k), "first-shard")
    floors = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(
        F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "floor")
    others = asks.join(floors, "vec_id", "left").withColumn(
        "shard", F.explode(F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array("home"))))
    rest = _search(rows.unionByName(others.select(
        "shard", F.lit(1).alias("asks"), "vec_id", "vector", "floor")), shards, k) if shards > 1 else first.limit(0)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(rows: DataFrame, shards: int, k: int) -> DataFrame:
    """Each shard's vectors come first and form its tree; its queries follow in batches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            for part in _runs(batch):
                if part.column(0)[0].as_py() != shard:
                    shard, held, tree = part.column(0)[0].as_py(), [], None
                if not part.column(1)[0].as_py():
                    held.append(part)
                    continue
                tree = tree or BallTree(*_arrays(held))
                found = [(q, v, s) for q, vector, floor in zip(*(part.column(c).to_pylist() for c in (2, 3, 4)))
                         for s, v in tree.search(vector, k, q, floor)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                     ["query_id", "vec_id", "score"])

    return rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(
        run, "query_id long, vec_id long, score long")


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut where the shard or the kind of row changes."""
    kind = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _arrays(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    ids = [part.column(2).to_numpy() for part in parts]
    vectors = [v for part in parts for v in part.column(3).to_pylist()]
    width = max(map(len, vectors), default=0)
    filled = np.array([v + [0] * (width - len(v)) for v in vectors], np.int64).reshape(len(vectors), width)
    return np.concatenate(ids) if ids else np.empty(0, np.int64), filled


class BallTree:
    """Balls around halves of the vectors, down to leaves of LEAF_ROWS."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.floats = vectors.astype(np.float64)
        self.largest = np.abs(self.floats).max(initial=0)
        self.nodes: list[tuple[int, int, int, int]] = []  # first row, end, children (0: none)
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        order = np.arange(len(ids))
        if len(ids):
            self._grow(order, 0, len(ids))
        self.ids, self.vectors, self.floats = ids[order], vectors[order], self.floats[order]
        self.centre, self.radius = np.array(self.centres), np.array(self.radii)

    def _grow(self, order: np.ndarray, start: int, end: int) -> int:
        points = self.floats[order[start:end]]
        centre = points.mean(axis=0)
        away = np.linalg.norm(points - centre, axis=1)
        node = len(self.nodes)
        self.nodes.append((start, end, 0, 0))
        self.centres.append(centre)
        self.radii.append(float(away.max()))
        if end - start > LEAF_ROWS:
            # Halve along the line from the point farthest from the centre to the one farthest from it.
            one = points[away.argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            order[start:end] = order[start:end][np.argsort(points @ (other - one), kind="stable")]
            half = (start + end) // 2
            self.nodes[node] = (start, end, self._grow(order, start, half), self._grow(order, half, end))
        return node

    def search(self, query: list[int], k: int, own: int, floor: int | None) -> list[tuple[int, int]]:
        """(score, id) of at most k best vectors at or above the floor, without the query's own id."""
        if not len(self.ids):
            return []
        width = self.vectors.shape[1]
        ask = np.array((query + [0] * width)[:width], np.int64)
        point = ask.astype(np.float64)
        norm = np.linalg.norm(point)
        bounds = self.centre @ point + norm * self.radius
        bounds += 1e-9 * (norm * (np.linalg.norm(self.centre, axis=1) + self.radius)) + 1  # rounding
        exact = self.largest * np.abs(point).sum() < EXACT
        best: list[tuple[int, int]] = []  # heap of (score, -id), the worst first
        least = -np.inf if floor is None else floor
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= least:
            start, end, *children = self.nodes[heapq.heappop(queue)[1]]
            if children[0]:
                for child in children:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            if exact:
                scores = (self.floats[start:end] @ point).astype(np.int64)
            else:
                wide = self.vectors[start:end].astype(object) @ ask.astype(object)
                scores = np.array([min(max(s, -1 << 63), (1 << 63) - 1) for s in wide], np.int64)
            for at in np.flatnonzero((scores >= least) & (self.ids[start:end] != own)):
                entry = (int(scores[at]), -int(self.ids[start + at]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            if len(best) == k:
                least = max(least, best[0][0])
        return [(score, -vec_id) for score, vec_id in best]
