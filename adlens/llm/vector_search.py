"""Exact top-k search by inner product with an impact-ordered index, score at a time.

Vectors have integer components. In the index, the values of each component are divided into
narrow segments of equal width, and each vector is posted to one segment of every component.
The impact of a segment is the product of the query's value and the segment's middle. Postings
are taken up by falling impact, component by component, for many queries together, and their
impacts are added to the scores. What is still to come is bounded for each query, and so is
the distance between impacts and true products. A query stops once so few vectors can still
reach its k-th best score that exact products cost less than more postings. These vectors,
and only they, are scored exactly. Later parts of a task's vectors start from the k-th best
score that earlier ones reached.

The vectors are divided over the tasks, and every block of queries is sent to all of them;
each task returns its best k, of which the best k are taken for every query. Every query is
still compared with every vector, so the work grows with both.

Defined results: vectors that are null or hold null or non-finite values take no part, nor do
null ids; vectors of different lengths are never compared; rows that repeat an id are separate
candidates, none of which answers a query of that id; a query id on several rows gets one
result, in which each candidate has its best score with any of these rows; ties go to the
smaller id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import stored

# Segments of a component in the index.
LEVELS = 64
# Shares of the possible impact after which a search looks whether it can stop early.
CHECKS = (0.5, 0.75)
# Queries that are scored together.
TOGETHER = 128


class ImpactIndex:
    """An impact-ordered index of the integer vectors of one task."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        low, high = self.vectors.min(axis=0).astype(float), self.vectors.max(axis=0).astype(float)
        width = np.maximum((high - low) / LEVELS, 1e-9)
        segment = np.minimum((self.vectors - low) // width, LEVELS - 1)
        #: The middle of the segment that each vector is posted to, by component.
        self.middle = (low + (segment + 0.5) * width).T.copy()
        # The furthest that a value is from its segment's middle, with room for rounding.
        self.error = np.abs(self.vectors.T - self.middle).max(axis=1) + 1e-9 * np.maximum(np.abs(low), np.abs(high))
        self.least, self.most = self.middle.min(axis=1), self.middle.max(axis=1)
        self.rescored = 0

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, reached: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, places and scores of its ``k`` best vectors but those with the id in
        ``own``; only scores of at least ``reached`` matter, which is updated."""
        q = queries.astype(np.float64)
        # Between these bounds lies the impact of each component for each query.
        ends = np.stack([q * self.least, q * self.most])
        low, high = ends.min(axis=0), ends.max(axis=0)
        spread = (high - low).max(axis=0)
        order = np.argsort(-spread, kind="stable")
        error = np.abs(q) @ self.error + 1e-3
        scores = np.zeros((len(q), len(self.ids)))
        scores[own[:, None] == self.ids] = -np.inf
        stops = [*np.searchsorted(np.cumsum(spread[order]), np.array(CHECKS) * spread.sum()), len(order)]
        running, found, done = np.arange(len(q)), [None] * len(q), 0
        for stop in stops:
            taken, rest = order[done:stop], order[stop:]
            scores[running] += q[np.ix_(running, taken)] @ self.middle[taken]
            done = max(done, stop)
            still = []
            for i in running:
                sure = reached[i]
                if len(self.ids) > k:
                    sure = max(sure, np.partition(scores[i], len(self.ids) - k)[-k] + low[i, rest].sum() - error[i])
                possible = np.flatnonzero((scores[i] + high[i, rest].sum() + error[i] >= sure) & (scores[i] > -np.inf))
                if len(rest) and len(possible) > max(4 * k, len(self.ids) // 50):
                    still.append(i)
                    continue
                exact = self.vectors[possible] @ queries[i]
                self.rescored += len(possible)
                best = np.lexsort((self.ids[possible], -exact))[:k]
                found[i] = possible[best], exact[best]
                if len(best) == k:
                    reached[i] = max(reached[i], exact[best[-1]])
            running = np.array(still, np.int64)
            if not len(running):
                break
        return found


def integer_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``(id, vector)`` with each component turned into ``floor(scale * x)``; unusable rows are left out."""
    x = F.transform(vector_column, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (table.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & usable)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(x, lambda v: F.floor(v * scale)).alias("vector")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 20_000,
          part: int = 16_000) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors of largest inner product for each query.

    Both tables are ``(id, vector)`` with integer vectors. At most ``block`` queries are sent
    to the tasks at once; tasks index ``part`` vectors at a time.
    """
    spark = vectors.sparkSession
    blocks = -(-queries.count() // block)
    found = []
    for number in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toPandas()
        shared = spark.sparkContext.broadcast(
            (own["id"].to_numpy(np.int64), [np.asarray(v, np.int64) for v in own["vector"]]))
        best = vectors.mapInArrow(_searcher(shared, k, part), "query_id long, id long, place long, score long")
        # A candidate counts once for each query id, with its best score.
        each = best.groupBy("query_id", "id", "place").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        ranked = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # Each block is finished before the next one is read and sent.
        found.append(stored(ranked.select("query_id", "rank", "id", "score"), "nearest"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    return reduce(DataFrame.unionByName, found)


def _searcher(shared, k: int, part: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = shared.value
        lengths = np.array([len(v) for v in vectors])
        reached, place = np.full(len(ids), -np.inf), TaskContext.get().partitionId() << 33
        for own_ids, own_vectors in _indexable(batches, part):
            index = ImpactIndex(own_ids, own_vectors)
            fitting = np.flatnonzero(lengths == own_vectors.shape[1])
            for start in range(0, len(fitting), TOGETHER):
                group = fitting[start:start + TOGETHER]
                best = reached[group]
                results = index.search(np.array([vectors[i] for i in group]), ids[group], k, best)
                reached[group] = best
                sizes = [len(near) for near, _ in results]
                near = np.concatenate([near for near, _ in results])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[group], sizes)), pa.array(index.ids[near]), pa.array(near + place),
                     pa.array(np.concatenate([scores for _, scores in results]))],
                    names=["query_id", "id", "place", "score"])
            place += len(own_ids)

    return search


def _indexable(batches: Iterable[pa.RecordBatch], part: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors in blocks of equal length and at most about ``part`` rows."""
    held: dict[int, list] = {}
    for batch in batches:
        for row_id, vector in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
            rows = held.setdefault(len(vector), [])
            rows.append((row_id, vector))
            if len(rows) >= part:
                yield np.array([r for r, _ in rows], np.int64), np.array([v for _, v in rows], np.int64)
                rows.clear()
    for rows in held.values():
        if rows:
            yield np.array([r for r, _ in rows], np.int64), np.array([v for _, v in rows], np.int64).reshape(len(rows), -1)
