"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees the pivots, nearest first.  Vectors that
lie close together see them in a similar order.  Each shard of the vectors keeps an inverted file for
every pivot: which vectors have it among their nearest pivots, and at which
place.  A query reads the files of its own nearest pivots, which ranks the
vectors by the footrule distance between the two orders.  The best of
them are compared with the query exactly.

The queries are given to the shards in blocks of bounded size, and a shard returns its
nearest few for each query, so no pivot's file and no group of equal vectors meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class PermutationIndex:
    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, places: int = 32):
        """``vectors`` and ``pivots`` have unit length."""
        self.pivots, self.places, self.size = pivots, min(places, len(pivots)), len(vectors)
        order = self.order(vectors)
        entries = np.argsort(order, axis=None, kind="stable")
        self.vector, self.place = np.divmod(entries, self.places)
        self.start = np.concatenate([[0], np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))])

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, :self.places]

    def nearest(self, query: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors with the smallest footrule distance to a query's order.
        A pivot outside the nearest ones counts as if it came next after them."""
        closeness = np.zeros(self.size)
        for place, pivot in enumerate(self.order(query[None])[0]):
            own = slice(self.start[pivot], self.start[pivot + 1])
            at = self.place[own]
            # the part of the distance that this pivot saves against two orders without a common pivot
            closeness[self.vector[own]] += (self.places - place) + (self.places - at) - np.abs(place - at)
        if count >= self.size:
            return np.arange(self.size)
        edge = np.partition(closeness, self.size - count)[self.size - count]
        ahead = np.flatnonzero(closeness > edge)
        return np.concatenate([ahead, np.flatnonzero(closeness == edge)[:count - len(ahead)]])  # earlier vectors win ties


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``vector`` as doubles of the rows that can be compared: not
    null, not zero, and without null or non-finite components."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists(v, lambda x: x != 0) & F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), v.alias("vector"))


def search(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 5,
           pivots: int = 128, places: int = 32, compared: float = 0.2, least: int = 500, block: int = 20_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` (cosine) of the ``count``
    vectors found nearest to each query, ties to the smaller id.

    ``compared`` is the share of a shard (at least ``least`` vectors) that is compared
    with a query exactly.  A query isn't its own neighbour.  Vectors that are null, zero or hold null or
    non-finite components take no part, neither as queries nor as neighbours; nor do those
    whose length differs from the query's.
    """
    rows, asked = usable(vectors, key, vector), usable(queries, key, vector)
    drawn = rows.withColumn("draw", F.xxhash64("vector"))  # equal vectors are one pivot
    draws = [r["draw"] for r in drawn.select("draw").distinct().orderBy("draw").limit(pivots).collect()]
    chosen = drawn.where(F.col("draw").isin(draws)).dropDuplicates(["draw"]).orderBy("draw").collect()
    found = None
    waiting: list[tuple[int, list[float]]] = []
    for row in asked.toLocalIterator():
        waiting.append((row["id"], row["vector"]))
        if len(waiting) == block:
            part = _nearest_in_shards(rows, waiting, [r["vector"] for r in chosen], count, places, compared, least)
            found, waiting = part if found is None else found.unionByName(part), []
    if waiting or found is None:
        part = _nearest_in_shards(rows, waiting, [r["vector"] for r in chosen], count, places, compared, least)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")


def _nearest_in_shards(rows: DataFrame, queries: list, pivots: list, count: int, places: int, compared: float,
                       least: int) -> DataFrame:
    groups = {}
    for i, v in queries:
        groups.setdefault(len(v), []).append((i, v))
    by_length = {n: (np.array([i for i, _ in own]), np.array([v for _, v in own])) for n, own in groups.items()}
    pivot_sets = {n: unit(np.array([p for p in pivots if len(p) == n]).reshape(-1, n)) for n in by_length}
    shared = rows.sparkSession.sparkContext.broadcast((by_length, pivot_sets))

    def answer(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch | None:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        (asked, wanted), own_pivots = shared.value[0][vectors.shape[1]], shared.value[1][vectors.shape[1]]
        most = max(least, int(np.ceil(compared * len(ids))))
        # Equal vectors are indexed once; each has its smallest ids, one more than asked for as the query may be among them.
        same: dict[bytes, list[int]] = {}
        for row, v in enumerate(vectors):
            own = same.setdefault(v.tobytes(), [])
            if len(own) <= count:
                own.append(row)
        holders = list(same.values())
        holder_ids, vectors = [ids[own] for own in holders], vectors[[own[0] for own in holders]]
        first_ids, norms = np.array([own[0] for own in holder_ids]), np.linalg.norm(vectors, axis=1)
        index = PermutationIndex(vectors / norms[:, None], own_pivots if len(own_pivots) else unit(vectors[:1]), places)
        out = []
        for query, v in zip(asked, wanted):
            near = index.nearest(v / np.linalg.norm(v), most)
            score = (vectors[near] * v).sum(axis=1) / (norms[near] * np.linalg.norm(v))  # alike for equal vectors
            best = np.lexsort((first_ids[near], -score))[:count + 1]
            found = [holder_ids[i] for i in near[best]]
            found, score = np.concatenate(found), np.repeat(score[best], [len(own) for own in found])
            found, score = found[found != query], score[found != query]
            best = np.lexsort((found, -score))[:count]
            out.append((np.full(len(best), query), found[best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = {}, {}
        for batch in batches:
            ids, lengths = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
            flat, ends = batch.column(1).flatten().to_numpy(), np.cumsum(lengths)
            for n in np.unique(lengths):
                if int(n) in shared.value[0]:
                    own = np.flatnonzero(lengths == n)
                    at = (ends[own] - n)[:, None] + np.arange(n)
                    waiting.setdefault(int(n), []).append((ids[own], flat[at]))
                    size[int(n)] = size.get(int(n), 0) + len(own)
                    if size[int(n)] >= 100_000:
                        yield answer(*map(np.concatenate, zip(*waiting.pop(int(n)))))
                        size[int(n)] = 0
        for own in waiting.values():
            yield answer(*map(np.concatenate, zip(*own)))

    return rows.mapInArrow(shard, "query_id bigint, id bigint, score double")
