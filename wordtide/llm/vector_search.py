"""Exact top-k inner products by MaxScore over per-dimension postings.

Candidates lie in shards and queries in blocks; every pair of a shard and a
block is one task's work.  In a shard, each dimension has a posting list with
its lowest and highest value, which bound what it can add to a query's score.
The dimensions that matter most to a query are essential and traversed for
all candidates; the others are probed only for candidates that can still
reach the k-th best score.  The shards' best are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD, BLOCK, PROBE = 1 << 14, 1 << 11, 8


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if one is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * scale)))


class Postings:
    """Candidates by dimension: row j holds component j of all of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.lists = ids, np.ascontiguousarray(vectors.T)
        self.low, self.high = self.lists.min(axis=1), self.lists.max(axis=1)

    def top(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates other than ``own``, ties to the smaller id."""
        most, least = np.maximum(query * self.low, query * self.high), np.minimum(query * self.low, query * self.high)
        order = np.argsort(least - most, kind="stable")
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0.0)  # the most that terms from here on can add
        first = query @ self.lists[:, : 16 * k]
        first = first[self.ids[: 16 * k] != own]
        bar = np.partition(first, -k)[-k] if len(first) >= k else -np.inf
        # Non-essential terms: the longest tail whose bounds, above the worst case, cannot reach the bar alone.
        spread = np.append(np.cumsum((most - least)[order][::-1])[::-1], 0.0)
        essential = max(1, int(np.argmax(spread < bar - least.sum()))) if bar - least.sum() > 0 else len(order)
        terms = order[:essential]
        score = query[terms] @ self.lists[terms]
        alive = np.flatnonzero((score + rest[essential] >= bar) & (self.ids != own))
        score = score[alive]
        for at in range(essential, len(order), PROBE):
            terms = order[at : at + PROBE]
            score = score + query[terms] @ self.lists[np.ix_(terms, alive)]
            if len(score) > k:
                ok = score + rest[min(at + PROBE, len(order))] >= bar
                alive, score = alive[ok], score[ok]
        best = np.lexsort((self.ids[alive], -score))[:k]
        return self.ids[alive[best]], score[best]


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, own in zip(out, vectors.to_numpy()):
        row[: len(own)] = own
    return out


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` best other vectors of each query.

    ``vectors`` has vec_id (long) and terms (array of long); rows with a null
    in either take no part, and of rows with equal vec_id the lowest vector
    counts.  Missing trailing components are 0.
    """
    vectors = vectors.select("vec_id", "terms").dropna().groupBy("vec_id").agg(F.min("terms").alias("terms"))
    queries = vectors.where(is_query)
    shards, blocks = -(-vectors.count() // SHARD) or 1, -(-queries.count() // BLOCK) or 1
    place = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "terms", every(shards).alias("shard"), place(blocks, 1).alias("block"))
    right = vectors.select("vec_id", "terms", place(shards, 0).alias("shard"), every(blocks).alias("block"))

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            width = max(len(x) for t in (asked, held) for x in t["terms"].to_numpy())
            postings = Postings(held["vec_id"].to_numpy(), matrix(held["terms"], width))
            for own, query in zip(asked["vec_id"].to_numpy(), matrix(asked["terms"], width)):
                ids, scores = postings.top(own, query, k)
                found.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
