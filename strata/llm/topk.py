"""Exact top-k search by inner product, with a KD-tree per shard of the vectors."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.files import read_table

TOP = 20
QUERY_STEP = 20
SCALE = 64
# Vectors of a shard and queries of a block: what one task holds at a time.
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF_ROWS = 128


class BoxTree:
    """A KD-tree over the rows of ``vectors``, split at medians, with a tight box around each node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.low, self.high, self.least_id, self.spans, self.children = [], [], [], [], []
        waiting = [(0, len(ids), -1)]
        while waiting:
            start, stop, parent = waiting.pop()
            own = vectors[order[start:stop]]
            node = len(self.spans)
            self.low.append(own.min(axis=0))
            self.high.append(own.max(axis=0))
            self.least_id.append(ids[order[start:stop]].min())
            self.spans.append((start, stop))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if stop - start > LEAF_ROWS:
                axis = int(np.argmax(self.high[node] - self.low[node])) if own.shape[1] else 0
                middle = (stop - start) // 2
                if own.shape[1]:
                    order[start:stop] = order[start:stop][np.argpartition(own[:, axis], middle, kind="introselect")]
                waiting += [(start, start + middle, node), (start + middle, stop, node)]
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.ids, self.vectors = ids[order], vectors[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that any point of each node's box could have with each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own_id: int, bounds: np.ndarray, best: list, top: int) -> list:
        """``best`` (a heap of ``(score, -id)``) with this tree's better rows, best boxes first.

        A box is skipped once the k-th best row so far beats everything it may hold.
        """
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(best) == top and (-bound, -self.least_id[node]) < best[0]:
                if -bound < best[0][0]:
                    break
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            start, stop = self.spans[node]
            scores = self.vectors[start:stop] @ query
            rows = np.flatnonzero(scores >= best[0][0]) if len(best) == top else range(stop - start)
            for i in rows:
                row = (scores[i], -self.ids[start + i])
                if self.ids[start + i] == own_id:
                    continue
                if len(best) < top:
                    heapq.heappush(best, row)
                elif row > best[0]:
                    heapq.heapreplace(best, row)
        return best


def top_matches(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` highest inner products of every query.

    Both tables have a ``vec_id`` and a ``vector`` of whole numbers as doubles; a vector
    is compared with those of its own length, and never with the row of its own id.
    Equal scores go to the smaller id.  Every block of queries meets every shard of
    vectors once, and the best of all shards are ranked together.  Products must stay
    below 2^53, up to which doubles are exact.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dims", "shard", "block"]
    stored = vectors.select("vec_id", "vector", F.size("vector").alias("dims"), place(shards).alias("shard")).select("*", every(blocks).alias("block"))
    asked = queries.select("vec_id", "vector", F.size("vector").alias("dims"), place(blocks).alias("block")).select("*", every(shards).alias("shard"))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(wanted):
            tree = BoxTree(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()))
            points = np.stack(wanted["vector"].to_numpy())
            for some in np.array_split(np.arange(len(wanted)), -(-len(wanted) // 512)):
                for i, bounds in zip(some, tree.bounds(points[some]), strict=True):
                    own = int(wanted["vec_id"].iloc[i])
                    found += [(own, -minus_id, int(score)) for score, minus_id in tree.search(points[i], own, bounds, [], top)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    matches = stored.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` with components ``floor(64 x)``; vectors with a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return embeddings.filter(F.col("embedding").isNotNull() & finite).select("vec_id", scaled.alias("vector"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = whole_vectors(read_table(spark, tables, "embeddings"))
    return top_matches(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
