"""Exact top-k search by inner product with KD-trees over shards of the vectors."""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportfold.sources.tables import read_table

SHARD_ROWS = 8192  # in one tree
SHARDS_TOGETHER = 8  # searched in turn by one task, each with the best scores so far
QUERY_BLOCK = 2048
LEAF_ROWS = 256


class KDTree:
    """Median splits along the widest side, with a tight box around the rows of every node."""

    def __init__(self, points: np.ndarray):
        self.order, self.low, self.high, self.below, self.rows = np.arange(len(points)), [], [], [], []
        self._add(points, 0, len(points))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _add(self, points: np.ndarray, start: int, end: int) -> int:
        rows, node = self.order[start:end], len(self.rows)
        own = points[rows]
        low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low), self.high.append(high), self.rows.append((start, end)), self.below.append(None)
        side = int(np.argmax(high - low))
        if end - start > LEAF_ROWS and high[side] > low[side]:
            middle = (end - start) // 2
            self.order[start:end] = rows[np.argpartition(own[:, side], middle)]
            self.below[node] = (self._add(points, start, start + middle), self._add(points, start + middle, end))
        return node


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    chosen = np.lexsort((ids, -scores))[:k]
    return scores[chosen], ids[chosen]


def search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int,
           found: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Improve ``found``, the best (scores, ids) of each query, with the rows of one shard.

    Nodes are visited by the largest inner product their box allows; the search of a query ends when
    that falls below its k-th best score, which earlier shards may have set.
    """
    tree = KDTree(points)
    bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    for i, query in enumerate(queries):
        bound, (scores, best) = bounds[i], found[i]
        least = scores[-1] if len(scores) == k else None
        heap = [(-bound[0], 0)]
        while heap:
            top, node = heapq.heappop(heap)
            if least is not None and -top < least:
                break
            if tree.below[node]:
                for child in tree.below[node]:
                    heapq.heappush(heap, (-bound[child], child))
                continue
            start, end = tree.rows[node]
            rows = tree.order[start:end]
            new = points[rows] @ query
            keep = ids[rows] != own[i]
            if least is not None:
                keep &= new >= least
            if keep.any():
                scores, best = _best(np.concatenate([scores, new[keep]]), np.concatenate([best, ids[rows][keep]]), k)
                least = scores[-1] if len(scores) == k else None
        found[i] = scores, best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return values.reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector array<bigint>``; returns query_id, rank, vec_id, score. Ties go
    to the smaller id; rows with the query's own id, NULL ids and vectors of another length take no
    part; repeated rows count once; with fewer than ``k`` others all are returned. Scores are exact;
    those beyond 64 bits are cut to its range. Every block of queries meets every group of shards
    once, in a task of bounded size.
    """
    rows, asked = [df.where("vec_id is not null").select("vec_id", "vector", F.size("vector").alias("dim")).distinct()
                   for df in (vectors, queries)]
    n_rows, n_asked = rows.count(), asked.count()
    groups, blocks = -(-n_rows // (SHARD_ROWS * SHARDS_TOGETHER)) or 1, -(-n_asked // QUERY_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = F.xxhash64("vec_id", F.lit("place"))
    left = rows.withColumn("part", F.pmod(place, F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    right = asked.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn("part", every(groups))

    def task(points: pa.Table, wanted: pa.Table) -> pa.Table:
        own = wanted["vec_id"].to_numpy()
        found = [(np.empty(0), np.empty(0, "int64")) for _ in own]
        if len(own) and len(points):
            ids, x, q = points["vec_id"].to_numpy(), _matrix(points["vector"]), _matrix(wanted["vector"])
            largest = reduce(lambda a, b: a * b, (max(abs(int(m.min())), abs(int(m.max()))) for m in (x, q)))
            exact = "float64" if largest * x.shape[1] < 2 ** 53 else object
            x, q = x.astype(exact), q.astype(exact)
            for start in range(0, len(ids), SHARD_ROWS):
                search(x[start:start + SHARD_ROWS], ids[start:start + SHARD_ROWS], q, own, k, found)
        limit = 2 ** 63
        return pa.table({
            "query_id": np.repeat(own, [len(s) for s, _ in found]),
            "vec_id": np.concatenate([i for _, i in found] or [np.empty(0, "int64")]).astype("int64"),
            "score": pa.array([min(max(int(s), -limit), limit - 1) for scores, _ in found for s in scores], pa.int64())})

    keys = ["dim", "part", "block"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(task, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` nearest embeddings, by inner product of components quantised to 1 / ``scale``, of each
    embedding whose id is a multiple of ``every``."""
    vectors = read_table(spark, root, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
