"""Approximate nearest neighbours by cosine, from a few random projections.

A random Gaussian projection to ``dims`` dimensions keeps distances in a known
way: the squared projected distance over the squared true one follows a
chi-square distribution.  A kd-tree yields points by rising projected distance;
each is verified on the original vectors, until the test says that a nearer one
would most likely have shown up already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMS = 16  # even, as the distribution then has a closed form
CERTAINTY = 0.9
SHARD = 8192   # vectors in a tree
BLOCK = 1024   # queries that meet a tree in one task
LEAF = 32
STEP = 64       # points verified before the first stopping test; later steps are an eighth of what came before


def chi_square_limit(certainty: float, dims: int) -> float:
    """The value that a chi-square variable of ``dims`` (even) degrees stays below with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        beyond = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dims // 2))
        low, high = (x, high) if 1 - beyond < certainty else (low, x)
    return high


class KdTree:
    """Points in leaves of up to ``LEAF``, cut at the median of the widest side; each leaf has its bounds."""

    def __init__(self, points: np.ndarray) -> None:
        self.points, self.leaves, low, high = points, [], [], []
        todo = [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            least, most = points[rows].min(0), points[rows].max(0)
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                low.append(least)
                high.append(most)
            else:
                order = rows[np.argsort(points[rows, int((most - least).argmax())], kind="stable")]
                todo += [order[:len(order) // 2], order[len(order) // 2:]]
        self.low, self.high = np.array(low), np.array(high)

    def rising(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All points by rising squared distance to ``point``, with these distances, a batch at a time.

        A point is given out once it is nearer than every leaf that is still closed.
        """
        away = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        least = (away * away).sum(1)
        order = np.argsort(least, kind="stable")
        rows, square, at, step = np.empty(0, np.int64), np.empty(0), 0, 8
        while at < len(order):
            opened = np.concatenate([self.leaves[i] for i in order[at:at + step]])
            rows = np.append(rows, opened)
            square = np.append(square, ((self.points[opened] - point) ** 2).sum(1))
            at, step = at + step, step * 4
            ready = np.flatnonzero(square <= (least[order[at]] if at < len(order) else math.inf))
            ready = ready[np.argsort(square[ready], kind="stable")]
            yield rows[ready], square[ready]
            later = square > (least[order[at]] if at < len(order) else math.inf)
            rows, square = rows[later], square[later]


def _steps(batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, float]]:
    """The rows to verify at once, each time with the least distance among them."""
    seen = 0
    for rows, square in batches:
        at = 0
        while at < len(rows):
            size = max(STEP, seen // 8)
            yield rows[at:at + size], square[at]
            at, seen = at + size, seen + size


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int,
           dims: int, certainty: float) -> tuple[list[tuple[int, int, float]], int]:
    """(query, point, cosine) for the ``k`` nearest that each query finds among ``points``, and how many it verified."""
    lengths = np.sqrt((points * points).sum(1))
    project = np.random.default_rng(points.shape[1]).standard_normal((points.shape[1], dims))
    tree, limit = KdTree(np.einsum("ij,jk->ik", points / lengths[:, None], project)), chi_square_limit(certainty, dims)
    found, verified = [], 0
    for query, own in zip(queries, query_ids):
        length = math.sqrt((query * query).sum())
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for rows, least in _steps(tree.rising(np.einsum("j,jk->k", query / length, project))):
            # Unit vectors with cosine c are the square root of 2 - 2c apart.
            if len(best) >= k and least > limit * max(2 - 2 * best[-1], 0) + 1e-12:
                break
            rows = rows[ids[rows] != own]
            verified += len(rows)
            cosine = (points[rows] * query).sum(1) / (lengths[rows] * length)
            if len(best) >= k:
                nearer = cosine >= best[-1]
                rows, cosine = rows[nearer], cosine[nearer]
            if not len(rows):
                continue
            best, best_ids = np.append(best, cosine), np.append(best_ids, ids[rows])
            top = np.lexsort((best_ids, -best))
            top = top[np.sort(np.unique(best_ids[top], return_index=True)[1])][:k]  # an id stored twice counts once
            best, best_ids = best[top], best_ids[top]
        found += [(int(own), int(i), float(c)) for i, c in zip(best_ids, best)]
    return found, verified


def nearest_neighbours(points: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", dims: int = DIMS, certainty: float = CERTAINTY) -> DataFrame:
    """``query_id, rank, id_col, score``: for each query its ``k`` nearest points, ties to the smaller id.

    ``queries`` has the columns of ``points``; a point with the query's own id is
    not its neighbour.  Only vectors of equal length are compared, and those that
    are null, zero, or hold null or non-finite components take no part, nor do
    rows without an id.  Rows that share an id count as one, which is as near as the
    nearest of them.  Points and queries are dealt out in blocks of bounded
    size, and every block of queries meets every block of points.
    """
    def ready(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
        return rows.where(F.col(id_col).isNotNull() & fine & F.exists(vector, lambda x: x != 0)).select(
            F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("vector"),
            F.size(vector).alias("size"))

    points, queries = ready(points), ready(queries)
    shards, blocks = -(-points.count() // SHARD) or 1, -(-queries.count() // BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.select("*", deal(shards).alias("shard")).select("*", every(blocks).alias("block"))
    right = queries.select("*", deal(blocks).alias("block")).select("*", every(shards).alias("shard"))

    def matrix(rows: pa.Table) -> np.ndarray:
        return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)

    def meet(points: pa.Table, queries: pa.Table) -> pa.Table:
        found = search(matrix(queries), queries["id"].to_numpy(), matrix(points), points["id"].to_numpy(),
                       k, dims, certainty)[0] if len(points) and len(queries) else []
        query, near, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "near": pa.array(near, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    keys = ["shard", "block", "size"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "query_id long, near long, score double")
    found = found.groupBy("query_id", "near").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "near"))
    return found.select("query_id", rank.cast("int").alias("rank"), F.col("near").alias(id_col), "score").where(
        F.col("rank") <= k)
