"""Approximate nearest neighbours by stable random projections and kd-trees.

Vectors are projected onto a few random Gaussian directions, where the squared
distance of two vectors is their true squared distance times a chi-square
variable. Every block of rows builds a kd-tree over its projections. A query
takes the tree's leaves in order of projected distance and verifies their
original vectors, until the next leaf lies so far away that, by the chi-square
test, it is unlikely to hold anything nearer than what has been found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PROJECTIONS = 8
LEAF_ROWS = 128
#: Rows and queries that meet in one task.
BLOCK_ROWS = 25_000
BLOCK_QUERIES = 5_000
#: Chance of finding any one true neighbour before the search stops.
CONFIDENCE = 0.98


def _chi_square_quantile(p: float, freedom: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with chance `p`."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(freedom // 2))
        low, high = (x, high) if 1 - tail < p else (low, x)
    return high


class ProjectedTree:
    """A kd-tree over projected points, searched leaf by leaf in order of distance."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.axes = np.random.default_rng(11).normal(size=(vectors.shape[1], PROJECTIONS))
        points = self.vectors @ self.axes
        self.leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            spread = np.ptp(points[rows], axis=0)
            if len(rows) <= LEAF_ROWS or not spread.any():
                self.leaves.append(rows)
                continue
            half = len(rows) // 2
            rows = rows[np.argpartition(points[rows, spread.argmax()], half)]
            todo += [rows[:half], rows[half:]]
        self.low = np.array([points[r].min(axis=0) for r in self.leaves])
        self.high = np.array([points[r].max(axis=0) for r in self.leaves])

    def nearest(self, query_id: int, query: np.ndarray, k: int, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the nearest rows other than the query's own, ties to the smaller id."""
        at = query @ self.axes
        away = (np.maximum(0, np.maximum(self.low - at, at - self.high)) ** 2).sum(axis=1)
        best, ids = np.empty(0), np.empty(0, np.int64)
        rounding = 1e-9 * (1 + at @ at)
        for leaf in np.argsort(away, kind="stable"):
            if len(ids) == k and away[leaf] > stop * best[-1] ** 2 + rounding:
                break
            rows = self.leaves[leaf]
            rows = rows[self.ids[rows] != query_id]
            found = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            best, ids = np.append(best, found), np.append(ids, self.ids[rows])
            order = np.lexsort((ids, best))[:k]
            best, ids = best[order], ids[order]
        return best, ids


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """The `k` nearest rows of `vectors` for every row of `queries`, a row being no neighbour of its own key.

    Returns `query_id, rank, <key>, score`: ranks from 1 by Euclidean distance
    in double precision, ties to the smaller key; all rows where there are
    fewer than `k`. Vectors that are null, all zero, or hold a null or
    non-finite component take no part on either side, nor do null keys. All
    vectors have the same length. Rows are indexed in blocks, each against
    blocks of queries, so neither side is ever whole in one task. Of equal
    vectors only the `k + 1` smallest keys can be neighbours; the rest are
    left out of the index.
    """
    def usable(df: DataFrame) -> DataFrame:
        # Null components compare as neither finite nor zero.
        whole = F.forall("v", lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).filter(
            F.col("id").isNotNull() & F.col("v").isNotNull() & whole & F.exists("v", lambda x: x != 0))

    copies = Window.partitionBy("v").orderBy("id")
    rows = usable(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    asked = usable(queries)
    counts = vectors.agg(F.count(F.lit(1))).first()[0], queries.agg(F.count(F.lit(1))).first()[0]
    blocks, parts = (max(1, -(-n // size)) for n, size in zip(counts, (BLOCK_ROWS, BLOCK_QUERIES)))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = rows.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).select("*", every(parts).alias("part"))
    asked = asked.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")).select("*", every(blocks).alias("block"))
    stop = _chi_square_quantile(confidence, PROJECTIONS)

    def search(data: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(wanted):
            tree = ProjectedTree(data["id"].to_numpy(), np.stack(data["v"].to_list()))
            for query_id, query in zip(wanted["id"], wanted["v"]):
                scores, ids = tree.nearest(query_id, query, k, stop)
                out.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = indexed.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
