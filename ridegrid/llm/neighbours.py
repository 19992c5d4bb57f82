"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt to shards and queries to blocks; each pair of a shard and a
block is one task group that builds the shard's tree and sends the block down
together. A query skips a branch when the triangle inequality, relaxed by a
factor, rules out anything nearer than what it has found.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.session import ship_package

LEAF_ROWS = 1024


@dataclass
class _Node:
    rows: np.ndarray
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inner: "_Node | None" = None
    outer: "_Node | None" = None


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((points - to) ** 2).sum(axis=1), 0))


def build_tree(points: np.ndarray, rows: np.ndarray | None = None, leaf_rows: int = LEAF_ROWS) -> _Node:
    """Halve the points by their distance to a vantage point until leaves are small.

    The vantage point is the one farthest from the centre. Points that all lie at
    one distance, such as copies, stay in one leaf.
    """
    rows = np.arange(len(points)) if rows is None else rows
    if len(rows) <= leaf_rows:
        return _Node(rows)
    own = points[rows]
    vantage = own[np.argmax(_distances(own, own.mean(axis=0)))]
    away = _distances(own, vantage)
    radius = float(np.median(away))
    inside = away <= radius
    if inside.all():
        inside = away < radius
    if inside.all() or not inside.any():
        return _Node(rows)
    return _Node(rows, vantage, radius, build_tree(points, rows[inside], leaf_rows),
                 build_tree(points, rows[~inside], leaf_rows))


class TreeSearch:
    """Finds, for a block of queries, the ``k`` largest inner products in one shard.

    One more coordinate gives all points the same norm and the queries 0, which
    makes the largest inner product the smallest distance.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, k: int, factor: float):
        norms = (vectors ** 2).sum(axis=1)
        self.square = float(norms.max())
        self.points = np.hstack([vectors, np.sqrt(self.square - norms)[:, None]])
        self.vectors, self.ids, self.k, self.factor = vectors, ids, k, factor
        self.tree = build_tree(self.points)

    def __call__(self, queries: np.ndarray, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, vector row, score) of the nearest, in no order."""
        self.queries, self.query_ids = queries, query_ids
        self.flat = np.hstack([queries, np.zeros((len(queries), 1))])
        self.query_squares = (queries ** 2).sum(axis=1)
        self.worst = np.full(len(queries), -np.inf)  # k-th best product so far
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self._visit(self.tree, np.arange(len(queries)))
        return self.found

    def _reach(self, q: np.ndarray) -> np.ndarray:
        """Distance beyond which nothing improves a query's result, times the factor."""
        with np.errstate(invalid="ignore"):
            reach = np.sqrt(np.maximum(self.query_squares[q] + self.square - 2 * self.worst[q], 0))
        return self.factor * reach * (1 + 1e-9) + 1e-9

    def _visit(self, node: _Node, q: np.ndarray) -> None:
        if not len(q):
            return
        if node.vantage is None:
            self._scan(node.rows, q)
            return
        away = _distances(self.flat[q], node.vantage)
        near = away <= node.radius
        self._visit(node.inner, q[near])
        self._visit(node.outer, q[~near])
        reach = self._reach(q)
        self._visit(node.outer, q[near & (away + reach >= node.radius)])
        self._visit(node.inner, q[~near & (away - reach <= node.radius)])

    def _scan(self, rows: np.ndarray, q: np.ndarray) -> None:
        near = self.queries[q] @ self.vectors[rows].T
        slack = 1e-12 * (1 + self.square)
        a, b = np.nonzero(near >= (self.worst[q] - slack)[:, None])
        other = self.ids[rows[b]] != self.query_ids[q[a]]
        a, b = q[a[other]], rows[b[other]]
        # summed alike for every pair, so that equal vectors get equal scores
        score = np.concatenate([(self.queries[a[i:i + 65536]] * self.vectors[b[i:i + 65536]]).sum(axis=1)
                                for i in range(0, len(a), 65536)]) if len(a) else np.zeros(0)
        again = np.isin(self.found[0], q)
        query = np.concatenate([self.found[0][again], a])
        row = np.concatenate([self.found[1][again], b])
        score = np.concatenate([self.found[2][again], score])
        order = np.lexsort((self.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        first = np.concatenate([[True], query[1:] != query[:-1]]) if len(query) else np.zeros(0, bool)
        starts = np.flatnonzero(first)
        rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
        last = rank == self.k - 1
        self.worst[query[last]] = score[last]
        keep = rank < self.k
        self.found = tuple(np.concatenate([old[~again], new[keep]])
                           for old, new in zip(self.found, (query, row, score)))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not all zero."""
    value = vector.cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0,
                       shard_rows: int = 16_384, block_rows: int = 65_536, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the
    smaller id. Both tables hold an id and an array of numbers; a query never
    finds vectors with its own id. ``factor`` below 1 skips more branches and may
    miss neighbours; 1 is exact. Null and zero vectors and those with null or
    non-finite components take no part; vectors of different lengths are never
    compared. With fewer than ``k`` candidates all are returned; empty tables give
    no rows. Repeated rows count as separate vectors. Other columns are not used.

    No group exceeds ``shard_rows`` vectors and ``block_rows`` queries by much,
    whatever the data: both are dealt by a hash of the id.
    """
    ship_package(vectors.sparkSession)

    def dealt(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        usable = rows.where(_usable(F.col(vector_col))).select(
            F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("width"))
        parts = max(1, math.ceil(usable.count() / size))
        return usable.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")), parts

    held, shards = dealt(vectors, shard_rows, "shard")
    asked, blocks = dealt(queries, block_rows, "block")
    keys = ["width", "shard", "block"]
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.table({"query_id": block["id"].slice(0, 0), "vec_id": shard["id"].slice(0, 0),
                             "score": pa.array([], pa.float64())})
        ids = shard["id"].to_numpy()
        find = TreeSearch(_matrix(shard["vector"]), ids, k, factor)
        query, row, score = find(_matrix(block["vector"]), block["id"].to_numpy())
        return pa.table({"query_id": block["id"].take(pa.array(query)), "vec_id": shard["id"].take(pa.array(row)),
                         "score": pa.array(score)})

    kind = vectors.schema[id_col].dataType.simpleString()
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, f"query_id {kind}, vec_id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
