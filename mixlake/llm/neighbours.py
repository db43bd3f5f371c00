"""Euclidean k-nearest-neighbour search using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so task size does not grow with the table or
with skew from identical vectors. Every block searches every shard's tree, and the per-shard top-k results are merged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from mixlake.session import materialize

# Well above the relative error of any computed distance, so rounding never prunes a true neighbour.
_DISTANCE_TOLERANCE = 1e-9


class _SplitNode(NamedTuple):
    """Internal node: ``inner`` holds rows within ``radius`` of ``vantage``, and ``outer`` those at or beyond it."""

    vantage: np.ndarray
    radius: float
    inner: _SplitNode | np.ndarray
    outer: _SplitNode | np.ndarray


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))


class VantagePointTree:
    """Splits ``vectors`` at the median distance to a vantage point until each leaf has at most ``leaf_size`` rows."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self._leaf_size = leaf_size
        self.root = self._grow(np.argsort(ids))

    def _grow(self, rows: np.ndarray) -> _SplitNode | np.ndarray:
        if len(rows) <= self._leaf_size:
            return rows
        points = self.vectors[rows]
        vantage = self.vectors[
            rows[_euclidean_distances(points, points.mean(axis=0)).argmax()]
        ]
        distances = _euclidean_distances(points, vantage)
        inner, outer = np.array_split(np.argsort(distances, kind="stable"), 2)
        return _SplitNode(
            vantage,
            distances[outer[0]],
            self._grow(rows[inner]),
            self._grow(rows[outer]),
        )


class KnnSearch:
    """Batched search for each query's ``k`` nearest ``ids`` and ``distances``. Unfilled slots have infinite distance.

    By the triangle inequality, a query's distance to a split boundary is a lower bound on its distance to any point on
    the other side. That subtree is pruned if ``factor`` times the bound exceeds the query's current k-th best distance.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ) -> None:
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._factor = factor
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0
        query_idx = np.arange(len(queries))
        self._visit_home(tree.root, query_idx)
        self._visit_others(
            tree.root, query_idx, np.zeros(len(queries)), np.ones(len(queries), bool)
        )

    def _visit_home(self, node: _SplitNode | np.ndarray, query_idx: np.ndarray) -> None:
        """Scan the leaf containing each query to get an initial pruning distance."""
        if not isinstance(node, _SplitNode):
            self._scan(node, query_idx)
        elif len(query_idx):
            is_inner = (
                _euclidean_distances(self._queries[query_idx], node.vantage)
                < node.radius
            )
            self._visit_home(node.inner, query_idx[is_inner])
            self._visit_home(node.outer, query_idx[~is_inner])

    def _visit_others(
        self,
        node: _SplitNode | np.ndarray,
        query_idx: np.ndarray,
        bound: np.ndarray,
        visited: np.ndarray,
    ) -> None:
        unpruned = bound * self._factor <= self.distances[query_idx, -1]
        query_idx = query_idx[unpruned]
        bound = bound[unpruned]
        visited = visited[unpruned]
        if not isinstance(node, _SplitNode):
            self._scan(node, query_idx[~visited])
        elif len(query_idx):
            distances = _euclidean_distances(self._queries[query_idx], node.vantage)
            far_bound = np.maximum(
                bound,
                np.abs(distances - node.radius)
                - _DISTANCE_TOLERANCE * (distances + node.radius),
            )
            for child, same_side in (
                (node.inner, distances < node.radius),
                (node.outer, distances >= node.radius),
            ):
                self._visit_others(
                    child,
                    query_idx,
                    np.where(same_side, bound, far_bound),
                    visited & same_side,
                )

    def _scan(self, rows: np.ndarray, query_idx: np.ndarray) -> None:
        """Prefilter a leaf with a matrix product, then compute exact candidate distances and update the top k."""
        queries = self._queries[query_idx]
        points = self._tree.vectors[rows]
        ids = self._tree.ids[rows]
        self.compared += len(query_idx) * len(rows)
        squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        is_candidate = squared_norms * (
            1 - _DISTANCE_TOLERANCE
        ) - 2 * queries @ points.T <= np.square(self.distances[query_idx, -1:])
        query_pos, point_pos = np.nonzero(
            is_candidate & (self._query_ids[query_idx, None] != ids)
        )
        update_idx, inverse = np.unique(query_idx[query_pos], return_inverse=True)
        leaf_distances = np.full((len(update_idx), len(rows)), np.inf)
        for batch in np.array_split(
            np.arange(len(query_pos)), 1 + len(query_pos) * points.shape[1] // 2**20
        ):
            leaf_distances[inverse[batch], point_pos[batch]] = _euclidean_distances(
                queries[query_pos[batch]], points[point_pos[batch]]
            )
        distances = np.hstack([self.distances[update_idx], leaf_distances])
        all_ids = np.hstack(
            [self.ids[update_idx], np.broadcast_to(ids, leaf_distances.shape)]
        )
        top_k = np.lexsort((all_ids, distances))[:, : self.ids.shape[1]]
        self.distances[update_idx] = np.take_along_axis(distances, top_k, axis=1)
        self.ids[update_idx] = np.take_along_axis(all_ids, top_k, axis=1)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float = 2.0,
    shard_values: int = 2**20,
    block_values: int = 2**19,
    leaf_size: int = 128,
) -> DataFrame:
    """Find the ``k`` nearest ``vectors`` for each query, returning ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact distance, with ties
    broken by the smaller id. A ``factor`` of 1 gives an exact search. Larger values prune more, and each returned
    distance is at most ``factor`` times the true distance at that rank. ``shard_values`` and ``block_values`` set the
    approximate number of vector components per shard and per query block.

    A query never matches its own id or a vector of a different dimension, and returns fewer than ``k`` rows if there
    are too few candidates. Null ids, null or zero vectors, and vectors with a null or non-finite component are
    excluded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if factor < 1:
        raise ValueError("The pruning factor must be at least 1")

    def get_num_partitions(df: DataFrame, target_size: int) -> int:
        return 1 + (df.agg(F.sum(size("embedding"))).first()[0] or 0) // target_size

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        keys = {
            bucket_col: pmod(F.hash("vec_id"), lit(num_buckets)),
            "width": size("embedding"),
        }
        replicated = df.withColumns(keys).withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.groupBy("shard", "block", "width")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return pa.table({})
        query_ids, query_matrix = _to_ids_and_matrix(block)
        knn = KnnSearch(
            VantagePointTree(*_to_ids_and_matrix(shard), leaf_size),
            query_ids,
            query_matrix,
            k,
            factor,
        )
        is_match = np.isfinite(knn.distances)
        repeated_ids = np.repeat(query_ids, is_match.sum(axis=1))
        return pa.table(
            {
                "query_id": repeated_ids,
                "vec_id": knn.ids[is_match],
                "score": knn.distances[is_match],
            }
        )

    valid_vectors = materialize(_get_valid_vectors(vectors))
    valid_queries = materialize(_get_valid_vectors(queries))
    num_shards = get_num_partitions(valid_vectors, shard_values)
    num_blocks = get_num_partitions(valid_queries, block_values)
    tiles = group_by_tile(
        valid_vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(group_by_tile(valid_queries, "block", num_blocks, "shard", num_shards))
    candidates = tiles.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved`` (1 if ``exact`` is empty), for tuning ``factor``."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]
