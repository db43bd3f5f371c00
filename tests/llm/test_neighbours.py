"""Tests for vantage-point tree k-NN search against brute-force search."""

import math

import numpy as np
import pytest

from mixlake.llm import queries
from mixlake.llm.neighbours import (
    KnnSearch,
    VantagePointTree,
    find_nearest_neighbours,
    recall,
)
from mixlake.operators.frames import create_local_df
from mixlake.statements import load_statement
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def test_factor_one_is_exact_and_larger_factor_trades_recall_for_fewer_comparisons():
    ids = np.arange(6000)
    points = np.random.default_rng(0).normal(size=(6000, 5))
    distances = np.linalg.norm(points[:100, None] - points, axis=2)
    true_neighbours = np.argsort(distances)[:, 1:11]
    tree = VantagePointTree(ids, points)
    exact, approximate = (
        KnnSearch(tree, ids[:100], points[:100], 10, factor) for factor in (1, 2)
    )
    assert (exact.ids == true_neighbours).all()
    assert approximate.compared < exact.compared < distances.size / 2
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    true_neighbours, approximate.ids, strict=True
                )
            ]
        )
        >= 0.9
    )
    assert (approximate.distances <= 2 * exact.distances).all()


def test_handles_ties_duplicates_and_invalid_vectors_across_shards(spark):
    grid = np.random.default_rng(1).integers(1, 5, (200, 3)).astype(float).tolist()
    valid_vectors = dict(
        enumerate([*grid, *[[2.0, 2.0, 2.0]] * 100, [1.0, 2.0], [1.0, 3.0], [5.0]])
    )
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 1000),
        (0, valid_vectors[0]),
        (None, [1.0, 1.0, 1.0]),
    ]
    vectors = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score", "3 AS query_id"
    )
    neighbours = find_nearest_neighbours(
        vectors, vectors, 4, factor=1, shard_values=300, block_values=500, leaf_size=4
    )
    expected = []
    for query_id, query in valid_vectors.items():
        candidates = [
            (i, vector)
            for i, vector in valid_vectors.items()
            if i != query_id and len(vector) == len(query)
        ]
        ranked = sorted(
            (math.sqrt(np.square(np.subtract(query, vector)).sum()), i)
            for i, vector in candidates
        )
        expected += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(ranked[:4], 1)
        ]
    assert_same_rows(collect_rows(neighbours), expected, neighbours.columns)


def test_handles_empty_input_and_rejects_invalid_factor(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    single_vector_df = create_local_df(spark, [(1, [1.0])], SCHEMA)
    for vectors, query_vectors in (
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ):
        assert collect_rows(find_nearest_neighbours(vectors, query_vectors)) == []
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbours(single_vector_df, single_vector_df, factor=0.5)


def test_query_meets_recall_target(spark, large_dir):
    neighbours = queries.nearest_vectors(spark, large_dir)
    with connect_duckdb(large_dir) as connection:
        exact = connection.sql(load_statement("exact_nearest_vectors")).fetchall()
    assert recall(neighbours, create_local_df(spark, exact, neighbours.schema)) >= 0.99
