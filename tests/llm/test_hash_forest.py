"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.hash_forest import (
    LSHForest,
    ForestSettings,
    _filter_valid_vectors,
    nearest_neighbours,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import create_test_df, read_rows


def vectors(spark, rows):
    return create_test_df(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    )


def recall(result_df, matrix, query_ids):
    scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in to_tuples(result_df)
    }
    assert len(scores) == 10 * len(query_ids)
    assert all(
        score == pytest.approx(math.dist(*matrix[list(pair)]), rel=1e-12)
        for pair, score in scores.items()
    )
    expected = {
        query: np.argsort(np.linalg.norm(matrix - matrix[query], axis=1))[1:11]
        for query in query_ids
    }
    return np.mean(
        [
            (query, vec_id) in scores
            for query, vec_ids in expected.items()
            for vec_id in vec_ids
        ]
    )


@pytest.mark.parametrize("shape", ["unit", "of many lengths", "off centre"])
def test_recall_holds_across_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((3000, 24))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    norms = rng.lognormal(size=(3000, 1))
    matrix = {
        "unit": matrix,
        "of many lengths": matrix * norms,
        "off centre": matrix + 3,
    }[shape]
    df = vectors(spark, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 5 = 0"), settings=ForestSettings(shard_bytes=700_000)
    )
    assert recall(result_df, matrix, range(0, 3000, 5)) >= 0.95


@pytest.mark.parametrize("common_offset", [0, 20])
def test_search_scans_few_candidates_on_clustered_vectors(common_offset):
    rng = np.random.default_rng(0)
    matrix = np.repeat(
        rng.standard_normal((200, 32)), 25, axis=0
    ) + 0.2 * rng.standard_normal((5000, 32))
    matrix += common_offset
    indices, _ = LSHForest(matrix, 96, seed=0).search(
        matrix[0], np.arange(5000) == 0, k=10, decisive=10, miss=0.01
    )
    assert len(indices) < 50 and set(
        np.argsort(np.linalg.norm(matrix - matrix[0], axis=1))[1:11]
    ) <= set(indices)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [3.0, 0.0]),
        (11, [0.0, 4.0]),
        (11, [0.0, 4.0]),
        (12, [-3.0, 0.0]),
        (13, [1.0, 1.0, 1.0]),
    ]
    df = vectors(spark, [*enumerate(invalid_vectors), *valid_rows, (None, [3.0, 0.0])])
    empty_df = vectors(spark, [])
    expected = [(10, 1, 11, 5.0), (11, 1, 10, 5.0), (12, 1, 11, 5.0)]
    expected += [(10, 2, 12, 6.0), (11, 2, 12, 5.0), (12, 2, 10, 6.0)]
    assert_same_rows(nearest_neighbours(df, df), expected)
    assert (
        to_tuples(nearest_neighbours(empty_df, df))
        == to_tuples(nearest_neighbours(df, empty_df))
        == []
    )


def test_breaks_ties_by_smallest_id(spark):
    df = vectors(spark, [(i, [1.0, 2.0, float(i % 2)]) for i in range(2000)])
    expected = [
        (4, rank, vec_id, 0.0) for rank, vec_id in enumerate([0, 2, 6], start=1)
    ]
    assert_same_rows(nearest_neighbours(df, df.filter("vec_id = 4"), k=3), expected)


def test_deduplicates_before_sorted_first_vector_is_chosen_per_id(spark):
    df = vectors(
        spark,
        [(1, [1.0, 0.0])] * 1000 + [(2, [5.0, -3.0]), (2, [1.0, 2.0]), (2, [1.0, 7.0])],
    )
    assert _filter_valid_vectors(df).count() == 4
    assert_same_rows(nearest_neighbours(df, df), [(1, 1, 2, 2.0), (2, 1, 1, 2.0)])


def test_recall_on_sample_embeddings(spark, sample_tables):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                read_rows(sample_tables, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        recall(
            queries.search_embeddings(spark, sample_tables),
            matrix,
            range(0, len(matrix), 100),
        )
        >= 0.9
    )
