"""Tests for the permutation index against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tillwork.llm.permutation_index import (
    PermutationIndex,
    closeness_table,
    footrule_distance,
    nearest_embeddings,
)

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def compute_recall(result_df, vectors, k):
    vectors, rows = np.array(vectors, np.float32).astype(float), sorted(
        result_df.collect()
    )
    query_ids = range(0, len(vectors), 20)
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)
    ground_truth = set()
    for query_id in query_ids:
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:k]
        }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_recall_on_sample_embeddings(spark, data_root, scale):
    vectors = [
        row["embedding"]
        for row in read_table_rows(f"{data_root}/{scale}", "embeddings")
    ]
    assert (
        compute_recall(nearest_embeddings(spark, f"{data_root}/{scale}"), vectors, 20)
        >= 0.9
    )


def test_recall_with_varying_norms_and_duplicate_vectors(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tillwork.llm.permutation_index.TILE_SIDE", 100)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(sigma=0.7, size=(3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA).repartition(
        3
    )
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 10
    )
    assert compute_recall(result_df, vectors, 10) >= 0.9


def test_recall_within_near_duplicate_cluster(spark):
    vectors = np.random.default_rng(3).normal(size=(2000, 32))
    vectors[:1000] = vectors[0] + 0.001 * vectors[:1000]
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 10
    )
    assert compute_recall(result_df, vectors, 10) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(1, [1, 0]), (2, [2, 0]), (3, [2, 0]), (4, [-1, 0]), (1, [1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])],
            SCHEMA,
        )
    )
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3)"), 20
    )
    expected = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert_rows_equal(
        result_df, [*expected, (4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)]
    )


@pytest.mark.parametrize(("indexed", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_search_without_candidates_returns_no_rows(spark, indexed, asked):
    dfs = (
        make_df(spark, [(1, [1.0])] * num_rows, SCHEMA) for num_rows in (indexed, asked)
    )
    assert PermutationIndex.build(next(dfs)).search(next(dfs), 3).collect() == []


def test_footrule_ranks_missing_pivots_at_prefix_length():
    rng = np.random.default_rng(2)
    permutations = np.array([rng.permutation(200) for _ in range(30)])
    ranks = np.minimum(np.argsort(permutations, axis=1), 64)
    distances = footrule_distance(
        permutations[0, :64], closeness_table(permutations[:, :64], 200)
    )
    assert list(distances) == list(np.abs(ranks - ranks[0]).sum(axis=1))
