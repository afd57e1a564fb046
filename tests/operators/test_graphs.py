"""Test graph, hierarchy and market basket operators against Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df
from tillwork.operators.baskets import tiled_pairs, top_cooccurring_items
from tillwork.operators.components import connected_components
from tillwork.operators.hierarchy import roll_up
from tillwork.operators.page_rank import page_rank
from tillwork.sources import scratch


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    edges = list(pairwise(range(-1500, -1))) + [
        (5000, leaf) for leaf in range(5001, 5500)
    ]
    edges += [(rng.randrange(600), rng.randrange(600, 900)) for _ in range(400)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected.update(dict.fromkeys(merged := expected[a] | expected[b], merged))

    ignored_edges = [(9000, 9000), (9001, None), (None, None)]
    result = connected_components(
        make_df(spark, edges + ignored_edges, "x BIGINT, y BIGINT"), "x", "y"
    )
    actual = dict(result.groupBy("component").agg(F.collect_list("node")).collect())
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(component in members for component, members in actual.items())


def _random_parents(seed):
    rng = random.Random(seed)
    return {
        node: None if rng.random() < 0.02 else rng.randrange(102) for node in range(100)
    }


@pytest.mark.parametrize(
    "parents",
    [
        {0: None, **{node + 1: node for node in range(70)}},
        {node: (node + 1) % 16 for node in range(16)},
        {**{node: (node + 1) % 37 for node in range(37)}, 40: 5, 41: 40, 50: 50},
        {0: 1, 1: 0, **{node + 1: node for node in range(1, 40)}},
        _random_parents(1),
        _random_parents(2),
    ],
    ids=["chain", "even loop", "long loop", "long tail", "random", "random again"],
)
def test_roll_up(spark, parents):
    def get_ancestors(node):
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return path

    def build_expected_row(node):
        path = get_ancestors(node)
        root_and_depth = (
            (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        )
        return (
            node,
            *root_and_depth,
            sum(other - 7 for other in parents if node in get_ancestors(other)),
        )

    rows = [(node, parent, node - 7) for node, parent in parents.items()]
    nodes_df = make_df(spark, rows, "id BIGINT, parent BIGINT, weight BIGINT")
    assert_rows_equal(
        roll_up(nodes_df, "id", "parent", ["weight"]), map(build_expected_row, parents)
    )


@pytest.mark.parametrize(
    ("sizes", "tile"),
    [
        ([3] * 150, 8),
        ([55] + [3] * 60, 8),
        ([50, 45, 40, 12, 10] + [2] * 40, 8),
        ([30] * 4, 8),
        ([50] + [9] * 90 + [2] * 20, 3),
    ],
    ids=[
        "small",
        "one giant",
        "overlapping giants",
        "only giants",
        "more than fit the mask",
    ],
)
def test_top_cooccurring_items(spark, sizes, tile):
    rng = random.Random(4)
    baskets = [rng.sample(range(60), size) for size in sizes]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in support:
        ranking = sorted((-pair_counts[item, other], other) for other in support)
        for rank, (neg_count, other) in enumerate(ranking[:3], start=1):
            if -neg_count >= 2:
                lift = -neg_count * len(baskets) / (support[item] * support[other])
                expected.append((item, rank, other, -neg_count, lift))

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    lines_df = make_df(
        spark, rows + rows[:20] + [(None, 1), (1, None)], "cart BIGINT, sku BIGINT"
    )
    assert_rows_equal(top_cooccurring_items(lines_df, "cart", "sku", 3, tile), expected)


def test_identical_large_baskets_skip_pair_generation(spark):
    # Enumerating all item pairs in these three baskets would produce 15 billion rows.
    lines_df = spark.range(300_000).selectExpr("id % 3 AS cart", "id div 3 AS sku")
    result = (
        top_cooccurring_items(lines_df, "cart", "sku", 2)
        .groupBy("partner", "shared")
        .count()
    )
    assert_rows_equal(result, [(0, 3, 99_999), (1, 3, 99_999), (2, 3, 2)])


@pytest.mark.parametrize("giants", [1, 62])
def test_overlapping_large_baskets_generate_fewer_pairs_than_self_join(
    spark, monkeypatch, giants
):
    pairs_per_partition = []

    def tiled_pairs_spy(df, tile):
        pairs_df = tiled_pairs(df, tile)
        pairs_per_partition.extend(
            count
            for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return pairs_df

    monkeypatch.setattr("tillwork.operators.baskets.tiled_pairs", tiled_pairs_spy)
    rng = random.Random(5)
    rows = [
        (cart, sku) for cart in range(giants) for sku in rng.sample(range(800), 200)
    ]
    top_cooccurring_items(
        make_df(spark, rows, "cart BIGINT, sku BIGINT"), "cart", "sku", 5, tile=32
    )
    assert sum(pairs_per_partition) <= (giants - 1) * 200 * 199 / 2
    assert max(pairs_per_partition, default=0) <= sum(pairs_per_partition) / 4


def test_page_rank_matches_exact_solution_within_tolerance(spark):
    rng = random.Random(6)
    edge_weights = Counter(
        (rng.randrange(40), rng.choice([0, rng.randrange(50)])) for _ in range(300)
    )
    adjacency = np.zeros((60, 60))
    for edge, weight in edge_weights.items():
        adjacency[edge] = weight
    row_sums = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        row_sums > 0, adjacency / np.maximum(row_sums, 1), 1 / 60
    )
    exact_scores = np.linalg.solve(
        np.eye(60) - 0.85 * transition_matrix.T, np.full(60, 0.15 / 60)
    )

    rows = [(*edge, weight) for edge, weight in edge_weights.items()]
    edges_df = make_df(spark, rows, "source BIGINT, target BIGINT, weight BIGINT")
    _, weight_in, weight_out, scores = zip(
        *sorted(page_rank(spark.range(60).toDF("node"), edges_df).collect())
    )
    assert weight_in == tuple(adjacency.sum(axis=0)) and weight_out == tuple(
        row_sums.ravel()
    )
    assert scores == pytest.approx(exact_scores, rel=1e-3)


def test_page_rank_avoids_broadcast_joins(spark, monkeypatch, capsys):
    original_write = scratch._written

    def explain_and_write(df, path):
        df.explain()
        return original_write(df, path)

    edges_df = make_df(
        spark, [(0, 1, 1), (1, 0, 1)], "source BIGINT, target BIGINT, weight BIGINT"
    )
    monkeypatch.setattr(scratch, "_written", explain_and_write)
    ranks = page_rank(spark.range(2).toDF("node"), edges_df).collect()
    plans = capsys.readouterr().out
    assert [row.score for row in ranks] == pytest.approx([0.5, 0.5])
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
