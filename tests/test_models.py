"""Models outperform simple baselines on held-out data, without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import assert_rows_equal, timestamp_at, connect_duckdb, make_df
from tillwork.models.account_clusters import account_clusters
from tillwork.models.recommendations import product_recommendations, recommend
from tillwork.models.return_risk import return_risk_model


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_return_risk_meets_auc_and_calibration_thresholds(spark, data_root, scale):
    predictions = (
        return_risk_model(spark, f"{data_root}/{scale}").dropna().toArrow().to_pandas()
    )
    returned = predictions.was_returned
    risk = predictions.return_probability
    roc_auc = (risk.rank()[returned].mean() - (returned.sum() + 1) / 2) / (
        ~returned
    ).sum()
    assert roc_auc >= 0.65
    assert abs(risk.mean() - returned.mean()) <= 0.04


def test_return_risk_scores_edge_case_lines_without_label_leakage(spark, shop):
    tables = generate_edge_case_tables()
    predictions = return_risk_model(spark, shop(**tables)).collect()
    holdout_lines = [
        line
        for line in tables["order_lines"]
        if line["placed_ts"] >= datetime(2024, 3, 1)
    ]
    labels = [
        (line["line_id"], line["was_returned"])
        for line in holdout_lines
        if line["shipped_ts"]
    ]
    assert sorted((row.line_id, row.was_returned) for row in predictions) == labels
    assert all(0 <= row.return_probability <= 1 for row in predictions)

    for line in holdout_lines:
        line["was_returned"] = not line["was_returned"]
    flipped_label_predictions = return_risk_model(spark, shop(**tables))
    assert_rows_equal(
        flipped_label_predictions.drop("was_returned"), [row[:2] for row in predictions]
    )


@pytest.mark.parametrize(
    ("labels", "risk"),
    [([], 0.5), ([None], 0.5), ([False] * 2, 0.25), ([True, False], 0.5)],
)
def test_return_risk_with_minimal_training_data(spark, shop, labels, risk):
    train_ts = datetime(2024, 1, 1)
    lines = [
        {
            "line_id": n,
            "placed_ts": train_ts,
            "shipped_ts": train_ts,
            "was_returned": label,
        }
        for n, label in enumerate(labels)
    ]
    lines.append(
        {"line_id": 9, "placed_ts": timestamp_at(), "shipped_ts": timestamp_at()}
    )
    assert_rows_equal(
        return_risk_model(spark, shop(order_lines=lines)), [(9, risk, None)]
    )


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_cluster_inertia_does_not_exceed_activity_quintile_baseline(
    spark, data_root, odd_shop, scale
):
    data_dir = odd_shop if scale == "odd" else f"{data_root}/{scale}"
    result = account_clusters(spark, data_dir)
    expected_counts = connect_duckdb(data_dir).sql("""
        PIVOT (SELECT DISTINCT * FROM shop_events WHERE account_id IS NOT NULL)
        ON event_type IN ('view', 'search', 'cart', 'purchase') GROUP BY account_id""")
    assert_rows_equal(result.drop("cluster_no"), expected_counts.fetchall())

    accounts = result.toArrow().to_pandas().sort_values("account_id", ignore_index=True)
    features = np.log1p(accounts.filter(like="_count"))
    cluster_labels = accounts.cluster_no
    assert list(cluster_labels.unique()) == [1, 2, 3, 4, 5]
    centroids = features.groupby(cluster_labels).mean()
    distances = centroids.T.apply(
        lambda centroid: ((features - centroid) ** 2).sum(axis=1)
    )
    assert (distances.idxmin(axis=1) == cluster_labels).mean() >= 0.95

    def compute_inertia(groups):
        return sum(
            len(indices) * features.loc[indices].var(ddof=0).sum() for indices in groups
        )

    quintiles = np.array_split(
        np.argsort(features.sum(axis=1).to_numpy(), kind="stable"), 5
    )
    assert compute_inertia(
        features.groupby(cluster_labels).groups.values()
    ) <= compute_inertia(quintiles)


def test_fewer_distinct_points_than_clusters(spark, shop):
    event_types = {7: "view", 8: None, 9: "view"}
    events = [
        {"event_id": n, "account_id": n, "event_type": event_type}
        for n, event_type in event_types.items()
    ]
    result = account_clusters(spark, shop(shop_events=events))
    assert_rows_equal(
        result.select("account_id", "cluster_no"), [(7, 1), (8, 2), (9, 1)]
    )


def _products_by_account(data_dir, comparison):
    pairs = connect_duckdb(data_dir).sql(f"""
        SELECT account_id, list(DISTINCT product_id) FROM shop_events
        WHERE account_id IS NOT NULL AND product_id IS NOT NULL
            AND event_ts {comparison} TIMESTAMP '2024-03-11'
        GROUP BY ALL""")
    return defaultdict(
        set, {account: set(products) for account, products in pairs.fetchall()}
    )


def _get_validated_recommendations(spark, data_dir):
    train_products = _products_by_account(data_dir, "<")
    catalogue = set().union(*train_products.values())
    recommendations = defaultdict(list)
    for row in sorted(product_recommendations(spark, data_dir).collect()):
        recommendations[row.account_id].append(row)
    assert set(recommendations) <= set(train_products)
    for account, seen in train_products.items():
        rows = recommendations[account]
        assert [row.place for row in rows] == list(
            range(1, min(10, len(catalogue) - len(seen)) + 1)
        )
        assert len(({row.product_id for row in rows} & catalogue) - seen) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.product_id))
        assert np.isfinite([row.score for row in rows]).all()
    return {
        account: {row.product_id for row in rows}
        for account, rows in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    train_products = _products_by_account(data_dir, "<")
    holdout_products = _products_by_account(data_dir, ">=")
    visitor_counts = pd.Series(
        [product for seen in train_products.values() for product in seen]
    ).value_counts()
    popular_products = list(
        visitor_counts.sort_index().sort_values(ascending=False, kind="stable").index
    )

    def recommend_popular(seen):
        return set(
            [
                product
                for product in popular_products[: len(seen) + 10]
                if product not in seen
            ][:10]
        )

    recommendations = _get_validated_recommendations(spark, data_dir)
    hits = sum(
        len(products & holdout_products[account])
        for account, products in recommendations.items()
    )
    assert hits > 1.5 * sum(
        len(recommend_popular(seen) & holdout_products[account])
        for account, seen in train_products.items()
    )


def test_recommends_all_unseen_products_when_few_remain(spark, odd_shop, as_if_large):
    assert {0, 10} < set(
        map(len, _get_validated_recommendations(spark, odd_shop).values())
    )


def test_recommendations_ignore_holdout_events(spark, odd_shop, shop):
    events = generate_edge_case_tables()["shop_events"]
    train_events = [
        row
        for row in events
        if row["event_ts"] and row["event_ts"] < datetime(2024, 3, 11)
    ]
    expected = product_recommendations(spark, odd_shop).collect()
    assert_rows_equal(
        product_recommendations(spark, shop(shop_events=train_events)), expected
    )


def test_recommendations_match_brute_force_top_k(spark):
    rng = random.Random(7)
    visits = {(rng.randrange(30), int(rng.triangular(0, 80, 0))) for _ in range(400)}
    visitor_counts = Counter(product for _, product in visits)
    visits_by_group = Counter(product % 6 for _, product in visits)
    expected = []
    for account in {account for account, _ in visits}:
        seen = {product for visitor, product in visits if visitor == account}
        seen_by_group = Counter(product % 6 for product in seen)
        scores = {
            product: seen_by_group[product % 6]
            / len(seen)
            * (n / visits_by_group[product % 6])
            + 0.1 * n / len(visits)
            for product, n in visitor_counts.items()
        }
        top_products = sorted(
            scores.keys() - seen, key=lambda product: (-scores[product], product)
        )[:3]
        expected += [
            (account, rank, item, scores[item])
            for rank, item in enumerate(top_products, 1)
        ]
    product_rows = [(product, product % 6, n) for product, n in visitor_counts.items()]
    result = recommend(
        make_df(spark, visits, "account_id BIGINT, product_id BIGINT"),
        make_df(
            spark, product_rows, "product_id BIGINT, group BIGINT, visitors BIGINT"
        ),
        3,
    )
    assert_rows_equal(result, expected)
