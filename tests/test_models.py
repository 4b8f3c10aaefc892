"""Test the models against brute-force references and against simple baselines on held-out events."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventweir.models import propensity, recommend, segments
from eventweir.plans import analytics
from eventweir.plans.analytics import MODEL_CUTOFF
from eventweir.schema import STORED_EVENT_SCHEMA
from eventweir.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    at,
    event,
    create_df,
    rows_of,
    read_table_rows,
)

STEP_COLUMNS = ("user_id", "event_timestamp", "event_id", "product_id")


def reference_transitions(steps: list[tuple]) -> list[tuple]:
    return [
        (a[0], a[3], b[3])
        for a, b in pairwise(steps)
        if a[0] == b[0] and a[3] != b[3] and b[1] - a[1] <= timedelta(minutes=30)
    ]


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positive = np.array(labels)
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def test_product_rank_matches_stationary_distribution(spark, folder):
    steps = read_table_rows(folder, "stored_events", *STEP_COLUMNS)
    products = sorted({step[3] for step in steps})
    size = len(products)
    transition_matrix = np.zeros((size, size))
    for _, source, target in reference_transitions(steps):
        transition_matrix[products.index(source), products.index(target)] += 1
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15) / size
    )

    actual = dict(rows_of(analytics.product_rank(spark, str(folder))))
    assert actual == pytest.approx(dict(zip(products, expected)), rel=1e-3)


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", -0.05), ("sf0.1", 0)])
def test_propensity_auc_is_competitive_with_recent_purchase_baseline(
    spark, data_root, scale, margin
):
    folder = data_root / scale
    events = read_table_rows(
        folder, "stored_events", "user_id", "event_type", "event_timestamp"
    )

    def count_purchases(start_day: int, end_day: int) -> Counter:
        start, end = (
            MODEL_CUTOFF + timedelta(days=day) for day in (start_day, end_day)
        )
        return Counter(
            u
            for u, event_type, time in events
            if event_type == "purchase" and start <= time < end
        )

    users, scores, labels = zip(
        *rows_of(analytics.purchase_propensity(spark, str(folder)))
    )
    assert list(users) == sorted(
        {user for user, _, time in events if time < MODEL_CUTOFF}
    )
    recent_purchases = count_purchases(-28, 0)
    future_purchases = count_purchases(0, 7)
    assert list(labels) == [user in future_purchases for user in users]
    baseline_auc = area_under_curve([recent_purchases[user] for user in users], labels)
    assert area_under_curve(scores, labels) > baseline_auc + margin
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.1)


def test_propensity_ignores_events_after_cutoff(spark, folder):
    events = read_table(spark, str(folder), "stored_events")
    scores = propensity.predict_purchase_propensity(events, MODEL_CUTOFF)
    history = events.where(F.col("event_timestamp") < MODEL_CUTOFF)
    assert_same_rows(
        scores, propensity.predict_purchase_propensity(history, MODEL_CUTOFF)
    )
    assert all(0 <= score <= 1 for _, score in rows_of(scores))


def test_propensity_falls_back_to_past_purchases_without_a_training_week(spark):
    events = create_df(
        spark,
        [event(1), event(2, user_id=2, event_type="purchase")],
        STORED_EVENT_SCHEMA,
    )
    [(_, non_buyer_score), (_, buyer_score)] = rows_of(
        propensity.predict_purchase_propensity(events, at(60))
    )
    assert 0 == non_buyer_score < buyer_score < 1


def test_recommendations_match_brute_force_scoring(spark, folder):
    steps = [
        s
        for s in read_table_rows(folder, "stored_events", *STEP_COLUMNS)
        if s[1] < MODEL_CUTOFF
    ]
    interactions = defaultdict(Counter)
    edge_weights = defaultdict(Counter)
    for user, _, _, product in steps:
        interactions[user][product] += 1
    for _, source, target in set(reference_transitions(steps)):
        edge_weights[source][target] += 1
        edge_weights[target][source] += 1
    user_counts = Counter(
        product for products in interactions.values() for product in products
    )
    by_popularity = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )

    expected = []
    for user, products in interactions.items():
        affinity = Counter()
        for source, n_events in products.items():
            total_weight = edge_weights[source].total()
            for target, weight in edge_weights[source].items():
                affinity[target] = max(
                    affinity[target], n_events * (weight / total_weight)
                )
        scores = {p: affinity[p] or -rank for rank, p in enumerate(by_popularity, 1)}
        top_products = sorted(
            scores.keys() - products.keys(), key=lambda p: (-scores[p], p)
        )[:10]
        expected += [
            (user, rank, p, scores[p]) for rank, p in enumerate(top_products, 1)
        ]
    assert rows_of(analytics.recommend_products(spark, str(folder))) == expected


def test_candidate_pruning_preserves_top_products_for_long_histories(
    spark, monkeypatch
):
    rng = random.Random(5)
    n_users = 150
    n_products = 60
    visits = [
        (u, p) for u in range(n_users) for p in rng.sample(range(300), n_products)
    ]
    events = [event(n, user_id=u, product_id=p) for n, (u, p) in enumerate(visits)]
    history = create_df(spark, events, STORED_EVENT_SCHEMA)
    rank_dfs = []
    original_ranks_to_depth = recommend._ranks_to_depth

    def spy(df):
        rank_dfs.append(original_ranks_to_depth(df))
        return rank_dfs[-1]

    monkeypatch.setattr(recommend, "_ranks_to_depth", spy)
    recommendations = recommend.recommend(history)
    assert sum(df.count() for df in rank_dfs) < 2 * len(visits)
    assert_same_rows(
        recommendations, recommend.recommend(history, size=300).where("place <= 10")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_outperform_popularity_baseline(spark, data_root, scale):
    seen, holdout = defaultdict(set), set()
    for user, time, _, product in read_table_rows(
        data_root / scale, "stored_events", *STEP_COLUMNS
    ):
        if time < MODEL_CUTOFF:
            seen[user].add(product)
        else:
            holdout.add((user, product))
    user_counts = Counter(product for products in seen.values() for product in products)
    by_popularity = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        (u, p)
        for u in seen
        for p in [p for p in by_popularity if p not in seen[u]][:10]
    }

    recommendations = analytics.recommend_products(spark, str(data_root / scale))
    assert len(set(rows_of(recommendations, "user_id", "product_id")) & holdout) > len(
        baseline & holdout
    )


def test_segments_include_user_features(spark, folder):
    columns = "event_timestamp", "user_id", "event_type", "price"
    events = read_table_rows(folder, "stored_events", *columns)
    features = defaultdict(lambda: [0, 0, 0, 0])
    for time, user, event_type, price in events:
        n_views, n_purchases, spend, _ = features[user]
        amount = max(price or 0, 0) if event_type == "purchase" else 0
        idle_days = (events[-1][0].date() - time.date()).days
        counts = n_views + (event_type == "view"), n_purchases + (
            event_type == "purchase"
        )
        features[user] = [*counts, spend + amount, idle_days]
    actual = rows_of(analytics.user_segments(spark, str(folder)))
    assert [row[:-1] for row in actual] == sorted(
        (user, *row) for user, row in features.items()
    )
    assert {row[-1] for row in actual} <= set(range(5))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_most_users_match_nearest_centroid(
    spark, data_root, scale
):
    rows = np.array(
        rows_of(analytics.user_segments(spark, str(data_root / scale))), dtype=float
    )
    points, labels = np.log1p(rows[:, 1:-1]), rows[:, -1].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


def test_identical_users_share_a_segment(spark):
    events = create_df(
        spark, [event(i, user_id=i) for i in range(7)], STORED_EVENT_SCHEMA
    )
    assert len(set(rows_of(segments.segment_users(events), "segment"))) == 1
