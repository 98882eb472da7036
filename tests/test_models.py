"""Tests for the fitted models using brute-force reference implementations, holdout data and injected outliers."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    make_bronze_rows,
    create_df,
    run_sql,
    sale,
    shared_data_dir,
    sorted_tuples,
)
from tillhouse.models.categories import compute_holdout_accuracy, predict_categories
from tillhouse.models.outliers import OrderProfiles, extract_order_features
from tillhouse.models.peer_groups import cluster_stores
from tillhouse.plans import models
from tillhouse.plans.sql import with_layer_ctes
from tillhouse.schemas import BRONZE_SCHEMA, PRODUCT_LIST_SCHEMA, SILVER_SCHEMA
from tillhouse.sources.scratch import materialize

HISTORY = models.INGESTED_DAYS
HORIZON = 14


def daily_revenues(data_dir: str) -> dict[str, np.ndarray]:
    query = f"""
        SELECT store_id, list(transaction_date - DATE '{HISTORY.first}'), list(amount::DOUBLE) FROM store_sales
        WHERE transaction_date BETWEEN '{HISTORY.first}' AND '{HISTORY.last}' GROUP BY ALL"""
    _, stores = run_sql(with_layer_ctes(query), data_dir)
    return {
        store: np.bincount(day_offsets, amounts, HISTORY.days)
        for store, day_offsets, amounts in stores
    }


def least_squares_forecast(revenues: np.ndarray) -> tuple[list[float], float]:
    """Return the forecast for the next `HORIZON` days and the trend slope, using NumPy's least-squares solver."""
    days = np.arange(len(revenues) + HORIZON)
    design_matrix = np.column_stack([np.eye(7)[days % 7], days])
    coefficients = np.linalg.lstsq(design_matrix[:-HORIZON], revenues)[0]
    return (design_matrix[-HORIZON:] @ coefficients).tolist(), float(coefficients[-1])


def test_forecast_matches_reference_least_squares_fit(spark, large_or_awkward):
    expected = []
    for store, revenues in daily_revenues(large_or_awkward).items():
        forecast, slope = least_squares_forecast(revenues)
        expected += [
            (store, HISTORY.last + timedelta(day), value, slope)
            for day, value in enumerate(forecast, 1)
        ]
    assert_same_rows(
        models.store_revenue_forecast(spark, large_or_awkward).collect(), expected
    )


def test_backtest_evaluates_on_holdout_days(spark, large_or_awkward):
    expected = []
    for store, revenues in daily_revenues(large_or_awkward).items():
        holdout = revenues[-HORIZON:]
        errors = least_squares_forecast(revenues[:-HORIZON])[0] - holdout
        expected.append((store, holdout.mean(), abs(errors).mean(), errors.mean()))
    assert_same_rows(
        models.store_forecast_backtest(spark, large_or_awkward).collect(), expected
    )


def assert_clusters_converged(clusters_df, orders: list[tuple[str, str]]) -> None:
    """Assert that centroid distances are correct, stores use the nearest centroid, and no cluster is needlessly empty."""
    stores, categories = (sorted(set(values)) for values in zip(*orders))
    counts = np.zeros((len(stores), len(categories)))
    for store, category in orders:
        counts[stores.index(store), categories.index(category)] += 1
    category_shares = counts / counts.sum(axis=1, keepdims=True)
    store_ids, order_counts, labels, distances = map(
        np.array, zip(*sorted_tuples(clusters_df))
    )
    assert (list(store_ids), list(order_counts)) == (stores, list(counts.sum(axis=1)))
    assert set(labels) <= {0, 1, 2, 3} and len(set(labels)) == min(
        4, len(np.unique(category_shares, axis=0))
    )
    for label in set(labels):
        centroid_distances = np.linalg.norm(
            category_shares - category_shares[labels == label].mean(axis=0), axis=1
        )
        assert centroid_distances[labels == label] == pytest.approx(
            distances[labels == label], abs=1e-9
        )
        assert (centroid_distances >= distances - 1e-5).all()


def test_store_clustering_converges_and_is_deterministic(spark, large_or_awkward):
    query = "SELECT store_id, category FROM sales WHERE store_id IS NOT NULL"
    _, orders = run_sql(with_layer_ctes(query), large_or_awkward)
    clusters_df = models.store_mix_clusters(spark, large_or_awkward)
    assert_clusters_converged(clusters_df, orders)
    assert_same_rows(
        models.store_mix_clusters(spark, large_or_awkward).collect(),
        clusters_df.collect(),
    )


@pytest.mark.parametrize(
    "baskets", [["a"], ["a", "aa", "b"], ["ab", "ac", "ad", "ae", "ae", "ae"]], ids=str
)
def test_store_clustering_handles_few_distinct_mixes_and_rare_category_differences(
    spark, baskets
):
    orders = [
        (f"S-{i}", category) for i, basket in enumerate(baskets) for category in basket
    ]
    silver_df = create_df(
        spark,
        ({"store_id": store, "category": category} for store, category in orders),
        SILVER_SCHEMA,
    )
    assert_clusters_converged(cluster_stores(silver_df), orders)


def test_store_clustering_recovers_synthetic_clusters_separated_only_by_rare_categories(
    spark,
):
    baskets = {
        f"S-{store:02}": [*range(128), *[1000 + store % 4] * 40, store]
        for store in range(24)
    }
    orders = (
        {"store_id": store, "category": str(category)}
        for store, basket in baskets.items()
        for category in basket
    )
    labels = [
        label
        for _, label in sorted_tuples(
            cluster_stores(create_df(spark, orders, SILVER_SCHEMA)),
            "store_id",
            "cluster_id",
        )
    ]
    assert sorted(labels[:4]) == [0, 1, 2, 3] and labels == labels[:4] * 6


def test_category_model_meets_holdout_accuracy_threshold(spark):
    predictions_df = models.category_fill_model(spark, shared_data_dir("sf0.1"))
    assert predictions_df.where("data_split = 'train'").count() >= 1000
    assert compute_holdout_accuracy(predictions_df) >= 0.75


def test_category_model_learns_only_from_training_product_names(spark):
    def predict(*products):
        catalog_df = create_df(
            spark,
            (dict(zip(PRODUCT_LIST_SCHEMA.names, product)) for product in products),
            PRODUCT_LIST_SCHEMA,
        )
        return sorted_tuples(predict_categories(catalog_df).drop("product_name"))

    training_products = [("1", "Große Kanne", " pantry "), ("1", "Große Kanne", "Zoo")]
    training_products += [("2", "Boot", "Footwear"), ("3", "Clog", "Footwear")]
    other_products = [
        ("8", "Lamp", "Lighting"),
        ("4", " GROSSE ", " "),
        ("5", "", None),
    ]
    other_products += [(None, "Boot", "Zoo"), ("6", None, "Zoo")]
    assert predict(*training_products, *other_products) == [
        ("1", "Pantry", "train", "Pantry"),
        ("2", "Footwear", "train", "Footwear"),
        ("3", "Footwear", "train", "Footwear"),
        ("4", None, "unlabelled", "Pantry"),
        ("5", None, "unlabelled", "Footwear"),
        ("8", "Lighting", "test", "Footwear"),
    ]
    assert predict(other_products[0]) == [("8", "Lighting", "test", None)]


def test_outlier_model_detects_injected_outliers_in_holdout_orders(spark):
    rng = random.Random(7)

    def make_order(order_id, product="cheap", hour=None, **overrides):
        sold_at = NOON.replace(hour=rng.randrange(9, 19) if hour is None else hour)
        price = {"cheap": 3, "dear": 400}[product] * rng.choice([1, 1, 0.8])
        base_order = sale(
            order_id, product_id=product, unit_price=price, quantity=rng.randrange(1, 6)
        )
        return (
            base_order
            | {"transaction_timestamp": sold_at.isoformat(), "kafka_timestamp": sold_at}
            | overrides
        )

    def build_features(orders):
        return materialize(
            extract_order_features(
                create_df(spark, make_bronze_rows(*orders), BRONZE_SCHEMA)
            )
        )

    training_orders = [
        make_order(f"old {i}", rng.choice(["cheap", "dear"])) for i in range(3000)
    ]
    inliers = [
        make_order(f"new {i}", rng.choice(["cheap", "dear"])) for i in range(200)
    ]
    inliers += [
        {"order_id": "empty"},
        make_order("return", event_type="return", quantity=-2),
    ]
    inliers += [make_order("novel", product_id="P-7", store_id="S-7")]
    outliers = {
        "price": [
            make_order("dear price on cheap", unit_price=400.0),
            make_order("negative", "dear", unit_price=-400.0),
        ],
        "quantity": [make_order("pallet", quantity=5000)],
        "time": [
            make_order("night", hour=3),
            make_order("clock", transaction_timestamp="1970-01-01T12:00:00"),
        ],
    }
    profiles = OrderProfiles.fit(build_features(training_orders))
    scores_df = profiles.score(
        build_features(
            inliers + [event for events in outliers.values() for event in events]
        )
    )
    assert scores_df.where("outlier_score >= 0").count() == len(inliers) + 5
    expected = sorted(
        (event["order_id"], cause)
        for cause, events in outliers.items()
        for event in events
    )
    assert (
        sorted_tuples(scores_df.where("is_outlier"), "order_id", "unusual_in")
        == expected
    )


def test_outlier_model_scores_each_order_once(spark, large_or_awkward):
    scores_df = models.order_outlier_model(spark, large_or_awkward).where(
        "outlier_score BETWEEN 0 AND 1e6"
    )
    _, order_ids = run_sql(
        "SELECT DISTINCT order_id FROM bronze_transactions", large_or_awkward
    )
    assert_same_rows(scores_df.select("order_id").collect(), order_ids)
