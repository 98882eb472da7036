"""Tests that sketch-based estimates match exact results within their error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from tests.support import run_sql
from tillhouse.plans import estimates
from tillhouse.plans.sql import with_layer_ctes
from tillhouse.reports.estimates import find_hot_keys


def query_exact_values(data_dir: str, query: str, num_key_columns: int) -> dict:
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in run_sql(with_layer_ctes(query), data_dir)[1]
    }


def pair_with_exact(approx_df, exact_by_key: dict):
    """Pair each row's approximate values with the exact values for the same key."""
    num_key_columns = len(next(iter(exact_by_key)))
    rows = approx_df.collect()
    assert len(rows) == len(exact_by_key)
    return [
        (row[num_key_columns:], exact_by_key[row[:num_key_columns]]) for row in rows
    ]


def assert_counts_close(approx_df, exact_by_key: dict) -> None:
    for (count, *approx_distincts), (exact_count, *exact_distincts) in pair_with_exact(
        approx_df, exact_by_key
    ):
        assert count == exact_count
        assert approx_distincts == pytest.approx(exact_distincts, rel=0.05, abs=2)


def assert_quantiles_close(quantiles, probabilities, values) -> None:
    assert list(quantiles) == sorted(quantiles)
    for quantile, probability in zip(quantiles, probabilities, strict=True):
        assert quantile in values
        assert sum(value < quantile for value in values) <= (probability + 0.005) * len(
            values
        )
        assert sum(value <= quantile for value in values) >= (
            probability - 0.005
        ) * len(values)


def test_distinct_counts_by_region_and_month(spark, large_or_awkward):
    query = """
        SELECT region, date_trunc('month', ingestion_timestamp)::DATE, count(*),
               count(DISTINCT order_id), count(DISTINCT product_id), count(DISTINCT store_id)
        FROM bronze_transactions GROUP BY ALL"""
    approx_df = estimates.approx_region_month_distincts(spark, large_or_awkward)
    assert_counts_close(approx_df, query_exact_values(large_or_awkward, query, 2))


def test_distinct_products_over_trailing_windows(spark, large_or_awkward):
    query = """
        SELECT day, count(*) FILTER (transaction_date = day),
               count(DISTINCT product_id) FILTER (transaction_date > day - 7), count(DISTINCT product_id)
        FROM (SELECT DISTINCT transaction_date AS day FROM dated_sales)
        JOIN dated_sales ON transaction_date BETWEEN day - 29 AND day GROUP BY day"""
    assert_counts_close(
        estimates.approx_trailing_products(spark, large_or_awkward),
        query_exact_values(large_or_awkward, query, 1),
    )


def test_order_value_quantiles(spark, large_or_awkward):
    query = """
        SELECT payment_method, year(transaction_date), month(transaction_date), list(amount::DOUBLE)
        FROM dated_sales GROUP BY ALL"""
    approx_df = estimates.approx_order_value_quantiles(spark, large_or_awkward)
    for (count, *quantiles), (amounts,) in pair_with_exact(
        approx_df, query_exact_values(large_or_awkward, query, 3)
    ):
        assert count == len(amounts)
        assert_quantiles_close(quantiles, [0.5, 0.9, 0.99], amounts)


def test_ingest_lag_quantiles(spark, large_or_awkward):
    query = """
        SELECT ingestion_timestamp::DATE, list(lag_seconds)
        FROM cleaned WHERE origin = 'bronze' AND lag_seconds IS NOT NULL GROUP BY ALL"""
    approx_df = estimates.approx_ingest_lag_quantiles(spark, large_or_awkward)
    for (count, late_count, *quantiles), (lags,) in pair_with_exact(
        approx_df, query_exact_values(large_or_awkward, query, 1)
    ):
        assert (count, late_count) == (len(lags), sum(lag > 300 for lag in lags))
        assert_quantiles_close(quantiles, [0.5, 0.95, 0.99], lags)


def test_hot_keys(spark, large_or_awkward):
    query = """
        SELECT name, value, total, count(*) FROM (
            SELECT unnest(['store_id', 'product_id']) AS name, unnest([store_id, product_id]) AS value,
                   count(*) OVER () AS total
            FROM bronze_transactions
        ) WHERE value IS NOT NULL GROUP BY ALL"""
    exact_by_key = query_exact_values(large_or_awkward, query, 2)
    approx_by_key = {
        row[:2]: row.approx_rows
        for row in estimates.approx_hot_keys(spark, large_or_awkward).collect()
    }
    assert set(approx_by_key) >= {
        key for key, (total, count) in exact_by_key.items() if count >= 0.005 * total
    }
    for key, approx_count in approx_by_key.items():
        total, count = exact_by_key[key]
        assert count >= 0.004 * total and abs(approx_count - count) <= max(
            0.001 * total, 1
        )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = expr(
        "if(id % 1000 < 5, 'just hot', if(id % 10000 BETWEEN 100 AND 138, 'warm', string(id)))"
    )
    ((_, key, approx_count),) = find_hot_keys(
        spark.range(1_000_000, numPartitions=16).select(key_expr.alias("key")), ["key"]
    ).collect()
    assert key == "just hot" and abs(approx_count - 5000) <= 500
