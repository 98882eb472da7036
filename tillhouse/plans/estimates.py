"""Sketch-based estimates of metrics that would need a much larger shuffle to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.snapshot import bronze, silver, star
from tillhouse.reports import estimates


def approx_region_month_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, products and stores per region and month from Bronze, without deduplicating."""
    return estimates.estimate_distincts_by_region_month(bronze(spark, data_dir))


def approx_trailing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold in the trailing 7 and 30 days for each sales day."""
    return estimates.estimate_trailing_products(silver(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper order value quantiles per payment method and month; the views only give averages."""
    return estimates.order_value_quantiles(star(spark, data_dir))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between sale and ingestion, to help evaluate the late-arrival threshold."""
    return estimates.ingest_lag_quantiles(bronze(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores and products that account for at least 0.5% of Bronze rows, with estimated row counts."""
    return estimates.find_hot_keys(bronze(spark, data_dir), ["store_id", "product_id"])
