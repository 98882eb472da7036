"""Plans that fit models on the snapshot and then apply them to it."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.dates import Period
from tillhouse.models import categories, forecast, outliers, peer_groups
from tillhouse.plans.snapshot import RUN_DATE, bronze, read, silver
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# The date range for which the snapshot's Bronze data is complete.
INGESTED_DAYS = Period(date(2023, 10, 1), RUN_DATE - timedelta(days=1))


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily revenue for the two weeks from the run date, including its trend."""
    return forecast.forecast_store_revenue(silver(spark, data_dir), INGESTED_DAYS)


def store_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each store's forecast on the last two weeks to measure its error."""
    return forecast.backtest(silver(spark, data_dir), INGESTED_DAYS)


def store_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four peer groups by category mix, for fairer comparisons."""
    return peer_groups.cluster_stores(silver(spark, data_dir))


def category_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalog product's category from its name and log the holdout accuracy."""
    predictions_df = materialize(
        categories.predict_categories(read(spark, data_dir, "product_catalog"))
    )
    log.info(
        "Category accuracy on held-out products: %s",
        categories.compute_holdout_accuracy(predictions_df),
    )
    return predictions_df


def order_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order for price, quantity or time outliers relative to its product or store."""
    return outliers.score_orders(bronze(spark, data_dir))
