"""Outlier scoring for order price, quantity and time.

Price and quantity baselines are fitted per product, and hour-of-day and ingestion delay baselines per
store. They use medians and quantile ranges, which are robust to the outliers themselves. Every score
is on a scale comparable to a z-score.

Features are quantized, so even the busiest product or store reduces to a bounded-size histogram
before the shuffle, and the model doesn't depend on how the rows are partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    percentile,
    rint,
    sinh,
    sqrt,
    when,
    zeroifnull,
)

from tillhouse.functions.money import sum_if
from tillhouse.functions.times import seconds_between
from tillhouse.layers.silver import (
    LATE_THRESHOLD_SECONDS,
    first_arrivals,
    with_sale_time,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, materialized

OUTLIER_THRESHOLD = 4.0
# A product or store with fewer observations than this falls back to the chain-wide baseline.
MIN_HISTORY = 5
# Weight, in orders, of the chain-wide prior used to smooth each store's hourly distribution.
PRIOR_ORDERS = 50
HOURS = range(24)
QUANTILES = [0.1, 0.5, 0.9]
# Distance between the first and last of `QUANTILES`, in standard deviations of a normal distribution.
QUANTILE_RANGE = 2.563
# Minimum spread per feature, so that a small markdown on a fixed price is not flagged as an outlier.
MIN_SPREAD = {"price": 0.2, "units": 0.7, "delay": 1.0}


def _quantize_signed_log(value: Column, steps_per_unit: int) -> Column:
    """Apply a sign-preserving log transform (asinh) and round to the nearest 1 / `steps_per_unit`."""
    return rint(asinh(value) * steps_per_unit) / steps_per_unit


def extract_order_features(bronze: DataFrame) -> DataFrame:
    """Extract the features of each order. Uses Bronze so that missing values are not mistaken for their defaults."""
    quantity = col("quantity").cast("double")
    units = when(col("event_type") == "return", F.abs(quantity)).otherwise(quantity)
    delay = (
        seconds_between(col("transaction_timestamp"), col("kafka_timestamp"))
        / LATE_THRESHOLD_SECONDS
    )
    return first_arrivals(with_sale_time(bronze)).select(
        "order_id",
        "product_id",
        "store_id",
        "unit_price",
        "quantity",
        "transaction_timestamp",
        _quantize_signed_log(col("unit_price"), 1000).alias("price"),
        _quantize_signed_log(units, 100).alias("units"),
        _quantize_signed_log(delay, 10).alias("delay"),
        F.hour("transaction_timestamp").alias("hour"),
    )


def _feature_quantiles(feature: str) -> Column:
    """Compute a feature's `QUANTILES` from a histogram; null with fewer than `MIN_HISTORY` observations."""
    has_min_history = sum_if(isnotnull(feature), col("count")) >= MIN_HISTORY
    return when(has_min_history, percentile(feature, QUANTILES, col("count"))).alias(
        f"usual_{feature}"
    )


def _orders_by_hour() -> Column:
    return array(*(sum_if(col("hour") == hour, col("count")) for hour in HOURS)).alias(
        "orders_by_hour"
    )


def _summarize_histogram(
    counts: DataFrame, key: str, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Compute `aggregates` over a histogram, both per `key` and globally."""
    with materialized(counts) as histogram:
        per_key = materialize(
            histogram.where(isnotnull(key)).groupBy(key).agg(*aggregates)
        )
        return per_key, histogram.agg(*aggregates).first().asDict()


@dataclass(frozen=True)
class OrderProfiles:
    """Baseline order statistics per product, per store and chain-wide."""

    products: DataFrame
    stores: DataFrame
    chain: dict

    @classmethod
    def fit(cls, features: DataFrame) -> OrderProfiles:
        """Fit on the output of `extract_order_features`, which is read twice and should be materialized."""
        product_histogram = features.groupBy("product_id", "price", "units").count()
        store_histogram = features.groupBy("store_id", "delay", "hour").count()
        timed_orders = sum_if(isnotnull("hour"), col("count")).alias("timed_orders")
        summaries = run_concurrently(
            features.sparkSession,
            products=lambda: _summarize_histogram(
                product_histogram,
                "product_id",
                _feature_quantiles("price"),
                _feature_quantiles("units"),
            ),
            stores=lambda: _summarize_histogram(
                store_histogram,
                "store_id",
                _feature_quantiles("delay"),
                _orders_by_hour(),
                timed_orders,
            ),
        )
        product_stats, global_product_stats = summaries["products"]
        store_stats, global_store_stats = summaries["stores"]
        return cls(
            product_stats, store_stats, global_product_stats | global_store_stats
        )

    def score(
        self, features: DataFrame, threshold: float = OUTLIER_THRESHOLD
    ) -> DataFrame:
        """Return each order's price, quantity and time scores, their maximum, and the cause if it is an outlier."""
        with_baselines = features.join(self.products, "product_id", "left").join(
            self.stores, "store_id", "left"
        )
        scores = {
            "price": self._deviation("price"),
            "quantity": self._deviation("units"),
            "time": greatest(self._deviation("delay"), self._hour_rarity()),
        }
        scored = with_baselines.select(
            "order_id",
            "product_id",
            "store_id",
            "unit_price",
            (rint(sinh(self._quantiles("price")[1]) * 100) / 100).alias("usual_price"),
            "quantity",
            "transaction_timestamp",
            *(score.alias(f"{name}_score") for name, score in scores.items()),
        ).withColumn(
            "outlier_score", greatest(*(f"{name}_score" for name in scores), lit(0.0))
        )
        is_outlier = col("outlier_score") > threshold
        cause = coalesce(
            *(
                when(col(f"{name}_score") == col("outlier_score"), name)
                for name in scores
            )
        )
        return scored.withColumns(
            {"is_outlier": is_outlier, "unusual_in": when(is_outlier, cause)}
        )

    def _quantiles(self, feature: str) -> Column:
        return coalesce(f"usual_{feature}", lit(self.chain[f"usual_{feature}"]))

    def _deviation(self, feature: str) -> Column:
        low, median, high = (self._quantiles(feature)[i] for i in range(len(QUANTILES)))
        spread = greatest((high - low) / QUANTILE_RANGE, lit(MIN_SPREAD[feature]))
        return F.abs(col(feature) - median) / spread

    def _hour_rarity(self) -> Column:
        """Express the rarity of the order's hour as an equivalent z-score.

        This is the z at which the normal density, relative to its peak, equals the hour's order count
        relative to the hourly mean. Hours at or above the mean score 0.
        """
        chain_counts = [count + 1 for count in self.chain["orders_by_hour"]]
        prior = lit(
            [PRIOR_ORDERS * count / sum(chain_counts) for count in chain_counts]
        )
        hourly_count = zeroifnull(get("orders_by_hour", "hour")) + get(prior, "hour")
        mean_hourly_count = (zeroifnull("timed_orders") + PRIOR_ORDERS) / len(HOURS)
        return sqrt(2 * log(greatest(mean_hourly_count, hourly_count) / hourly_count))


def score_orders(bronze: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Fit baselines on the orders in `bronze` and score each order against them."""
    features = materialize(extract_order_features(bronze))
    return OrderProfiles.fit(features).score(features, threshold)
