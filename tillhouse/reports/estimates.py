"""Approximate aggregates from mergeable sketches: one pass, with shuffle size independent of row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from tillhouse.functions.money import from_cents
from tillhouse.functions.times import month_start
from tillhouse.layers.dates import CALENDAR
from tillhouse.layers.silver import is_late, lag_seconds, with_sale_time
from tillhouse.reports.star import StarSchema

# 2^14 registers give a standard error of 0.8%, so an estimate is almost never off by 5%.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Frequent-item sketches are merged in this many tasks before the final merge.
MERGE_GROUPS = 256


def _distinct_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first because the sketch would skip empty strings."""
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), DISTINCT_SKETCH_BITS
    )


def estimate_distincts_by_region_month(bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct orders, products and stores per region and ingestion month."""
    return bronze.groupBy(
        "region", month_start(col("ingestion_timestamp")).alias("ingestion_month")
    ).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_estimate(_distinct_sketch(f"{entity}_id")).alias(
                f"approx_{entity}s"
            )
            for entity in ("order", "product", "store")
        ),
    )


def estimate_trailing_products(
    silver: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """For each sales day, estimate distinct products sold over trailing windows of `window_sizes` calendar days.

    Each order is added to one daily sketch; the windows then merge one sketch per calendar day.
    """
    daily_sketches = (
        silver.where(CALENDAR.holds("transaction_date"))
        .groupBy(col("transaction_date").alias("full_date"))
        .agg(
            count("*").alias("order_count"),
            _distinct_sketch("product_id").alias("products"),
        )
    )

    def estimate_over_window(num_days: int) -> Column:
        window = Window.orderBy(unix_date("full_date")).rangeBetween(1 - num_days, 0)
        return hll_sketch_estimate(hll_union_agg("products").over(window)).alias(
            f"approx_products_{num_days}d"
        )

    return daily_sketches.select(
        "full_date", "order_count", *map(estimate_over_window, window_sizes)
    )


def _approx_percentiles(value: Column, percentiles: Sequence[int]) -> dict[int, Column]:
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return {
        percentile: estimates[index] for index, percentile in enumerate(percentiles)
    }


def order_value_quantiles(
    star: StarSchema, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per payment method and month."""
    quantiles = _approx_percentiles(col("cents"), percentiles)
    return (
        star.dated_sales()
        .groupBy("payment_method", "year", "month")
        .agg(
            count("*").alias("order_count"),
            *(
                from_cents(cents).alias(f"p{percentile}")
                for percentile, cents in quantiles.items()
            ),
        )
    )


def ingest_lag_quantiles(
    bronze: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of sale-to-ingestion lag in seconds and count late rows, per ingestion date."""
    quantiles = _approx_percentiles(lag_seconds(), percentiles)
    return (
        with_sale_time(bronze)
        .where("transaction_timestamp IS NOT NULL")
        .groupBy(col("ingestion_timestamp").cast("date").alias("ingestion_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_late()).alias("late_rows"),
            *(
                seconds.alias(f"p{percentile}_seconds")
                for percentile, seconds in quantiles.items()
            ),
        )
    )


def find_hot_keys(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return values of the string `columns` that occur in at least `min_share` of rows, with estimated counts.

    The count error, as a fraction of all rows, is less than half the `tolerance`. Every value reaching
    `min_share` is therefore returned, and none below `min_share - tolerance`.
    """
    cutoff = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance)) + 1
    max_items_tracked = math.ceil(6 / tolerance)
    partial_sketches = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        count("*").alias("_rows"),
        *(
            expr(f"approx_top_k_accumulate(`{name}`, {max_items_tracked})").alias(name)
            for name in columns
        ),
    )
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        partial_sketches.unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("_rows").alias("_rows"), frequent_items.alias("items"))
        .select(
            "column_name", "_rows", inline("items").alias("key_value", "approx_rows")
        )
        .where(isnotnull("key_value") & (col("approx_rows") >= col("_rows") * cutoff))
        .drop("_rows")
    )
