"""Trend reports on the star schema: moving averages, rankings, growth and temporal patterns.

Unpartitioned windows only run over daily aggregates (one row per day), never over individual sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    grouping_id,
    hour,
    lag,
    lit,
    row_number,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillhouse.functions.money import from_cents
from tillhouse.layers.dates import CALENDAR
from tillhouse.operators.deviations import Baseline, trailing_sums
from tillhouse.operators.ranking import ntile_from_position, with_rank_counts
from tillhouse.reports.star import StarSchema, average_order_value, revenue, totals
from tillhouse.sources.scratch import materialize


def _daily_totals(star: StarSchema) -> DataFrame:
    return star.dated_sales().groupBy("full_date").agg(*totals())


def sales_calendar(star: StarSchema) -> DataFrame:
    """Return orders and revenue for every day in the date dimension, zero-filling days without sales."""
    daily_df = star.dim_date.join(
        star.sales().groupBy("date_key").agg(*totals()), "date_key", "left"
    )
    return daily_df.select(
        *star.dim_date.columns,
        zeroifnull("orders").alias("order_count"),
        zeroifnull(revenue()).alias("revenue"),
    )


def revenue_moving_average(star: StarSchema, latest_days: int = 90) -> DataFrame:
    """Return recent daily revenue with 7- and 30-day moving averages, newest first. Only days with sales count."""

    def moving_average(days: int) -> Column:
        return from_cents(
            avg("cents").over(Window.orderBy("full_date").rowsBetween(1 - days, 0))
        )

    averages_df = _daily_totals(star).select(
        "full_date",
        revenue().alias("total_revenue"),
        moving_average(7).alias("rev_7day_ma"),
        moving_average(30).alias("rev_30day_ma"),
    )
    return averages_df.orderBy(desc("full_date")).limit(latest_days)


def top_products_per_category(star: StarSchema, places: int = 10) -> DataFrame:
    """Return the top `places` products by revenue in each category, including ties.

    Spark also applies the rank limit before the shuffle, so a large category isn't sent whole to a single task.
    """
    rank = F.rank().over(Window.partitionBy("category").orderBy(desc("cents")))
    ranked_df = (
        star.product_totals()
        .withColumn("category_rank", rank)
        .where(col("category_rank") <= places)
    )
    return ranked_df.select(
        "product_id",
        "product_name",
        "category",
        revenue().alias("total_revenue"),
        col("units").alias("total_units"),
        "category_rank",
    ).orderBy("category", "category_rank")


def product_classes(
    star: StarSchema, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Assign ABC classes by cumulative revenue share: A up to `a_share`, B up to `b_share`, C for the rest.

    `share_ahead` is the revenue share of strictly higher-ranked products, so ties get the same class.
    Negative net revenue (returns exceeding sales) is treated as zero.
    """
    clamped_cents = greatest("cents", lit(0))
    products_df = with_rank_counts(
        materialize(star.product_totals()), "cents", weight=clamped_cents
    )
    share_ahead = try_divide(col("ahead"), col("population"))
    return products_df.select(
        "product_id",
        "product_name",
        "category",
        revenue().alias("total_revenue"),
        share_ahead.alias("share_ahead"),
        when(share_ahead < a_share, "A")
        .when(share_ahead < b_share, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def store_percentiles(star: StarSchema) -> DataFrame:
    """Return each store's revenue quartile (1 is highest) and percent rank, ordered by descending revenue."""
    stores_df = with_rank_counts(materialize(star.store_totals()), "cents")
    position = (
        col("ahead")
        + row_number().over(Window.partitionBy("cents").orderBy("store_id"))
        - 1
    )
    return stores_df.select(
        "store_id",
        "store_name",
        "region",
        "state",
        revenue().alias("total_revenue"),
        col("orders").alias("total_orders"),
        ntile_from_position(position, col("population"), 4).alias("revenue_quartile"),
        expr("(population - ahead - tied) / greatest(population - 1, 1)").alias(
            "revenue_percentile"
        ),
    ).orderBy(desc("total_revenue"), "store_id")


def region_monthly_growth(star: StarSchema) -> DataFrame:
    """Return each region's monthly revenue and percentage growth over its previous month with sales."""
    monthly_df = (
        star.store_totals(CALENDAR, per=["year", "month"])
        .groupBy("region", "year", "month")
        .agg(F.sum("cents").alias("cents"))
        .withColumn(
            "previous",
            lag("cents").over(Window.partitionBy("region").orderBy("year", "month")),
        )
    )
    growth_pct = expr(
        "round(CAST(cents - previous AS DECIMAL(20, 0)) * 100 / previous, 2)"
    )
    return monthly_df.select(
        "region",
        "year",
        "month",
        revenue().alias("total_revenue"),
        from_cents("previous").alias("prev_month"),
        when(col("previous") > 0, growth_pct).cast("double").alias("mom_growth_pct"),
    ).orderBy("region", "year", "month")


def segment_quarterly(star: StarSchema) -> DataFrame:
    """Return orders, revenue and average order value per customer segment and quarter."""
    group_cols = ["customer_segment", "year", "quarter"]
    segments_df = star.dated_sales().groupBy(*group_cols).agg(*totals())
    return segments_df.select(
        *group_cols,
        col("orders").alias("order_count"),
        revenue().alias("revenue"),
        average_order_value().alias("avg_order_value"),
    ).orderBy(*group_cols)


def daily_count_flags(
    star: StarSchema, lookback: int = 30, threshold: float = 2
) -> DataFrame:
    """Flag anomalous daily order counts by z-score against up to `lookback` prior days with sales, newest first."""
    orders = col("orders")
    daily_df = _daily_totals(star).withColumn(
        "sums", trailing_sums(orders, Window.orderBy("full_date"), lookback)
    )
    baseline = Baseline(col("sums"), sample=True)
    return (
        daily_df.where(baseline.size >= 2)
        .select(
            "full_date",
            orders.alias("txn_count"),
            F.round(baseline.mean, 2).alias("avg_30d"),
            F.round(baseline.std, 2).alias("std_30d"),
            when(baseline.varies & baseline.is_beyond(orders, threshold), "ANOMALY")
            .otherwise("NORMAL")
            .alias("flag"),
            F.round(coalesce(baseline.z_score(orders), lit(0.0)), 2).alias("z_score"),
        )
        .orderBy(desc("full_date"))
    )


def hourly_heatmap(star: StarSchema) -> DataFrame:
    """Return transaction count and revenue per weekday and UTC hour, ordered from Monday to Sunday."""
    keys = [
        weekday("full_date").alias("weekday"),
        "day_name",
        hour("transaction_timestamp").alias("hour_of_day"),
    ]
    return (
        star.dated_sales()
        .groupBy(*keys)
        .agg(count("*").alias("txn_count"), from_cents(F.sum("cents")).alias("revenue"))
        .orderBy("weekday", "hour_of_day")
        .drop("weekday")
    )


def geography_rollup(star: StarSchema) -> DataFrame:
    """Return revenue per store, with city, state and region subtotals and a grand total."""
    geo_cols = ["region", "state", "city", "store_id"]
    geo_level = lit(["store", "city", "state", "region", "total"])[
        bit_count(grouping_id())
    ]
    return (
        star.store_totals()
        .rollup(*geo_cols)
        .agg(
            geo_level.alias("geo_level"),
            F.sum("orders").alias("order_count"),
            count("*").alias("store_count"),
            from_cents(F.sum("cents")).alias("total_revenue"),
        )
        .select("geo_level", *geo_cols, "order_count", "store_count", "total_revenue")
    )
