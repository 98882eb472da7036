"""The six report views over the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    expr,
    try_divide,
)

from tillhouse.functions.keys import date_key
from tillhouse.functions.money import from_cents
from tillhouse.functions.times import as_utc, hour_start, timestamp_literal
from tillhouse.layers.dates import CALENDAR
from tillhouse.operators.ranking import with_rank_counts
from tillhouse.reports.star import StarSchema, average_order_value, revenue, totals
from tillhouse.schemas import STORE_ATTRIBUTES
from tillhouse.sources.scratch import materialize


def daily_revenue(star: StarSchema) -> DataFrame:
    """Return orders, units, revenue, average order value and active stores per calendar day."""
    daily_df = (
        star.sales()
        .groupBy("date_key")
        .agg(*totals(), count_distinct("store_key").alias("active_stores"))
    )
    return daily_df.join(star.calendar(), "date_key").select(
        "full_date",
        "year",
        "month_name",
        "day_name",
        "is_weekend",
        col("orders").alias("total_orders"),
        col("units").alias("total_units_sold"),
        revenue().alias("total_revenue"),
        average_order_value().alias("avg_order_value"),
        "active_stores",
    )


def top_products(star: StarSchema, deferred: bool = False) -> DataFrame:
    """Return each product's totals with its current name and revenue rank.

    Ranking reads the totals twice, so they are materialized first. With `deferred`, evaluation
    stays lazy at the cost of aggregating the sales twice.
    """
    products_df = (
        star.product_totals() if deferred else materialize(star.product_totals())
    )
    return with_rank_counts(products_df, "cents").select(
        "product_id",
        "product_name",
        "category",
        revenue().alias("total_revenue"),
        col("units").alias("total_units"),
        col("orders").alias("total_orders"),
        (col("ahead") + 1).cast("int").alias("revenue_rank"),
    )


def store_performance(star: StarSchema) -> DataFrame:
    """Return each store's totals with its current name and location."""
    return star.store_totals().select(
        "store_id",
        *STORE_ATTRIBUTES,
        col("orders").alias("total_orders"),
        revenue().alias("total_revenue"),
        average_order_value().alias("avg_order_value"),
        col("units").alias("total_units_sold"),
    )


def revenue_by_region_month(star: StarSchema) -> DataFrame:
    """Return monthly revenue, orders and active stores per region, attributing sales to a store's current region."""
    month_cols = ["year", "month", "month_name"]
    return (
        star.store_totals(CALENDAR, per=month_cols)
        .groupBy("region", *month_cols)
        .agg(
            from_cents(F.sum("cents")).alias("total_revenue"),
            F.sum("orders").alias("total_orders"),
            count("*").alias("active_stores"),
        )
    )


def payment_analysis(star: StarSchema) -> DataFrame:
    """Return monthly orders, revenue and revenue share per payment method."""
    month_cents = F.sum("cents").over(Window.partitionBy("year", "month"))
    payments_df = (
        star.dated_sales().groupBy("payment_method", "year", "month").agg(*totals())
    )
    return payments_df.select(
        "payment_method",
        "year",
        "month",
        col("orders").alias("order_count"),
        revenue().alias("total_revenue"),
        try_divide(col("cents"), month_cents).alias("revenue_share"),
    )


def recent_transactions(star: StarSchema, now: datetime | None = None) -> DataFrame:
    """Return hourly transaction count and revenue since 24 hours before `now`, which defaults to query time."""
    cutoff = (timestamp_literal(now) if now else as_utc(current_timestamp())) - expr(
        "INTERVAL 24 HOURS"
    )
    return (
        star.sales()
        .where(
            (col("date_key") >= date_key(cutoff))
            & (col("transaction_timestamp") >= cutoff)
        )
        .groupBy(hour_start(col("transaction_timestamp")).alias("hour_bucket"))
        .agg(
            count("*").alias("transaction_count"),
            from_cents(F.sum("cents")).alias("hourly_revenue"),
        )
    )


def build_report_views(
    star: StarSchema, now: datetime | None = None
) -> dict[str, DataFrame]:
    """Return the six report views keyed by SQL view name. All are evaluated lazily."""
    return {
        "v_daily_revenue": daily_revenue(star),
        "v_top_products": top_products(star, deferred=True),
        "v_store_performance": store_performance(star),
        "v_revenue_by_region_month": revenue_by_region_month(star),
        "v_payment_analysis": payment_analysis(star),
        "v_recent_transactions": recent_transactions(star, now),
    }


def register_views(star: StarSchema, now: datetime | None = None) -> None:
    """Register the results of `build_report_views` as temp views in this session."""
    for name, view_df in build_report_views(star, now).items():
        view_df.createOrReplaceTempView(name)
