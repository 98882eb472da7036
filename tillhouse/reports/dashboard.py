"""Queries for the sales dashboard panels. An empty list of regions selects all regions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from tillhouse.functions.money import from_cents
from tillhouse.layers.dates import Period
from tillhouse.reports.star import StarSchema, average_order_value, revenue
from tillhouse.reports.views import recent_transactions


def _get_filtered_store_totals(
    star: StarSchema, period: Period, regions: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    store_totals = star.store_totals(period, per)
    return store_totals.where(col("region").isin(*regions)) if regions else store_totals


def _revenue_by(totals: DataFrame, *group_cols: str) -> DataFrame:
    return totals.groupBy(*group_cols).agg(from_cents(F.sum("cents")).alias("rev"))


def _top_by_revenue(totals: DataFrame, top_n: int, *group_cols: str) -> DataFrame:
    return (
        _revenue_by(totals, *group_cols).orderBy(desc("rev"), *group_cols).limit(top_n)
    )


def get_region_options(star: StarSchema) -> DataFrame:
    """Return the options for the region filter, in ascending order."""
    return star.dim_store.select("region").distinct().orderBy("region")


def kpis(star: StarSchema, period: Period, regions: Sequence[str] = ()) -> DataFrame:
    """Return one row with the order count, revenue, average order value and units for the period and regions."""
    store_totals = _get_filtered_store_totals(star, period, regions)
    totals = store_totals.agg(
        *(F.sum(name).alias(name) for name in ("orders", "units", "cents"))
    )
    return totals.select(
        zeroifnull("orders").alias("order_count"),
        revenue().alias("revenue"),
        average_order_value().alias("aov"),
        "units",
    )


def revenue_line(
    star: StarSchema, period: Period, regions: Sequence[str] = ()
) -> DataFrame:
    """Return daily revenue for the period and regions, oldest first."""
    return _revenue_by(
        _get_filtered_store_totals(star, period, regions, per=["full_date"]),
        "full_date",
    ).orderBy("full_date")


def best_products(star: StarSchema, period: Period, top_n: int = 10) -> DataFrame:
    """Return the top product names by revenue for the period, across all regions."""
    return _top_by_revenue(
        star.product_totals(period), top_n, "product_name", "category"
    )


def best_stores(
    star: StarSchema, period: Period, regions: Sequence[str] = (), top_n: int = 15
) -> DataFrame:
    """Return the top store names by revenue for the period and regions."""
    return _top_by_revenue(
        _get_filtered_store_totals(star, period, regions), top_n, "store_name", "region"
    )


def hourly_volume(star: StarSchema, now: datetime | None = None) -> DataFrame:
    """Return hourly sales counts for the last day, oldest first, ignoring the dashboard filters."""
    return (
        recent_transactions(star, now)
        .selectExpr("hour_bucket AS hr", "transaction_count AS cnt")
        .orderBy("hr")
    )
