"""Reporting views, analyses and dashboard queries on the star schema derived from Bronze.

Store and product attributes come from their latest order. Amounts are summed in whole cents, including
negative amounts. Daily, monthly and quarterly reports exclude orders with no match in the date dimension.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.dates import Period
from tillhouse.plans.snapshot import NOW, RUN_DATE, register_temp_view, silver, star
from tillhouse.reports import dashboard, returns, trends, views
from tillhouse.reports.star import DerivedStar
from tillhouse.sources.scratch import materialize

# Default dashboard filters.
DASHBOARD_PERIOD = Period(RUN_DATE - timedelta(days=30), RUN_DATE)
DASHBOARD_REGIONS = ("Lakeside", "Salt Coast", "Uplands")

WEEKEND_SPLIT = """
SELECT store.region, product.category, day.is_weekend,
       count(*) AS order_count,
       CAST(sum(CAST(sale.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM fact_sales AS sale
JOIN dim_date AS day USING (date_key)
JOIN dim_store AS store USING (store_key)
JOIN dim_product AS product USING (product_key)
WHERE product.is_current
  AND day.full_date BETWEEN :first_day AND :last_day
  AND array_contains(:regions, store.region)
  AND array_contains(:categories, product.category)
GROUP BY ALL
"""
WEEKEND_SPLIT_SELECTION = {
    "first_day": date(2024, 1, 1),
    "last_day": date(2024, 3, 31),
    "regions": ["Lakeside", "River Bend"],
    "categories": ["Kitchen & Dining", "Pantry", "Pet Care"],
}


def v_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, units, revenue, average order value and active stores."""
    return register_temp_view(
        "v_daily_revenue", views.daily_revenue(star(spark, data_dir))
    )


def v_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, using their current names; ties share a rank."""
    return register_temp_view(
        "v_top_products", views.top_products(star(spark, data_dir))
    )


def v_store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue, average order value and units per store."""
    return register_temp_view(
        "v_store_performance", views.store_performance(star(spark, data_dir))
    )


def v_revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, orders and active stores per region."""
    return register_temp_view(
        "v_revenue_by_region_month",
        views.revenue_by_region_month(star(spark, data_dir)),
    )


def v_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's orders, revenue and share per month."""
    return register_temp_view(
        "v_payment_analysis", views.payment_analysis(star(spark, data_dir))
    )


def v_recent_transactions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return hourly sales and revenue for the last day."""
    return register_temp_view(
        "v_recent_transactions", views.recent_transactions(star(spark, data_dir), now)
    )


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for the latest 90 sales days, with moving averages over 7 and 30 sales days."""
    return trends.revenue_moving_average(star(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category, including ties."""
    return trends.top_products_per_category(star(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by cumulative revenue: A for the first 80%, B the next 15%, C the rest."""
    return trends.product_classes(star(spark, data_dir))


def store_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's revenue quartile and percentile."""
    return trends.store_percentiles(star(spark, data_dir))


def region_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth per region."""
    return trends.region_monthly_growth(star(spark, data_dir))


def segment_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per customer segment and quarter."""
    return trends.segment_quarterly(star(spark, data_dir))


def daily_count_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's sales count with the previous 30 sales days."""
    return trends.daily_count_flags(star(spark, data_dir))


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and revenue by day of week and hour."""
    return trends.hourly_heatmap(star(spark, data_dir))


def revenue_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by store, city, state and region, with a grand total."""
    return trends.geography_rollup(star(spark, data_dir))


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full date dimension with daily orders and revenue, including days without sales."""
    return trends.sales_calendar(star(spark, data_dir))


def category_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and exchanges relative to purchases, and the returned value, per category and month."""
    return returns.return_rates(silver(spark, data_dir))


def dash_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the dashboard's region filter."""
    return dashboard.get_region_options(star(spark, data_dir))


def dash_kpis(
    spark: SparkSession,
    data_dir: str,
    period: Period = DASHBOARD_PERIOD,
    regions: Sequence[str] = DASHBOARD_REGIONS,
) -> DataFrame:
    """Return the dashboard KPIs (orders, revenue, average order value, units) for the selected period and regions."""
    return dashboard.kpis(star(spark, data_dir), period, regions)


def dash_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    period: Period = DASHBOARD_PERIOD,
    regions: Sequence[str] = DASHBOARD_REGIONS,
) -> DataFrame:
    """Return the dashboard's daily revenue for the selected period and regions."""
    return dashboard.revenue_line(star(spark, data_dir), period, regions)


def dash_top_products(
    spark: SparkSession, data_dir: str, period: Period = DASHBOARD_PERIOD
) -> DataFrame:
    """Return the dashboard's top ten products by revenue for the selected period, across all regions."""
    return dashboard.best_products(star(spark, data_dir), period)


def dash_store_performance(
    spark: SparkSession,
    data_dir: str,
    period: Period = DASHBOARD_PERIOD,
    regions: Sequence[str] = DASHBOARD_REGIONS,
) -> DataFrame:
    """Return the dashboard's top fifteen stores by revenue for the selected period and regions."""
    return dashboard.best_stores(star(spark, data_dir), period, regions)


def dash_hourly_volume(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the dashboard's hourly sales volume for the last day."""
    return dashboard.hourly_volume(star(spark, data_dir), now)


def adhoc_star_query(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query against the star schema.

    The default query compares weekday and weekend sales for selected regions and categories. A query may
    read the fact table and both dimensions, so the orders are materialized to avoid recomputing them.
    """
    if statement is None:
        statement = WEEKEND_SPLIT
        parameters = {**WEEKEND_SPLIT_SELECTION, **(parameters or {})}
    orders_df = materialize(silver(spark, data_dir).select(*DerivedStar.SOURCE_COLUMNS))
    return (
        DerivedStar(orders_df, RUN_DATE)
        .with_stored_dimensions()
        .sql(statement, parameters)
    )
