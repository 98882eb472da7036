"""Registry of the reports that the `report` command can compute from stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillhouse.audits import ingest, listings, orders
from tillhouse.cli.context import Context
from tillhouse.functions.times import month_start
from tillhouse.layers import products
from tillhouse.models import categories, forecast, outliers, peer_groups
from tillhouse.operators.history import check_versions
from tillhouse.quality import anomalies, checks, profiles
from tillhouse.reports import dashboard, estimates, returns, trends, views
from tillhouse.schemas import EVENT_SCHEMA, FACT_SALES_SCHEMA, SILVER_SCHEMA
from tillhouse.warehouse import files, stage, staging


def _offset_gaps(run: Context) -> DataFrame:
    """Find Kafka offsets missing from both Bronze and the dead-letter table."""
    return ingest.find_offset_gaps(
        run.lake.bronze.read().union(run.lake.dead_letter.read())
    )


def _price_discrepancies(run: Context) -> DataFrame:
    staging_df = staging.build_staging_transactions(run.warehouse.raw.read())
    return listings.price_discrepancies(
        staging.with_catalog_price(
            staging_df, run.warehouse.marts["dim_product"].read()
        )
    )


def _schema_conformance(run: Context) -> DataFrame:
    silver_results = profiles.check_schema_conformance(
        run.silver(), {"silver": SILVER_SCHEMA}
    )
    return silver_results.union(
        profiles.check_schema_conformance(
            run.lake.fact_sales.read(), {"fact_sales": FACT_SALES_SCHEMA}
        )
    )


def _column_profile(run: Context) -> DataFrame:
    bronze_df = run.bronze().withColumn(
        "ingestion_month", month_start(col("ingestion_timestamp"))
    )
    return profiles.profile_columns(
        bronze_df, EVENT_SCHEMA.names, per="ingestion_month"
    )


def _daily_failures(run: Context) -> DataFrame:
    silver_df = run.silver().withColumn(
        "ingestion_date", col("ingestion_timestamp").cast("date")
    )
    return checks.compute_failure_rates(
        silver_df, checks.load_suite("silver")["silver"], per="ingestion_date"
    )


REPORTS: dict[str, Callable[[Context], DataFrame]] = {
    # Reporting views
    "daily-revenue": lambda run: views.daily_revenue(run.star()).orderBy(
        desc("full_date")
    ),
    "top-products": lambda run: views.top_products(run.star()).orderBy("revenue_rank"),
    "store-performance": lambda run: views.store_performance(run.star()).orderBy(
        desc("total_revenue")
    ),
    "regional-revenue": lambda run: views.revenue_by_region_month(run.star()).orderBy(
        "region", "year", "month"
    ),
    "payment-analysis": lambda run: views.payment_analysis(run.star()).orderBy(
        "year", "month", "payment_method"
    ),
    "recent-transactions": lambda run: views.recent_transactions(
        run.star(), run.now()
    ).orderBy(desc("hour_bucket")),
    # Analyses
    "sales-calendar": lambda run: trends.sales_calendar(run.star()),
    "revenue-moving-average": lambda run: trends.revenue_moving_average(run.star()),
    "top-products-per-category": lambda run: trends.top_products_per_category(
        run.star()
    ),
    "product-classes": lambda run: trends.product_classes(run.star()),
    "store-percentiles": lambda run: trends.store_percentiles(run.star()),
    "region-monthly-growth": lambda run: trends.region_monthly_growth(run.star()),
    "segment-quarterly": lambda run: trends.segment_quarterly(run.star()),
    "daily-count-flags": lambda run: trends.daily_count_flags(
        run.star(), *run.sensitivity()
    ),
    "hourly-heatmap": lambda run: trends.hourly_heatmap(run.star()),
    "geography-rollup": lambda run: trends.geography_rollup(run.star()),
    "return-rates": lambda run: returns.return_rates(run.silver()),
    "sales-at-version": lambda run: products.join_effective_version(
        run.silver(), run.lake.dim_product.read()
    ),
    # Dashboard panels
    "regions": lambda run: dashboard.get_region_options(run.star()),
    "kpis": lambda run: dashboard.kpis(run.star(), run.period(), run.options.region),
    "revenue-line": lambda run: dashboard.revenue_line(
        run.star(), run.period(), run.options.region
    ),
    "best-products": lambda run: dashboard.best_products(run.star(), run.period()),
    "best-stores": lambda run: dashboard.best_stores(
        run.star(), run.period(), run.options.region
    ),
    "hourly-volume": lambda run: dashboard.hourly_volume(run.star(), run.now()),
    # Quality and anomalies
    "column-profile": _column_profile,
    "schema-conformance": _schema_conformance,
    "daily-failures": _daily_failures,
    "volume-anomalies": lambda run: anomalies.detect_volume_anomalies(
        run.silver(), run.period().last, *run.sensitivity()
    ),
    "store-anomalies": lambda run: anomalies.detect_store_revenue_anomalies(
        run.silver(), *run.sensitivity()
    ),
    "store-baselines": lambda run: anomalies.compute_clipped_baselines(run.silver()),
    # Audits
    "ingested": lambda run: ingest.ingested_by_partition(
        run.lake.bronze.read(), run.lake.dead_letter.read()
    ),
    "offset-gaps": _offset_gaps,
    "ingest-stalls": lambda run: ingest.find_ingest_stalls(run.bronze()),
    "dead-letters": lambda run: ingest.dead_letter_causes(run.lake.dead_letter.read()),
    "undeclared-fields": lambda run: ingest.find_undeclared_fields(run.bronze()),
    "duplicates": lambda run: orders.count_removed_duplicates(run.bronze()),
    "amended-orders": lambda run: orders.find_amended_orders(run.bronze()),
    "reconciliation": lambda run: orders.reconcile_layers(
        run.lake.bronze.read(), run.silver()
    ),
    "late-arrivals": lambda run: orders.late_arrivals(run.silver()),
    "restatements": lambda run: orders.restatements(run.silver()),
    "id-variants": lambda run: listings.find_id_variants(run.silver()),
    "frozen-dimensions": lambda run: listings.find_future_dated_dimensions(
        run.silver(), run.now()
    ),
    "orphans": lambda run: listings.find_orphan_keys(
        run.silver(), run.lake.dim_product.read(), run.listed("stores")
    ),
    "catalog-drift": lambda run: listings.catalog_drift(
        run.silver(), run.listed("products")
    ),
    "directory-drift": lambda run: listings.directory_drift(
        run.silver(), run.listed("stores")
    ),
    "stage-deliveries": lambda run: stage.get_delivery_history(run.warehouse).orderBy(
        desc("landed_at")
    ),
    "unreadable-exports": lambda run: files.get_unreadable_exports(run.warehouse),
    "price-discrepancies": _price_discrepancies,
    "product-integrity": lambda run: check_versions(
        run.lake.dim_product.read(), "product_id", "product_key"
    ),
    # Estimates
    "region-distincts": lambda run: estimates.estimate_distincts_by_region_month(
        run.bronze()
    ),
    "trailing-products": lambda run: estimates.estimate_trailing_products(run.silver()),
    "order-values": lambda run: estimates.order_value_quantiles(run.star()),
    "ingest-lag": lambda run: estimates.ingest_lag_quantiles(run.bronze()),
    "hot-keys": lambda run: estimates.find_hot_keys(
        run.bronze(), ["store_id", "product_id"]
    ),
    # Models
    "forecast": lambda run: forecast.forecast_store_revenue(run.silver(), run.period()),
    "forecast-backtest": lambda run: forecast.backtest(run.silver(), run.period()),
    "peer-groups": lambda run: peer_groups.cluster_stores(run.silver()),
    "proposed-categories": lambda run: categories.predict_categories(
        run.listed("products")
    ),
    "outlier-orders": lambda run: outliers.score_orders(run.bronze()).where(
        "is_outlier"
    ),
}
