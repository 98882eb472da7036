"""Load the warehouse and build its staging models and marts."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.audits.listings import price_discrepancies
from tillhouse.audits.warehouse import view_totals
from tillhouse.functions.money import from_cents
from tillhouse.jobs.medallion import build_silver
from tillhouse.jobs.reconcile import reconcile_marts
from tillhouse.layers.gold import (
    build_gold,
    build_fact_rows,
    with_load_time,
    with_store_key,
)
from tillhouse.layers.products import refresh_products
from tillhouse.plans import snapshot
from tillhouse.plans.snapshot import NOW, RUN_DATE
from tillhouse.reports.star import DerivedStar
from tillhouse.schemas import RAW_TRANSACTIONS_SCHEMA
from tillhouse.sources.landing import split_csv_lines
from tillhouse.sources.scratch import materialize, materialized, create_scratch_folder
from tillhouse.warehouse import files, marts, publish, stage, staging
from tillhouse.warehouse.tables import REFERENCE_TABLE_SCHEMAS, Warehouse

# Cutoff where the snapshot's preloaded Silver data ends and its Bronze data begins.
LOADED_UNTIL = datetime(2023, 10, 1)


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.read(spark, data_dir, "raw_transactions")


def _read_staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.build_staging_transactions(_read_raw_transactions(spark, data_dir))


def _create_warehouse_from_stage(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = snapshot.create_scratch_warehouse(spark)
    stage.load_stage(snapshot.read(spark, data_dir, "stage_records"), warehouse)
    return warehouse


def _create_warehouse_from_exports(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = snapshot.create_scratch_warehouse(spark)
    files.load_exports(snapshot.read(spark, data_dir, "export_files"), warehouse)
    return warehouse


def _load_reference_list(
    spark: SparkSession, data_dir: str, list_name: str
) -> DataFrame:
    warehouse = snapshot.create_scratch_warehouse(spark)
    lines = snapshot.read(spark, data_dir, "csv_lines").where(
        col("list_name") == list_name
    )
    files.load_reference_table(
        split_csv_lines(lines, REFERENCE_TABLE_SCHEMAS[list_name]), list_name, warehouse
    )
    return warehouse.listed(list_name).read()


def _create_scratch_publication(spark: SparkSession) -> publish.Publication:
    return publish.Publication(
        spark,
        f"analytics_{uuid.uuid4().hex[:8]}",
        create_scratch_folder(spark, "analytics"),
    )


def raw_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files and return the typed raw table, excluding invalid records and redeliveries."""
    return (
        _create_warehouse_from_stage(spark, data_dir)
        .raw.read()
        .select("file_name", "file_row", *RAW_TRANSACTIONS_SCHEMA.names)
    )


def raw_stage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records rejected by the load, unmodified and with the rejection reason."""
    return (
        _create_warehouse_from_stage(spark, data_dir)
        .raw_rejects.read()
        .drop("landed_date")
    )


def json_array_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the sales in the JSON export files. A malformed file is skipped entirely."""
    return (
        _create_warehouse_from_exports(spark, data_dir)
        .exported_sales.read()
        .drop("element_no", "landed_date")
    )


def json_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export files that failed to load and must be resent."""
    return files.get_unreadable_exports(_create_warehouse_from_exports(spark, data_dir))


def product_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product list from CSV, dropping lines with the wrong field count or an invalid price."""
    return _load_reference_list(spark, data_dir, "products")


def store_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store list from CSV, dropping lines with the wrong field count."""
    return _load_reference_list(spark, data_dir, "stores")


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of the raw sales with no missing ids, with blanks defaulted and text normalized."""
    return snapshot.register_temp_view(
        "stg_transactions", _read_staged_transactions(spark, data_dir)
    )


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of each product's latest staged name, category and price."""
    return snapshot.register_temp_view(
        "stg_products",
        staging.build_staging_products(_read_staged_transactions(spark, data_dir)),
    )


def stg_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of each store's latest staged name and location."""
    return snapshot.register_temp_view(
        "stg_stores",
        staging.build_staging_stores(_read_staged_transactions(spark, data_dir)),
    )


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the staged sales with their product's latest price and flag price mismatches."""
    staged = _read_staged_transactions(spark, data_dir)
    return staging.with_catalog_price(
        staged, materialize(staging.get_latest_prices(staged))
    )


def price_discrepancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how sale prices deviate from the latest prices, per store and month."""
    return price_discrepancies(enriched_transactions(spark, data_dir))


def mart_dim_product(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the product dimension mart: one current row per product, from its latest staged sale."""
    mart = snapshot.create_scratch_warehouse(spark).marts["dim_product"]
    mart.replace(
        marts.build_product_dimension(
            staging.build_staging_products(_read_staged_transactions(spark, data_dir)),
            run_date,
        )
    )
    return mart.read()


def mart_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension mart: one row per store, from its latest staged sale."""
    mart = snapshot.create_scratch_warehouse(spark).marts["dim_store"]
    mart.replace(
        with_store_key(
            staging.build_staging_stores(_read_staged_transactions(spark, data_dir))
        )
    )
    return mart.read()


def warehouse_marts_build(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Register the staging views, rebuild all four marts and return the fact table."""
    warehouse = snapshot.create_scratch_warehouse(spark)
    marts.build_marts(_read_raw_transactions(spark, data_dir), warehouse, run_date)
    return warehouse.marts["fact_sales"].read()


def warehouse_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of every test declared on the raw table, the staging models and the marts."""
    raw = _read_raw_transactions(spark, data_dir)
    warehouse = snapshot.create_scratch_warehouse(spark)
    marts.build_marts(raw, warehouse, RUN_DATE)
    results, _ = marts.run_model_tests(
        raw,
        warehouse,
        snapshot.create_scratch_quality_store(spark),
        f"models-{RUN_DATE}",
    )
    return results.selectExpr(
        "table_name AS model",
        "column_name",
        "expectation AS test_name",
        "unexpected_count AS failures",
        "success AS passed",
    )


def dq_negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart sales with a negative amount, which fail the revenue test."""
    return marts.get_negative_sales(
        marts.build_sales_fact(_read_staged_transactions(spark, data_dir))
    )


def gold_warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema to a new database and return its sales, products and revenue per day and store.

    Sales missing a product, a store or a parseable timestamp are rejected rather than published.
    """
    database = _create_scratch_publication(spark)
    database.set_clock(NOW)
    with materialized(
        snapshot.silver(spark, data_dir).select(*DerivedStar.SOURCE_COLUMNS)
    ) as silver:
        database.publish(DerivedStar(silver, RUN_DATE))
    sales = database.star().sales()
    return sales.groupBy("date_key", "store_key").agg(
        count("*").alias("sale_count"),
        count_distinct("product_key").alias("products"),
        from_cents(F.sum("cents")).alias("total_revenue"),
    )


def warehouse_incremental_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of the published views `before` and `after` Bronze's new orders are published.

    Only days with new sales are rewritten, and both sets of totals use the same view definitions.
    """
    lake = snapshot.create_lakehouse_with_silver(spark, data_dir)
    database = _create_scratch_publication(spark)

    def publish_and_get_totals(label: str, now: datetime) -> DataFrame:
        build_gold(lake)
        database.set_clock(now)
        database.catch_up(lake)
        return materialize(
            view_totals(database).select(lit(label).alias("reading"), "*")
        )

    refresh_products(lake, LOADED_UNTIL.date())
    before = publish_and_get_totals("before", LOADED_UNTIL)
    build_silver(lake, RUN_DATE)
    return before.union(publish_and_get_totals("after", NOW))


def gold_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily revenue differences between the marts and Gold, both built from the same Bronze data."""
    fact_table = snapshot.create_scratch_lakehouse(spark).fact_sales
    fact_table.append(with_load_time(build_fact_rows(snapshot.silver(spark, data_dir))))
    return reconcile_marts(
        snapshot.bronze(spark, data_dir),
        fact_table.read(),
        snapshot.create_scratch_warehouse(spark),
    )
