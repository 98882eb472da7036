"""Plans that build and maintain the Bronze, Silver and Gold layers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.times import timestamp_literal, utc_now
from tillhouse.jobs import medallion, refresh
from tillhouse.layers import bronze, gold, products, silver
from tillhouse.plans import snapshot
from tillhouse.plans.snapshot import RUN_DATE
from tillhouse.reports import views
from tillhouse.schemas import FACT_SALES_SCHEMA

# When the `sales_channel` field was added to point-of-sale messages.
SALES_CHANNEL_SINCE = datetime(2024, 4, 14)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze first without and then with `sales_channel`, and read it back as one table.

    Rows from the first write are not rewritten and return null for the new column.
    """
    table = snapshot.create_scratch_lakehouse(spark).bronze
    messages_df = snapshot.read(spark, data_dir, "topic_messages")
    has_old_schema = col("msg_timestamp") < timestamp_literal(SALES_CHANNEL_SINCE)
    bronze.backfill(messages_df.where(has_old_schema), table, "old-schema")
    evolved_table = bronze.backfill(
        messages_df.where(~has_old_schema),
        table,
        "new-schema",
        extra_fields=["sales_channel"],
    )
    return evolved_table.read().select(
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        "order_id",
        "store_id",
        "total_amount",
        "sales_channel",
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the initial load from Bronze and return Silver: one cleaned row per order, with late arrivals flagged.

    Also builds the product dimension from the resulting table.
    """
    lake = snapshot.create_scratch_lakehouse(spark)
    medallion.build_silver(lake, run_date, snapshot.bronze(spark, data_dir))
    return lake.silver.read()


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new Bronze orders into the preloaded Silver table, flagged `inserted`; existing orders are unchanged."""
    lake = snapshot.create_lakehouse_with_silver(spark, data_dir)
    now = utc_now()
    silver.catch_up(lake, now)
    return lake.silver.read().withColumn(
        "inserted", col("processed_timestamp") == timestamp_literal(now)
    )


def silver_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest Bronze version of each order into the preloaded Silver table and return the table.

    `change_kind` indicates whether an order was inserted, updated or left unchanged.
    """
    lake = snapshot.create_lakehouse_with_silver(spark, data_dir)
    now = utc_now()
    corrections = silver.apply_corrections(
        snapshot.bronze(spark, data_dir), lake.silver, now
    )
    change_kind = (
        when(col("was_updated"), "updated")
        .when(col("processed_timestamp") == timestamp_literal(now), "inserted")
        .otherwise("unchanged")
    )
    return (
        lake.silver.read()
        .join(
            corrections.updated.withColumn("was_updated", lit(True)), "order_id", "left"
        )
        .withColumn("change_kind", change_kind)
        .drop("was_updated")
    )


def dim_product_initial_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the initial product dimension: one current version per product, based on its latest sale."""
    dimension = snapshot.create_scratch_lakehouse(spark).dim_product
    products.update_dimension(snapshot.silver(spark, data_dir), dimension, run_date)
    return dimension.read()


def dim_product_scd2_merge(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the latest sales into the existing SCD2 product dimension, expiring old versions and inserting new ones."""
    dimension = snapshot.create_scratch_lakehouse(spark).dim_product
    dimension.append(snapshot.read(spark, data_dir, "product_versions"))
    products.update_dimension(snapshot.silver(spark, data_dir), dimension, run_date)
    return dimension.read()


def product_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full SCD2 product history from all sales, as if the job had run at the end of each day."""
    history = snapshot.create_scratch_lakehouse(spark).product_history
    history.replace(products.build_scd2_history(snapshot.silver(spark, data_dir)))
    return history.read()


def sales_at_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the product version effective on its date, with nulls where there is no match."""
    orders_df = snapshot.silver(spark, data_dir).select(
        "order_id", "product_id", "transaction_date", "unit_price"
    )
    return products.join_effective_version(
        orders_df, snapshot.read(spark, data_dir, "product_versions")
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold star schema from a stored Silver table and return the fact table, one row per order."""
    lake = snapshot.create_scratch_lakehouse(spark)
    silver.merge_new_orders(snapshot.bronze(spark, data_dir), lake.silver)
    gold.build_gold(lake)
    return lake.fact_sales.read().select(FACT_SALES_SCHEMA.names)


def fact_sales_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from preloaded Silver, then merge in new Bronze sales and flag them as `inserted`."""
    lake = snapshot.create_lakehouse_with_silver(spark, data_dir)
    gold.merge_facts(lake)
    silver.catch_up(lake)
    gold.merge_facts(lake, now := utc_now())
    is_inserted = col("_loaded_at") == timestamp_literal(now)
    return lake.fact_sales.read().select(
        *FACT_SALES_SCHEMA.names, is_inserted.alias("inserted")
    )


def fact_sales_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from preloaded Silver, then propagate order corrections through Silver to the facts."""
    lake = snapshot.create_lakehouse_with_silver(spark, data_dir)
    gold.merge_facts(lake)
    silver.apply_corrections(snapshot.bronze(spark, data_dir), lake.silver)
    gold.correct_facts(lake)
    return lake.fact_sales.read().select(FACT_SALES_SCHEMA.names)


def dim_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the store dimension from each store's latest sale."""
    dimension = snapshot.create_scratch_lakehouse(spark).dim_store
    dimension.replace(gold.build_store_dimension(snapshot.silver(spark, data_dir)))
    return dimension.read()


def daily_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily revenue from preloaded Silver, then recompute only days with new orders, flagged `refreshed`."""
    lake = snapshot.create_lakehouse_with_silver(spark, data_dir)
    gold.refresh_daily_revenue(lake)
    silver.catch_up(lake)
    gold.refresh_daily_revenue(lake, now := utc_now())
    is_refreshed = col("refreshed_at") == timestamp_literal(now)
    return (
        lake.daily_revenue.read()
        .withColumn("refreshed", is_refreshed)
        .drop("refreshed_at")
    )


def medallion_end_to_end(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Replay the topic through Bronze, Silver and Gold, and return daily revenue from the stored star schema."""
    messages_df = snapshot.read_stream(spark, data_dir)
    star = medallion.run_all_layers(
        messages_df, snapshot.create_scratch_lakehouse(spark), run_date, replay=True
    )
    return views.daily_revenue(star)


def scheduled_refresh_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Interrupt and resume a refresh, then summarize the rows, IDs and amounts of every table.

    The results match those of an uninterrupted run. Model test failures fail the run but do not roll it back.
    """
    lake = snapshot.create_lakehouse_with_silver(spark, data_dir)
    warehouse = snapshot.create_scratch_warehouse(spark)
    lake.dim_product.append(snapshot.read(spark, data_dir, "product_versions"))
    raw_df = snapshot.read(spark, data_dir, "raw_transactions")
    stages = refresh.build_refresh_stages(
        lake, raw_df, warehouse, snapshot.create_scratch_quality_store(spark), run_date
    )
    refresh.RefreshRun(lake, str(run_date)).execute(stages, stop_after="products")
    refresh.RefreshRun(lake, str(run_date)).execute(stages)
    return refresh.summarize_tables(lake, warehouse)
