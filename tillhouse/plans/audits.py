"""Audits of ingestion, orders and reference data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import ingest, listings, orders
from tillhouse.layers.bronze import is_valid, parse_messages
from tillhouse.operators.history import check_versions
from tillhouse.plans.snapshot import NOW, bronze, read, silver


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_messages(read(spark, data_dir, "topic_messages"), ["order_id"])


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic offset ranges missing from Bronze, which ingestion skips silently."""
    return ingest.find_offset_gaps(bronze(spark, data_dir))


def ingest_stall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which ingestion lag exceeded five minutes, per topic partition."""
    return ingest.find_ingest_stalls(bronze(spark, data_dir))


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected topic messages by day and cause."""
    return ingest.dead_letter_causes(
        _read_parsed_messages(spark, data_dir).where(~is_valid())
    )


def topic_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields in point-of-sale messages that the event schema does not declare."""
    return ingest.find_undeclared_fields(
        _read_parsed_messages(spark, data_dir).where(is_valid())
    )


def silver_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze rows removed by deduplication, by day and cause (replay, flagged resend or other)."""
    return orders.count_removed_duplicates(bronze(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders amended after their first arrival; an insert-only Silver table misses these updates."""
    return orders.find_amended_orders(bronze(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders and revenue per ingestion date across Bronze, Silver and the joined star schema."""
    return orders.reconcile_layers(bronze(spark, data_dir), silver(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, delay and revenue of late-arriving orders per store and month."""
    return orders.late_arrivals(silver(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sales days were restated by late orders after the next morning's report, and by how much."""
    return orders.restatements(silver(spark, data_dir))


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and stores that are split in reports because their IDs vary in case or padding."""
    return listings.find_id_variants(silver(spark, data_dir))


def future_dated_dimensions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Find product and store dimension rows whose updates a future-dated sale blocks, and their stale attributes."""
    return listings.find_future_dated_dimensions(silver(spark, data_dir), now)


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan keys: products, stores and dates in orders but not in the dimension, directory or calendar."""
    products_df = read(spark, data_dir, "product_versions")
    stores_df = read(spark, data_dir, "store_directory")
    return listings.find_orphan_keys(silver(spark, data_dir), products_df, stores_df)


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manually maintained catalog with sales to find unlisted or unsold products and stale prices."""
    return listings.catalog_drift(
        silver(spark, data_dir), read(spark, data_dir, "product_catalog")
    )


def store_directory_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manually maintained store directory with sales.

    Reports unlisted or inactive stores and stale names and locations.
    """
    return listings.directory_drift(
        silver(spark, data_dir), read(spark, data_dir, "store_directory")
    )


def dim_product_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each product's existing versions for missing or duplicate current rows, gaps, overlaps and reused keys."""
    return check_versions(
        read(spark, data_dir, "product_versions"), "product_id", "product_key"
    )
