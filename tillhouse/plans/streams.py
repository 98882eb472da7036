"""Streaming jobs, each run until it has processed all of the snapshot's messages.

Orders are deduplicated to their earliest message by send time. Results don't depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.dead_letters import replay_dead_letters
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.plans import snapshot
from tillhouse.schemas import BRONZE_SCHEMA
from tillhouse.streaming.ingest import start_bronze_ingest, start_stage_ingest
from tillhouse.streaming.monitors import (
    IngestHealthMonitor,
    PriceMismatchMonitor,
    StoreActivityMonitor,
)
from tillhouse.streaming.runner import TopicJob
from tillhouse.streaming.sales import (
    HourlyClose,
    HourlyRevenue,
    LiveSilver,
    SlidingWindowVolume,
)
from tillhouse.streaming.stores import LiveStores
from tillhouse.warehouse.stage import get_load_history


def _ingest_topic(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = snapshot.create_scratch_lakehouse(spark)
    start_bronze_ingest(snapshot.read_stream(spark, data_dir), lake).awaitTermination()
    return lake


def _run_stream_to_completion(
    job: TopicJob, spark: SparkSession, data_dir: str
) -> DataFrame:
    job.start(snapshot.read_stream(spark, data_dir)).awaitTermination()
    return job.read()


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return Bronze: every message with an order id, parsed and with ingestion metadata."""
    return _ingest_topic(spark, data_dir).bronze.read().select(BRONZE_SCHEMA.names)


def bronze_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages dead-lettered for a missing order id, with their raw payload and topic position."""
    return _ingest_topic(spark, data_dir).dead_letter.read().select(BRONZE_SCHEMA.names)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales that only lack an order id into Bronze and return the outcome for each dead letter."""
    return replay_dead_letters(_ingest_topic(spark, data_dir))


def raw_stage_auto_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files as a stream and return the load history per file."""
    warehouse = snapshot.create_scratch_warehouse(spark)
    start_stage_ingest(
        snapshot.read_stream(spark, data_dir, "stage_records"), warehouse
    ).awaitTermination()
    return get_load_history(warehouse)


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming Silver table: one cleaned row per order, however far apart its duplicates arrive."""
    return _run_stream_to_completion(
        LiveSilver(snapshot.create_scratch_lakehouse(spark)), spark, data_dir
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and revenue per hour and region. A late order updates its event-time hour."""
    return _run_stream_to_completion(
        HourlyRevenue(snapshot.create_scratch_lakehouse(spark)), spark, data_dir
    )


def stream_hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's totals as finalized 30 minutes after it ends, alongside totals for orders sent later.

    All remaining hours are finalized when the input ends.
    """
    job = HourlyClose(snapshot.create_scratch_lakehouse(spark))
    job.start(snapshot.read_stream(spark, data_dir)).awaitTermination()
    job.close()
    return job.read()


def stream_trailing_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and revenue over a 24-hour window that slides every five minutes."""
    return _run_stream_to_completion(
        SlidingWindowVolume(snapshot.create_scratch_lakehouse(spark)), spark, data_dir
    )


def stream_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose price differs from the current price in the product dimension."""
    job = PriceMismatchMonitor(
        snapshot.create_scratch_lakehouse(spark),
        snapshot.read(spark, data_dir, "product_versions"),
    )
    return _run_stream_to_completion(job, spark, data_dir)


def stream_dim_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer store attributes from the topic into the store directory and return it."""
    job = LiveStores(
        snapshot.create_scratch_lakehouse(spark),
        snapshot.read(spark, data_dir, "store_directory"),
    )
    return _run_stream_to_completion(job, spark, data_dir)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dead letters, resends, missing values and late events per hour and partition."""
    return _run_stream_to_completion(
        IngestHealthMonitor(snapshot.create_scratch_lakehouse(spark)), spark, data_dir
    )


def stream_store_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each store's messages, splitting on gaps over 30 minutes, to reveal point-of-sale outages."""
    return _run_stream_to_completion(
        StoreActivityMonitor(snapshot.create_scratch_lakehouse(spark)), spark, data_dir
    )
