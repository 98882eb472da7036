"""Silver layer: one cleaned, typed row per order.

POS terminals resend and amend orders, so Bronze may contain duplicates. Silver keeps the first
ingested record of each order, fills nulls with defaults and flags late arrivals. No order is dropped.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64

from tillhouse.functions.text import lower_cased, title_cased
from tillhouse.functions.times import (
    read_time,
    seconds_between,
    timestamp_literal,
    utc_now,
)
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.operators.dedup import first_per_key, last_per_key
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.schemas import SILVER_SCHEMA
from tillhouse.session import scoped_settings
from tillhouse.sources.increments import increment
from tillhouse.sources.scratch import materialize, materialized
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

# Sort columns that rank an order's Bronze rows by arrival.
ARRIVAL_ORDER = ("ingestion_timestamp", "kafka_partition", "kafka_offset")
# Sort columns that rank sales by event time; a null timestamp sorts as the oldest.
SALE_ORDER = ("transaction_timestamp", "order_id")
LATE_THRESHOLD_SECONDS = 300

# Default values for fields missing from the source event.
DEFAULTS = {
    "product_name": "Unknown Product",
    "category": "Uncategorized",
    "payment_method": "unknown",
    "customer_segment": "unknown",
    "quantity": 1,
    "unit_price": 0.0,
}

# When a merge inserts nothing, this AQE rule would prune completed stages and lose their observed row counts.
_KEEP_EMPTY_STAGES_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


def filled(name: str) -> Column:
    """Return the column with nulls replaced by its default value."""
    return coalesce(name, lit(DEFAULTS[name]))


def order_amount() -> Column:
    """Return `total_amount`, falling back to quantity times unit price with defaults applied."""
    return coalesce("total_amount", filled("quantity") * filled("unit_price"))


def lag_seconds(arrival: str = "ingestion_timestamp") -> Column:
    """Return the seconds from transaction to arrival, or null if the transaction timestamp is null."""
    return seconds_between(col("transaction_timestamp"), col(arrival))


@cache
def is_late(arrival: str = "ingestion_timestamp") -> Column:
    """Flag late-arriving sales. A sale with a null timestamp is not considered late."""
    return coalesce(lag_seconds(arrival) > LATE_THRESHOLD_SECONDS, lit(False))


@cache
def _sale_time() -> Column:
    return read_time(col("transaction_timestamp"))


@cache
def _cleaning_expressions() -> dict[str, Column]:
    """Build the cleaning expressions. Cached because most jobs use them and they cost hundreds of JVM calls."""
    return {
        **{name: filled(name) for name in DEFAULTS},
        "category": title_cased(filled("category")),
        "payment_method": lower_cased(filled("payment_method")),
        "total_amount": order_amount(),
        "is_late_arrival": is_late(),
    }


def with_sale_time(events: DataFrame) -> DataFrame:
    """Parse `transaction_timestamp` to UTC and derive `transaction_date`. Both are null if parsing fails."""
    parsed = events.withColumn("transaction_timestamp", _sale_time())
    return parsed.withColumn("transaction_date", expr("date(transaction_timestamp)"))


def clean_events(events: DataFrame) -> DataFrame:
    """Apply Silver types, defaults and case normalization to Bronze rows, and flag late arrivals.

    Defaults replace only nulls, not blank strings.
    """
    return with_sale_time(events).withColumns(_cleaning_expressions())


def first_arrivals(bronze: DataFrame) -> DataFrame:
    """Deduplicate by `order_id`, keeping the first ingested row and dropping resends and amendments."""
    return first_per_key(bronze, ["order_id"], ARRIVAL_ORDER)


def _stamped(orders: DataFrame, processed_at: datetime | None) -> DataFrame:
    return orders.withColumn(
        "processed_timestamp", timestamp_literal(processed_at or utc_now())
    ).select(SILVER_SCHEMA.names)


def silver_orders(bronze: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Transform `bronze` into one Silver row per order.

    Rows are cleaned before deduplication because typed values are cheaper to shuffle than strings.
    """
    return _stamped(first_arrivals(clean_events(bronze)), processed_at)


@dataclass(frozen=True)
class MergeReport:
    """Merge metrics: Bronze rows read, orders after deduplication and orders inserted."""

    bronze_rows: int
    orders: int
    inserted: int


def _with_id_hash(orders: DataFrame) -> DataFrame:
    return orders.withColumn("_id_hash", xxhash64(col("order_id").cast("string")))


def _find_duplicate_hashes(bronze: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Return the `_id_hash` of each order that is duplicated in `bronze` or already in `existing_ids`."""
    candidate_ids, _ = split_by_bloom_filter(existing_ids, bronze, ["order_id"])
    hashes = _with_id_hash(
        bronze.selectExpr("string(order_id) AS order_id").union(candidate_ids)
    )
    return hashes.groupBy("_id_hash").count().where("count > 1").select("_id_hash")


def merge_new_orders(
    bronze: DataFrame, silver: Table, processed_at: datetime | None = None
) -> MergeReport:
    """Run an insert-only merge into `silver`, leaving existing orders unchanged.

    ID hashes identify candidate duplicates, within Bronze or against Silver. Only those rows are shuffled
    by `order_id` and compared exactly; the rest go directly to their date partition.

    Row counts are observed during execution. If Spark retries tasks after losing an executor,
    `bronze_rows` and `orders` may be overcounted; `inserted` is always exact.
    """
    silver.recover()
    existing_ids = silver.read().select("order_id")
    processed_at = processed_at or utc_now()
    candidate_obs = Observation()
    deduped_obs = Observation()
    unique_obs = Observation()
    row_count = count("*").alias("rows")
    with materialized(_find_duplicate_hashes(bronze, existing_ids)) as duplicate_hashes:
        candidates, unique_rows = split_by_bloom_filter(
            _with_id_hash(bronze), duplicate_hashes, ["_id_hash"]
        )
        deduped = silver_orders(
            candidates.observe(candidate_obs, row_count), processed_at
        ).observe(deduped_obs, row_count)
        unique_orders = _stamped(clean_events(unique_rows), processed_at).observe(
            unique_obs, row_count
        )
        with scoped_settings(bronze.sparkSession, _KEEP_EMPTY_STAGES_CONF):
            inserted = silver.insert_missing(
                deduped, keys=candidates, surely_new=unique_orders
            )
    report = MergeReport(
        candidate_obs.get["rows"] + unique_obs.get["rows"],
        deduped_obs.get["rows"] + unique_obs.get["rows"],
        inserted,
    )
    log.info("Silver merge: %s", report)
    return report


def catch_up(lake: Lakehouse, processed_at: datetime | None = None) -> MergeReport:
    """Merge the Bronze files not yet processed by a completed run, regardless of their row timestamps.

    Ingestion can run concurrently; files added after Bronze is listed are picked up by the next run.
    """
    started_at = processed_at or utc_now()
    with increment(lake.bronze, lake.silver) as batch:
        report = merge_new_orders(batch.new_rows(), lake.silver, started_at)
    lake.silver_merges.append_row(merged_at=started_at, **asdict(report))
    return report


def refresh_latest_sales(silver: Table, target: Table) -> DataFrame:
    """Refresh a table of the latest sale per product or store from `silver`, and return its rows.

    New orders are merged incrementally. Only a correction, which can backdate a sale, forces a full scan of Silver.
    """
    with increment(silver, target) as batch:
        sales = (
            batch.new_rows().select(target.schema.names).union(target.read())
            if batch.only_added
            else batch.all_rows
        )
        target.replace(
            last_per_key(sales.dropna(subset=list(target.key)), target.key, SALE_ORDER)
        )
    return target.read()


@dataclass(frozen=True)
class CorrectionReport:
    """Upsert result: the `order_id` of each `updated` order and the number of orders `inserted`."""

    updated: DataFrame
    inserted: int


def apply_corrections(
    bronze: DataFrame, silver: Table, processed_at: datetime | None = None
) -> CorrectionReport:
    """Upsert the latest version of each order from `bronze` into `silver`.

    An existing order is replaced only by a row ingested strictly later, so reruns are idempotent.
    Only the old and new date partitions of updated orders are rewritten.
    """
    silver.recover()
    latest = _stamped(
        last_per_key(clean_events(bronze), ["order_id"], ARRIVAL_ORDER), processed_at
    )
    existing = silver.read().selectExpr(
        "order_id",
        "ingestion_timestamp AS stored_ingestion",
        "transaction_date AS stored_date",
        "true AS is_stored",
    )
    upserts = latest.join(existing, "order_id", "left").where(
        "is_stored IS NULL OR ingestion_timestamp > stored_ingestion"
    )

    with materialized(upserts) as changes:
        updates = materialize(changes.where("is_stored"))
        silver.replace_rows(
            updates.selectExpr("order_id", "stored_date AS transaction_date"), updates
        )
        inserted = silver.append(changes.where("is_stored IS NULL"))
    return CorrectionReport(updates.select("order_id"), inserted)
