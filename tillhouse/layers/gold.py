"""Gold layer: the sales fact table, the store and date dimensions, and the daily revenue aggregate."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, count_distinct, xxhash64

from tillhouse.functions.keys import (
    date_key,
    date_key_of,
    date_of_key,
    id_key,
    hash_key,
)
from tillhouse.functions.money import exact_sum
from tillhouse.functions.times import timestamp_literal, utc_now
from tillhouse.layers.dates import CALENDAR, build_date_dimension
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.layers.silver import SALE_ORDER, refresh_latest_sales
from tillhouse.operators.dedup import last_per_key
from tillhouse.schemas import DIM_STORE_SCHEMA, FACT_SALES_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.sources.increments import increment

log = logging.getLogger(__name__)

SALE_KEY_COLUMNS = ("order_id", "transaction_timestamp")
# Silver columns required to build a fact row.
FACT_SOURCE_COLUMNS = (
    *SALE_KEY_COLUMNS,
    "product_id",
    "store_id",
    "transaction_date",
    "quantity",
    "unit_price",
    "total_amount",
    "payment_method",
    "customer_segment",
)


def with_fact_keys(sales_df: DataFrame) -> DataFrame:
    """Add the fact table's keys. Rows with a missing product, store or timestamp are kept with a null foreign key."""
    return sales_df.withColumns(
        {
            "sale_key": hash_key(*SALE_KEY_COLUMNS),
            "product_key": id_key("product_id"),
            "store_key": id_key("store_id"),
            "date_key": date_key("transaction_date"),
        }
    )


def build_fact_rows(sales_df: DataFrame) -> DataFrame:
    """Build one fact row per sale."""
    return with_fact_keys(sales_df).select(FACT_SALES_SCHEMA.names)


def with_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the `_loaded_at` audit column, defaulting to the current time."""
    return df.withColumn("_loaded_at", timestamp_literal(loaded_at or utc_now()))


def with_store_key(stores_df: DataFrame) -> DataFrame:
    """Add the store surrogate key referenced by the fact table."""
    return stores_df.withColumn("store_key", id_key("store_id"))


def build_store_dimension(silver_df: DataFrame) -> DataFrame:
    """Build the store dimension from each store's latest sale, without history (SCD Type 1)."""
    latest_df = last_per_key(
        silver_df.where("store_id IS NOT NULL"), ["store_id"], SALE_ORDER
    )
    return with_store_key(latest_df).select(DIM_STORE_SCHEMA.names)


def refresh_stores(lake: Lakehouse) -> int:
    """Rebuild the store dimension from each store's latest sale in the Silver table and return its row count."""
    return lake.dim_store.replace(
        with_store_key(refresh_latest_sales(lake.silver, lake.latest_store_sales))
    )


def _find_mismatched_date_keys(
    lake: Lakehouse, columns: Sequence[str]
) -> list[int | None]:
    """Return the date keys where the fact table differs from Silver in any of the given fact `columns`.

    Hashes of rows present on both sides cancel out under XOR, so the comparison shuffles one checksum per
    date and task instead of joining the two tables.
    """
    expected_df = build_fact_rows(lake.silver.read())
    combined_df = expected_df.union(lake.fact_sales.read().select(expected_df.columns))
    checksums_df = combined_df.groupBy("date_key").agg(
        bit_xor(xxhash64(*columns)).alias("difference")
    )
    return lake.fact_sales.partitions_of(checksums_df.where("difference != 0"))


def merge_facts(lake: Lakehouse, loaded_at: datetime | None = None) -> int:
    """Insert Silver sales missing from the fact table and return the number of rows inserted.

    Both tables are partitioned by date, so sales are shuffled only if some are already loaded, e.g. after an
    interrupted merge. Only new Silver files and the fact keys in the matching partitions are read: a sale's key
    includes its timestamp, so it cannot appear in another partition.
    """
    with increment(lake.silver, lake.fact_sales) as changes:
        facts_df = with_load_time(build_fact_rows(changes.new_rows()), loaded_at)
        dates = changes.partitions()
        return lake.fact_sales.insert_missing(
            facts_df, dates and map(date_key_of, dates), grouped=True
        )


def correct_facts(lake: Lakehouse, loaded_at: datetime | None = None) -> int:
    """Rebuild the fact partitions that differ from Silver in any value and return the number rebuilt.

    Run this after applying corrections to Silver. `merge_facts` is insert-only, so it would keep an amended
    order's stale amount, and would double-count the order if its timestamp changed.
    """
    lake.fact_sales.recover()
    date_keys = _find_mismatched_date_keys(
        lake, [name for name in FACT_SALES_SCHEMA.names if name != "sale_key"]
    )
    facts_df = with_load_time(
        build_fact_rows(lake.silver.read(map(date_of_key, date_keys))), loaded_at
    )
    lake.fact_sales.rewrite(lambda _: facts_df, date_keys, regroup=False)
    return len(date_keys)


def build_gold(lake: Lakehouse) -> dict[str, int]:
    """Bring the fact, store and date tables up to date with Silver and return their row counts."""

    def update_fact() -> int:
        lake.fact_sales.recover()
        return lake.fact_sales.read().count() + merge_facts(lake)

    counts = run_concurrently(
        lake.spark,
        fact_sales=update_fact,
        dim_store=lambda: refresh_stores(lake),
        dim_date=lambda: lake.dim_date.replace(build_date_dimension(lake.spark)),
    )
    log.info("Gold row counts: %s", counts)
    return counts


def refresh_daily_revenue(lake: Lakehouse, refreshed_at: datetime | None = None) -> int:
    """Recompute dates with orders added or removed since the last refresh and return the number of rows written.

    Each date is fully recomputed because distinct store counts are not additive and the refresh must be
    idempotent. Dates with no remaining orders are deleted.
    """
    with increment(lake.silver, lake.daily_revenue) as changes:
        changed_dates = changes.partitions()
        orders_df = lake.silver.read(changed_dates).where(
            CALENDAR.holds("transaction_date")
        )
        daily_df = orders_df.groupBy(col("transaction_date").alias("full_date")).agg(
            count("*").alias("total_orders"),
            exact_sum(col("total_amount")).alias("total_revenue"),
            count_distinct("store_id").alias("active_stores"),
            timestamp_literal(refreshed_at or utc_now()).alias("refreshed_at"),
        )
        return lake.daily_revenue.replace(daily_df, changed_dates)
