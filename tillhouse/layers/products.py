"""SCD Type 2 product dimension that tracks changes to each product's name, category and price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.keys import hash_key
from tillhouse.functions.text import number_text
from tillhouse.layers.dates import CALENDAR
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.layers.silver import SALE_ORDER, refresh_latest_sales
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.history import (
    merge_versions,
    open_versions,
    build_versions_from_snapshots,
)
from tillhouse.operators.joins import join_as_of, build_validity_timeline
from tillhouse.schemas import DIM_PRODUCT_SCHEMA, PRODUCT_ATTRIBUTES
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import Table


def _product_sales(silver: DataFrame) -> DataFrame:
    return silver.where("product_id IS NOT NULL").withColumnRenamed(
        "unit_price", "current_unit_price"
    )


def get_latest_versions(silver: DataFrame, run_date: date) -> DataFrame:
    """Build one dimension row per product from its latest sale, effective from `run_date`."""
    latest_sales = last_per_key(_product_sales(silver), ["product_id"], SALE_ORDER)
    surrogate_key = hash_key(
        "product_id",
        "product_name",
        "category",
        number_text(latest_sales["current_unit_price"]),
    )
    return open_versions(
        latest_sales.withColumn("product_key", surrogate_key), run_date
    ).select(DIM_PRODUCT_SCHEMA.names)


def update_dimension(silver: DataFrame, dimension: Table, run_date: date) -> None:
    """Create the dimension, or expire changed versions and insert their replacements.

    The expiry and insert are applied atomically, so every sold product always has a current row.
    """
    dimension.recover()
    if not dimension.exists():
        dimension.append(get_latest_versions(silver, run_date))
        return
    with materialized(get_latest_versions(silver, run_date)) as latest_versions:
        dimension.rewrite(
            lambda history: merge_versions(
                history, latest_versions, "product_id", PRODUCT_ATTRIBUTES
            )
        )


def refresh_products(lake: Lakehouse, run_date: date) -> None:
    """Incrementally refresh the product dimension, reading only new orders from Silver."""
    update_dimension(
        refresh_latest_sales(lake.silver, lake.latest_product_sales),
        lake.dim_product,
        run_date,
    )


def get_current_prices(versions: DataFrame) -> DataFrame:
    """Return each product's `catalog_unit_price` from its latest current row, breaking ties by highest price."""
    current = last_per_key(
        versions.where("is_current"),
        ["product_id"],
        ["effective_from", "current_unit_price"],
    )
    return current.selectExpr("product_id", "current_unit_price AS catalog_unit_price")


def build_scd2_history(silver: DataFrame) -> DataFrame:
    """Backfill the SCD2 history as if the dimension had been refreshed at the end of every sales day."""
    dated_sales = _product_sales(silver).where(CALENDAR.holds("transaction_date"))
    daily_snapshots = last_per_key(
        dated_sales, ["product_id", "transaction_date"], SALE_ORDER
    )
    return build_versions_from_snapshots(
        daily_snapshots, "product_id", "transaction_date", PRODUCT_ATTRIBUTES
    )


def join_effective_version(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the `product_key`, `effective_from` and `version_unit_price` valid on each order's date."""
    version_prices = versions.selectExpr(
        "product_id",
        "product_key",
        "effective_from",
        "effective_to",
        "current_unit_price AS version_unit_price",
    )
    timeline = build_validity_timeline(
        version_prices,
        "product_id",
        "effective_from",
        "effective_to",
        preference=["product_key", "version_unit_price"],
    )
    return join_as_of(
        silver, timeline.drop("effective_to"), "product_id", "transaction_date"
    )
