"""Staging models that clean raw sales for modelling. Unlike Silver, they do not deduplicate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.text import lower_cased, trim_or_default
from tillhouse.layers.silver import DEFAULTS, SALE_ORDER, filled
from tillhouse.operators.dedup import last_per_key
from tillhouse.schemas import SILVER_SCHEMA, STORE_ATTRIBUTES, drop_fields

UNKNOWN_STORE = "Unknown Store"
STAGED_COLUMNS = [
    *drop_fields(SILVER_SCHEMA, "is_late_arrival", "processed_timestamp").names,
    "_loaded_at",
]


def build_staging_transactions(raw_df: DataFrame) -> DataFrame:
    """Drop raw rows with a null order, product or store ID, fill blanks with defaults and normalize text.

    A missing total is derived only from the source quantity and price, never from their defaults.
    """
    cleaned_cols = {
        "product_name": trim_or_default(col("product_name"), DEFAULTS["product_name"]),
        "category": trim_or_default(col("category"), DEFAULTS["category"]),
        "store_name": trim_or_default(col("store_name"), UNKNOWN_STORE),
        **{
            name: lower_cased(filled(name))
            for name in ("payment_method", "customer_segment")
        },
        **{name: filled(name) for name in ("quantity", "unit_price")},
        "total_amount": coalesce("total_amount", col("quantity") * col("unit_price")),
        "transaction_date": col("transaction_timestamp").cast("date"),
    }
    valid_df = raw_df.where(
        "order_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL"
    )
    return valid_df.withColumns(cleaned_cols).select(STAGED_COLUMNS)


def build_staging_products(staged_df: DataFrame) -> DataFrame:
    """Return each product's attributes from its latest sale. Attribute values break ties between duplicate orders."""
    latest_df = last_per_key(
        staged_df,
        ["product_id"],
        [*SALE_ORDER, "unit_price", "product_name", "category"],
    )
    return latest_df.selectExpr(
        "product_id", "product_name", "category", "unit_price AS current_unit_price"
    )


def build_staging_stores(staged_df: DataFrame) -> DataFrame:
    """Return each store's attributes from its latest sale."""
    return last_per_key(
        staged_df, ["store_id"], [*SALE_ORDER, *STORE_ATTRIBUTES]
    ).select("store_id", *STORE_ATTRIBUTES)


def get_latest_prices(staged_df: DataFrame) -> DataFrame:
    """Return the same prices as `build_staging_products` without reading the name and category columns."""
    latest_df = last_per_key(staged_df, ["product_id"], [*SALE_ORDER, "unit_price"])
    return latest_df.selectExpr("product_id", "unit_price AS current_unit_price")


def with_catalog_price(staged_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Add each product's catalog price from `prices_df` and flag sales whose unit price differs.

    `prices_df` should be materialized, so Spark has accurate size statistics to broadcast it or split skewed partitions.
    """
    catalog_df = prices_df.selectExpr(
        "product_id", "current_unit_price AS catalog_unit_price"
    )
    has_discrepancy = coalesce(
        col("unit_price") != col("catalog_unit_price"), lit(False)
    )
    return staged_df.join(catalog_df, "product_id", "left").select(
        *staged_df.columns,
        "catalog_unit_price",
        has_discrepancy.alias("has_price_discrepancy"),
    )
