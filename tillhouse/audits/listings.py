"""Audits that compare sales with product, store and price reference data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.keys import date_key
from tillhouse.functions.money import exact_sum
from tillhouse.functions.text import casefold
from tillhouse.functions.times import month_start, timestamp_literal
from tillhouse.layers.dates import CALENDAR
from tillhouse.layers.silver import SALE_ORDER
from tillhouse.operators.columns import differing_fields
from tillhouse.schemas import STORE_ATTRIBUTES


def find_orphan_keys(
    silver: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the product, store and date keys in orders that are missing from the reference tables or calendar.

    Orders are pre-aggregated by key so that a hot product or store does not skew the join.
    """
    orphan_date = when(
        ~CALENDAR.holds("transaction_date"),
        format_string("%08d", date_key("transaction_date")),
    )
    key_counts = (
        silver.select(
            col("product_id").alias("product"),
            col("store_id").alias("store"),
            orphan_date.alias("date"),
        )
        .unpivot([], None, "dimension", "missing_value")
        .where("missing_value IS NOT NULL")
        .groupBy("dimension", "missing_value")
        .agg(count("*").alias("orphan_orders"))
    )
    known_keys = (
        products.selectExpr("'product'", "product_id")
        .union(stores.selectExpr("'store'", "store_id"))
        .distinct()
    )
    return key_counts.join(
        known_keys.toDF("dimension", "missing_value"),
        ["dimension", "missing_value"],
        "left_anti",
    )


def find_id_variants(silver: DataFrame) -> DataFrame:
    """Return product and store IDs with variants that differ only in case or surrounding whitespace.

    IDs are matched exactly, so reports treat each variant as a separate product or store. `stray_orders`
    counts the orders that don't use the most frequent variant.
    """
    variant_counts = (
        silver.unpivot([], ["product_id", "store_id"], "column_name", "spelling")
        .where("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .count()
    )
    id_stats = variant_counts.groupBy(
        "column_name", casefold(col("spelling")).alias("folded")
    ).agg(
        F.max(struct("count", "spelling"))["spelling"].alias("usual_id"),
        count("*").alias("spellings"),
        F.sum("count").alias("order_count"),
        (F.sum("count") - F.max("count")).alias("stray_orders"),
    )
    return id_stats.where("spellings > 1").drop("folded")


def find_future_dated_dimensions(silver: DataFrame, now: datetime) -> DataFrame:
    """Return products and stores whose latest sale is dated after `now` because of POS clock skew.

    Dimensions take their attributes from the latest sale, so valid updates are masked until that time has passed.
    `outdated_columns` lists the columns that differ from the latest sale as of `now`, or is null if there is none.
    """
    product_cols = ("product_name", "category", "unit_price")
    sale = struct(*SALE_ORDER, *product_cols, *STORE_ATTRIBUTES)
    is_future = col("transaction_timestamp") > timestamp_literal(now)
    latest = silver.groupingSets(
        [["product_id"], ["store_id"]], "product_id", "store_id"
    ).agg(
        F.max(when(is_future, sale)).alias("shown"),
        F.max(when(~is_future, sale)).alias("credible"),
    )
    future_sale = col("shown")
    valid_sale = col("credible")
    is_product = isnotnull("product_id")
    product_diff, store_diff = (
        differing_fields(future_sale, valid_sale, cols)
        for cols in (product_cols, STORE_ATTRIBUTES)
    )
    return latest.select(
        when(is_product, "product").otherwise("store").alias("dimension"),
        coalesce("product_id", "store_id").alias("id"),
        future_sale["transaction_timestamp"].alias("frozen_until"),
        when(
            valid_sale.isNotNull(), when(is_product, product_diff).otherwise(store_diff)
        ).alias("outdated_columns"),
    ).where("id IS NOT NULL AND frozen_until IS NOT NULL")


def catalog_drift(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each product's lowest catalog price with its latest sale price, and flag unlisted or unsold products."""
    catalog_prices = (
        catalog.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.min("unit_price").alias("listed_price"), lit(True).alias("is_listed"))
    )
    sale_prices = (
        silver.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            max_by("unit_price", struct(*SALE_ORDER)).alias("sold_price"),
            count("*").alias("orders"),
        )
    )
    status = (
        when(isnull("is_listed"), "unlisted")
        .when(isnull("orders"), "unsold")
        .when(col("listed_price") == col("sold_price"), "same")
        .otherwise("price_differs")
    )
    return catalog_prices.join(sale_prices, "product_id", "full").select(
        "product_id",
        "listed_price",
        "sold_price",
        zeroifnull("orders").alias("order_count"),
        status.alias("status"),
    )


def directory_drift(silver: DataFrame, directory: DataFrame) -> DataFrame:
    """Compare each store's directory attributes with its latest sale, and flag unlisted or idle stores.

    Directory entries are deduplicated by taking the minimum attribute struct per store.
    """
    attributes = struct(*STORE_ATTRIBUTES)
    listed_stores = (
        directory.where("store_id IS NOT NULL")
        .groupBy("store_id")
        .agg(F.min(attributes).alias("as_listed"))
    )
    active_stores = (
        silver.where("store_id IS NOT NULL")
        .groupBy("store_id")
        .agg(
            max_by(attributes, struct(*SALE_ORDER)).alias("as_sold"),
            count("*").alias("orders"),
        )
    )
    differences = differing_fields(col("as_listed"), col("as_sold"), STORE_ATTRIBUTES)
    status = (
        when(isnull("as_listed"), "unlisted")
        .when(isnull("orders"), "idle")
        .when(differences == "", "same")
        .otherwise("outdated")
    )
    return listed_stores.join(active_stores, "store_id", "full").select(
        "store_id",
        zeroifnull("orders").alias("order_count"),
        status.alias("status"),
        when(status == "outdated", differences).alias("outdated_columns"),
    )


def price_discrepancies(enriched: DataFrame) -> DataFrame:
    """Summarize how often and by how much sale prices differ from the latest product price, per store and month."""
    price_diff = col("unit_price") - col("catalog_unit_price")
    return enriched.groupBy(
        "store_id", month_start(col("transaction_timestamp")).alias("sale_month")
    ).agg(
        count("*").alias("sale_count"),
        count_if(price_diff < 0).alias("below_count"),
        count_if(price_diff > 0).alias("above_count"),
        F.round(exact_sum(col("quantity") * price_diff), 2)
        .cast("double")
        .alias("price_gap"),
        (count_if("has_price_discrepancy") / count("*")).alias("discrepancy_share"),
    )
