"""Order audits: duplicates and amendments excluded from Silver, late arrivals and dropped orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import from_cents, sum_if, to_cents
from tillhouse.functions.times import month_start
from tillhouse.layers.dates import CALENDAR
from tillhouse.layers.silver import ARRIVAL_ORDER, lag_seconds, order_amount
from tillhouse.operators.columns import differing_fields
from tillhouse.operators.joins import join_lookup

# Columns that an order amendment may change.
AMENDABLE_COLUMNS = (
    "quantity",
    "unit_price",
    "total_amount",
    "payment_method",
    "transaction_timestamp",
)
# Daily metrics are first reported after the refresh that runs this many hours past midnight.
FIRST_REPORT_HOURS = 4


def _ingestion_date() -> Column:
    return col("ingestion_timestamp").cast("date").alias("ingestion_date")


def count_removed_duplicates(bronze: DataFrame) -> DataFrame:
    """Count the Bronze rows that Silver deduplication keeps and removes (by cause), per ingestion date.

    A replay is a repeated write of the retained message, a flagged resend is marked as a duplicate by the POS
    terminal, and any other duplicate is unexplained. Only the few duplicated orders are joined back to Bronze.
    """
    orders = bronze.groupBy("order_id").agg(
        F.min(struct(*ARRIVAL_ORDER)).alias("kept"), count("*").alias("copies")
    )
    joined = join_lookup(bronze, orders.where("copies > 1").drop("copies"), "order_id")

    is_same_message = expr(
        "kafka_partition = kept.kafka_partition AND kafka_offset = kept.kafka_offset"
    )
    matches_retained = is_same_message & expr(
        "ingestion_timestamp = kept.ingestion_timestamp"
    )
    is_flagged = col("_is_duplicate").eqNullSafe("true")
    # If several rows match the retained row, count only one as retained.
    retained_count = count_distinct(when(matches_retained, col("order_id")))
    return joined.groupBy(_ingestion_date()).agg(
        count("*").alias("bronze_rows"),
        (count_if(isnull("kept")) + retained_count).alias("kept_rows"),
        (count_if(is_same_message) - retained_count).alias("replays"),
        count_if(~is_same_message & is_flagged).alias("flagged_resends"),
        count_if(~is_same_message & ~is_flagged).alias("other_repeats"),
    )


def find_amended_orders(bronze: DataFrame) -> DataFrame:
    """Return orders whose latest Bronze row differs from the first, which is the one Silver retains."""
    version = struct(*ARRIVAL_ORDER, *AMENDABLE_COLUMNS, order_amount().alias("amount"))
    first_and_last = bronze.groupBy("order_id").agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )
    return first_and_last.select(
        "order_id",
        differing_fields(col("first"), col("last"), AMENDABLE_COLUMNS).alias(
            "changed_columns"
        ),
        col("first.ingestion_timestamp").alias("first_ingested"),
        col("last.ingestion_timestamp").alias("last_ingested"),
        col("first.amount").alias("first_amount"),
        col("last.amount").alias("last_amount"),
    ).where("changed_columns != ''")


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile Bronze rows, Silver orders and the orders kept or dropped by dimension joins, per ingestion date.

    Each dropped order is counted once, under its first missing dimension: date, then store, then product.
    """
    join_outcome = (
        when(~coalesce(CALENDAR.holds("transaction_date"), lit(False)), "no_date")
        .when(isnull("store_id"), "no_store")
        .when(isnull("product_id"), "no_product")
        .otherwise("star")
    )
    orders = silver.select(
        _ingestion_date(),
        join_outcome.alias("fate"),
        to_cents(col("total_amount")).alias("cents"),
    )
    # Bronze rows have a null `fate`, so a single aggregation can count both layers.
    combined = bronze.select(_ingestion_date()).unionByName(
        orders, allowMissingColumns=True
    )
    outcome, cents = col("fate"), col("cents")
    return combined.groupBy("ingestion_date").agg(
        count_if(outcome.isNull()).alias("bronze_rows"),
        count(outcome).alias("silver_orders"),
        from_cents(sum_if(outcome.isNotNull(), cents)).alias("silver_revenue"),
        count_if(outcome == "no_date").alias("no_date_orders"),
        count_if(outcome == "no_store").alias("no_store_orders"),
        count_if(outcome == "no_product").alias("no_product_orders"),
        count_if(outcome == "star").alias("star_orders"),
        from_cents(sum_if(outcome == "star", cents)).alias("star_revenue"),
    )


def late_arrivals(silver: DataFrame) -> DataFrame:
    """Summarize the count, lag and revenue of late-arriving orders per store and ingestion month."""
    is_late = col("is_late_arrival")
    return silver.groupBy(
        "store_id", month_start(col("ingestion_timestamp")).alias("ingestion_month")
    ).agg(
        count("*").alias("order_count"),
        count_if(isnull("transaction_timestamp")).alias("untimed_orders"),
        count_if(is_late).alias("late_orders"),
        (count_if(is_late) / count("*")).alias("late_share"),
        F.max(lag_seconds()).alias("max_lag_seconds"),
        from_cents(sum_if(is_late, to_cents(col("total_amount")))).alias(
            "late_revenue"
        ),
    )


def restatements(
    silver: DataFrame, report_delay_hours: int = FIRST_REPORT_HOURS
) -> DataFrame:
    """Return sales dates with orders ingested after the reporting cutoff, with added totals and last update time."""
    cutoff = col("transaction_date").cast("timestamp_ntz") + expr(
        f"INTERVAL {24 + report_delay_hours} HOURS"
    )
    is_after_cutoff = col("ingestion_timestamp") >= cutoff
    cents = to_cents(col("total_amount"))
    return (
        silver.where(CALENDAR.holds("transaction_date"))
        .groupBy(col("transaction_date").alias("full_date"))
        .agg(
            count_if(~is_after_cutoff).alias("reported_orders"),
            from_cents(sum_if(~is_after_cutoff, cents)).alias("reported_revenue"),
            count_if(is_after_cutoff).alias("added_orders"),
            from_cents(sum_if(is_after_cutoff, cents)).alias("added_revenue"),
            F.max("ingestion_timestamp").alias("last_changed"),
        )
        .where("added_orders > 0")
    )
