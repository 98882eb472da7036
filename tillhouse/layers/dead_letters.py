"""Recovery of sales that were dead-lettered only because their order ID was missing.

These sales are identified by product, store and the raw timestamp sent by the point of sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sha2,
    to_json,
    when,
)

from tillhouse.functions.times import read_time, timestamp_literal, utc_now
from tillhouse.layers.bronze import TOPIC_POSITION_COLUMNS, with_ingestion_metadata
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.schemas import field_types, drop_fields
from tillhouse.sources.scratch import materialize

SALE_KEY_COLUMNS = ["product_id", "store_id", "transaction_timestamp"]
# `batch_id` prefix of recovered rows.
RECOVERED_PREFIX = "recovered-"


def _derived_order_id() -> Column:
    """Derive a deterministic UUIDv8 from the sale's hash, so a sale gets the same ID in every run."""
    digest = sha2(to_json(array(*SALE_KEY_COLUMNS)), 256)
    return regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def _with_bronze_status(sales_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Flag sales found in Bronze as `ingested` and/or `recovered`. A Bloom filter avoids shuffling unrelated rows."""
    is_recovered = col("batch_id").startswith(RECOVERED_PREFIX)
    candidates_df, _ = split_by_bloom_filter(
        bronze_df.select(*SALE_KEY_COLUMNS, "batch_id"), sales_df, SALE_KEY_COLUMNS
    )
    return candidates_df.groupBy(SALE_KEY_COLUMNS).agg(
        bool_or(~is_recovered).alias("ingested"),
        bool_or(is_recovered).alias("recovered"),
    )


def replay_dead_letters(lake: Lakehouse) -> DataFrame:
    """Append each recoverable sale to Bronze once with a derived order ID, and return each dead letter's outcome.

    The outcome is `unusable` if it lacks a product, store or parseable timestamp, `known` if the sale was also
    ingested with an ID, `repeat` if it duplicates an earlier dead letter's sale, and `replayed` otherwise.
    The dead-letter table is not modified. Replay is idempotent: a rerun or restart returns the same result
    without inserting duplicates.
    """
    lake.bronze.recover()
    dead_letter_table = lake.dead_letter.evolved()
    is_usable = (
        isnotnull("product_id")
        & isnotnull("store_id")
        & read_time(col(SALE_KEY_COLUMNS[2])).isNotNull()
    )
    dead_letters_df = materialize(
        first_per_key(
            dead_letter_table.read(), TOPIC_POSITION_COLUMNS, ["ingestion_timestamp"]
        )
    )
    usable_df = dead_letters_df.where(is_usable)
    status_df = usable_df.join(
        materialize(_with_bronze_status(usable_df, lake.bronze.read())),
        SALE_KEY_COLUMNS,
        "left",
    )
    deduped_df = first_per_key(
        status_df.where("ingested IS NOT TRUE"),
        SALE_KEY_COLUMNS,
        ["kafka_timestamp", *TOPIC_POSITION_COLUMNS[1:]],
    )
    replayed_df = materialize(deduped_df.withColumn("order_id", _derived_order_id()))

    now = utc_now()
    added_fields = field_types(
        drop_fields(dead_letter_table.schema, *lake.bronze.schema.names)
    )
    new_df = with_ingestion_metadata(
        replayed_df.where("recovered IS NOT TRUE"),
        timestamp_literal(now),
        f"{RECOVERED_PREFIX}{now:%Y%m%d%H%M%S}",
    )
    lake.bronze.with_columns(**added_fields).append(new_df)

    outcome = (
        when(col("ingested"), "known")
        .when(isnull("order_id"), "repeat")
        .otherwise("replayed")
    )
    with_ids_df = status_df.drop("order_id").join(
        replayed_df.select(*TOPIC_POSITION_COLUMNS, "order_id"),
        TOPIC_POSITION_COLUMNS,
        "left",
    )
    output_columns = [
        "kafka_partition",
        "kafka_offset",
        "outcome",
        "order_id",
        "store_id",
        "total_amount",
    ]
    unusable_df = dead_letters_df.where(~is_usable).withColumn(
        "outcome", lit("unusable")
    )
    return (
        with_ids_df.withColumn("outcome", outcome)
        .select(output_columns)
        .union(unusable_df.select(output_columns))
    )
