"""Streaming upserts from the topic into the store dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import read_time
from tillhouse.layers.bronze import is_valid, parse_messages
from tillhouse.layers.gold import with_store_key
from tillhouse.operators.dedup import first_per_key
from tillhouse.schemas import (
    DIM_STORE_SCHEMA,
    INT,
    LONG,
    STORE_ATTRIBUTES,
    TEXT,
    TIMESTAMP_NTZ,
    extend_schema,
    schema,
    text_fields,
)
from tillhouse.sources.tables import TableSet
from tillhouse.streaming.runner import MicroBatch, TopicJob, start_stream

# `recency` is the sort key of the row's source message; `listed` holds the initial store directory attributes.
LIVE_STORE_SCHEMA = extend_schema(
    DIM_STORE_SCHEMA,
    change_kind=TEXT,
    recency=schema(
        {
            "transaction_timestamp": TIMESTAMP_NTZ,
            "kafka_partition": INT,
            "kafka_offset": LONG,
        }
    ),
    listed=schema(text_fields(*STORE_ATTRIBUTES)),
)


def _get_latest_store_records(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest record for each store. Using `max` makes this idempotent and independent of arrival order."""
    stores = (
        existing.unionByName(updates, allowMissingColumns=True)
        .groupBy("store_id")
        .agg(
            F.max(struct("recency", *STORE_ATTRIBUTES)).alias("newest"),
            F.max("listed").alias("listed"),
        )
        .select("store_id", "newest.*", "listed")
    )
    matches_directory = col("listed") == struct(*STORE_ATTRIBUTES)
    change_kind = (
        when(isnull("listed"), "inserted")
        .when(matches_directory, "unchanged")
        .otherwise("updated")
    )
    return with_store_key(stores).withColumn("change_kind", change_kind)


class LiveStores(TopicJob):
    """Store dimension seeded from `store_directory`; a message updates a store only if its sale is newer."""

    def __init__(self, table_set: TableSet, store_directory: DataFrame):
        self.table = table_set.table("live_dim_store", LIVE_STORE_SCHEMA)
        self.checkpoint = table_set.checkpoint("live_dim_store")
        self._directory = store_directory

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.table.recover()
        if not self.table.exists():
            unique_stores = first_per_key(
                self._directory.where("store_id IS NOT NULL"),
                ["store_id"],
                STORE_ATTRIBUTES,
            )
            seed_stores = unique_stores.select(
                "store_id", *STORE_ATTRIBUTES, struct(*STORE_ATTRIBUTES).alias("listed")
            )
            self.table.rewrite(
                lambda empty_df: _get_latest_store_records(empty_df, seed_stores)
            )
        sales = parse_messages(
            messages,
            ["order_id", "store_id", *STORE_ATTRIBUTES, "transaction_timestamp"],
        )
        sold_at = read_time(col("transaction_timestamp")).alias("transaction_timestamp")
        updates = sales.where(is_valid() & isnotnull("store_id")).select(
            "store_id",
            *STORE_ATTRIBUTES,
            struct(sold_at, "kafka_partition", "kafka_offset").alias("recency"),
        )
        return start_stream(updates, self._upsert, self.checkpoint, trigger_interval)

    def _upsert(self, updates: DataFrame, _: MicroBatch) -> None:
        self.table.rewrite(
            lambda existing: _get_latest_store_records(existing, updates)
        )

    def read(self) -> DataFrame:
        return self.table.snapshot().drop("recency", "listed")
