"""Ingestion audits: row counts, offset gaps, stalls, dead letters and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    trim,
    when,
)

from tillhouse.functions.times import floor_timestamp, seconds_between
from tillhouse.layers.bronze import MESSAGE_FIELDS
from tillhouse.layers.silver import LATE_THRESHOLD_SECONDS
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sequences import find_gaps, merge_spells
from tillhouse.schemas import schema, text_fields
from tillhouse.sources.events import JSON_OBJECT_START_PATTERN, with_event


def ingested_by_partition(bronze: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Summarize ingested rows and offsets per Kafka partition, for reconciliation with the broker."""
    combined = bronze.withColumn("dead", lit(False)).unionByName(
        dead_letters.withColumn("dead", lit(True))
    )
    return combined.groupBy("kafka_partition").agg(
        count_if(~col("dead")).alias("bronze_rows"),
        count_if("dead").alias("dead_letter_rows"),
        count_distinct("kafka_offset").alias("distinct_offsets"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
    )


def find_offset_gaps(bronze: DataFrame) -> DataFrame:
    """Return the Kafka offset ranges missing from `bronze`, and when ingestion resumed after each.

    Ingestion continues past messages that the broker has expired, so that data loss shows up here.
    """
    gaps = find_gaps(
        bronze, "kafka_partition", "kafka_offset", seen="ingestion_timestamp"
    )
    return gaps.withColumnRenamed("ingestion_timestamp", "resumed_at")


def find_ingest_stalls(
    bronze: DataFrame, max_lag_seconds: int = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Return the intervals in which ingestion lag exceeded `max_lag_seconds`, per Kafka partition.

    Sales in these intervals are flagged as late because of the pipeline, not the store. Lag for a duplicated
    message is measured to its first write. Delayed messages sent in the same `max_lag_seconds` time bucket
    have overlapping wait intervals, so they are pre-aggregated before sorting.
    """
    key_cols = ["kafka_partition", "kafka_offset"]
    sent_col = "kafka_timestamp"
    ingested_col = "ingestion_timestamp"
    is_delayed = seconds_between(col(sent_col), col(ingested_col)) > max_lag_seconds
    candidates = join_lookup(
        bronze,
        bronze.where(is_delayed).select(key_cols).distinct(),
        key_cols,
        "left_semi",
    )
    delayed = (
        candidates.groupBy(*key_cols, sent_col)
        .agg(F.min(ingested_col).alias(ingested_col))
        .where(is_delayed)
    )
    buckets = delayed.groupBy(
        "kafka_partition", floor_timestamp(col(sent_col), max_lag_seconds).alias("slot")
    ).agg(
        F.min(sent_col).alias("first_seen"),
        F.max(ingested_col).alias("last_seen"),
        count("*").alias("delayed_messages"),
    )
    stalls = merge_spells(
        buckets, ["kafka_partition"], "delayed_messages", max_pause_seconds=0
    )
    return stalls.withColumnsRenamed(
        {"first_seen": "first_sent", "last_seen": "caught_up_at"}
    )


def dead_letter_causes(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters and the distinct stores that sent them, by send date and cause."""
    cause = (
        when(isnull("raw_json") | (trim("raw_json") == ""), "no value")
        .when(isnotnull("event"), "no order id")
        .when(col("raw_json").rlike(JSON_OBJECT_START_PATTERN), "broken object")
        .otherwise("not an object")
    )
    return (
        with_event(dead_letters, "raw_json", schema(text_fields("order_id")))
        .groupBy(
            col("kafka_timestamp").cast("date").alias("sent_date"), cause.alias("cause")
        )
        .agg(
            count("*").alias("message_count"),
            count_distinct("kafka_key").alias("senders"),
        )
    )


def find_undeclared_fields(
    bronze: DataFrame, declared_fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Return top-level JSON fields missing from the Bronze schema, with counts and first and last send times."""
    undeclared_fields = array_except(
        json_object_keys("raw_json"), lit(list(declared_fields))
    )
    return (
        bronze.select(explode(undeclared_fields).alias("field_name"), "kafka_timestamp")
        .groupBy("field_name")
        .agg(
            count("*").alias("message_count"),
            F.min("kafka_timestamp").alias("first_sent"),
            F.max("kafka_timestamp").alias("last_sent"),
        )
    )
