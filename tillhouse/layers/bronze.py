"""Bronze layer: every Kafka message, parsed and tagged with ingestion metadata but not cleaned.

Records are never dropped or corrected here, so downstream layers can be rebuilt from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.keys import hash_key
from tillhouse.functions.times import timestamp_literal, utc_now
from tillhouse.schemas import EVENT_SCHEMA, TEXT, schema, text_fields, field_types
from tillhouse.sources.events import with_event
from tillhouse.sources.tables import Table

SOURCE_SYSTEM = "kafka"
MESSAGE_FIELDS = (*EVENT_SCHEMA.names, "_is_duplicate")
# Unique key of a Kafka message; rows that share it are duplicate deliveries.
TOPIC_POSITION_COLUMNS = ["source_topic", "kafka_partition", "kafka_offset"]
ROW_HASH_FIELDS = ("order_id", "product_id", "store_id", "transaction_timestamp")


def parse_messages(
    messages_df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Parse messages into their Kafka metadata, raw payload and the requested JSON `fields`.

    Fields not in the event schema are read as strings. If a message is not a single well-formed
    JSON object, all its fields are null.
    """
    envelope_df = messages_df.selectExpr(
        "string(msg_key) AS kafka_key",
        "string(msg_value) AS raw_json",
        "msg_topic AS source_topic",
        "msg_partition AS kafka_partition",
        "msg_offset AS kafka_offset",
        "msg_timestamp AS kafka_timestamp",
    )
    declared_types = field_types(EVENT_SCHEMA)
    payload_schema = schema({name: declared_types.get(name, TEXT) for name in fields})
    return with_event(envelope_df, "raw_json", payload_schema).select(
        *envelope_df.columns, "event.*"
    )


def with_ingestion_metadata(
    parsed_df: DataFrame, ingested_at: Column, batch_id: str | None = None
) -> DataFrame:
    """Add the Bronze ingestion metadata columns. When streaming, `batch_id` is not known until the batch is written."""
    return parsed_df.withColumns(
        {
            "ingestion_timestamp": ingested_at,
            "batch_id": lit(batch_id).cast("string"),
            "source_system": lit(SOURCE_SYSTEM),
            "row_hash": hash_key(*ROW_HASH_FIELDS),
            "ingestion_date": ingested_at.cast("date"),
        }
    )


def is_valid() -> Column:
    """Return a predicate for parsed messages that belong in Bronze rather than the dead-letter table."""
    return col("order_id").isNotNull()


def backfill(
    messages_df: DataFrame,
    bronze: Table,
    batch_id: str,
    extra_fields: Sequence[str] = (),
) -> Table:
    """Append the valid messages from a static DataFrame as a single batch.

    Returns the table with `extra_fields` added as string columns. Existing files are not rewritten.
    """
    evolved_table = bronze.with_columns(**text_fields(*extra_fields))
    valid_df = parse_messages(messages_df, [*MESSAGE_FIELDS, *extra_fields]).where(
        is_valid()
    )
    evolved_table.append(
        with_ingestion_metadata(valid_df, timestamp_literal(utc_now()), batch_id),
        regroup=False,
    )
    return evolved_table


def read_ingested_since(bronze: Table, since: datetime | None) -> DataFrame:
    """Read Bronze rows ingested at or after `since`, or all rows if it is None. Earlier partitions are pruned."""
    if since is None:
        return bronze.read()
    cutoff = timestamp_literal(since)
    partition_filter = coalesce(col("ingestion_date") >= cutoff.cast("date"), lit(True))
    return bronze.read().where(
        partition_filter & (col("ingestion_timestamp") >= cutoff)
    )
