"""Streaming ingestion of the topic into Bronze, and of staged files into the warehouse's raw table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import as_utc
from tillhouse.layers.bronze import (
    MESSAGE_FIELDS,
    TOPIC_POSITION_COLUMNS,
    is_valid,
    parse_messages,
    with_ingestion_metadata,
)
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.schemas import text_fields
from tillhouse.session import scoped_settings
from tillhouse.sources.landing import stage_records
from tillhouse.sources.tables import Table
from tillhouse.streaming.runner import MicroBatch, start_stream
from tillhouse.warehouse.stage import load_records
from tillhouse.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

# A batch is cached only for its two writes, so compressing it would cost more than it saves.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@dataclass(frozen=True)
class IngestReport:
    """Counts of a micro-batch's messages routed to Bronze and to the dead-letter table."""

    batch: MicroBatch
    valid: int
    invalid: int


def _log_report(report: IngestReport) -> None:
    log.info(
        "Bronze batch %s: %d valid, %d invalid",
        report.batch.label,
        report.valid,
        report.invalid,
    )


def _append_idempotently(
    table: Table,
    df: DataFrame,
    row_count: int,
    ingestion_dates: Sequence[date],
    batch: MicroBatch,
) -> None:
    """Append a micro-batch's `row_count` rows, skipping any that an interrupted attempt already wrote.

    Topic positions are compared with `exceptAll`, so duplicates in the source topic are preserved.
    """
    table.recover(ingestion_dates)
    if batch.maybe_replayed and table.exists():
        existing_df = table.read(ingestion_dates).where(col("batch_id") == batch.label)
        existing_count = existing_df.count()
        if existing_count >= row_count:
            return
        if existing_count:
            missing_positions_df = df.select(TOPIC_POSITION_COLUMNS).exceptAll(
                existing_df.select(TOPIC_POSITION_COLUMNS)
            )
            df = df.dropDuplicates(TOPIC_POSITION_COLUMNS).join(
                missing_positions_df, TOPIC_POSITION_COLUMNS
            )
    table.append(df, regroup=False, partitions=ingestion_dates)


def start_bronze_ingest(
    messages_df: DataFrame,
    lake: Lakehouse,
    trigger_interval: str | None = None,
    extra_fields: Sequence[str] = (),
    replay: bool = False,
    report: Callable[[IngestReport], None] = _log_report,
) -> StreamingQuery:
    """Append each message exactly once: to Bronze if it has an order ID, otherwise to the dead-letter table.

    `extra_fields` lists additional string fields to keep; rows written before they were added are unchanged
    and read them as null. With `replay`, each message's Kafka timestamp is used as its ingestion
    time. `report` is called after each micro-batch is written.
    """
    ingested_at = col("kafka_timestamp") if replay else as_utc(current_timestamp())
    parsed_df = with_ingestion_metadata(
        parse_messages(messages_df, [*MESSAGE_FIELDS, *extra_fields]), ingested_at
    )
    bronze = lake.bronze.with_columns(**text_fields(*extra_fields))
    dead_letter = lake.dead_letter.with_columns(**text_fields(*extra_fields))

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with scoped_settings(batch_df.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS):
            batch_df = batch_df.withColumn("batch_id", lit(batch.label)).persist()
        try:
            validity_stats = (
                batch_df.groupBy(is_valid())
                .agg(count("*"), collect_set("ingestion_date"))
                .collect()
            )
            for valid, row_count, ingestion_dates in validity_stats:
                _append_idempotently(
                    bronze if valid else dead_letter,
                    batch_df.where(is_valid() == valid),
                    row_count,
                    ingestion_dates,
                    batch,
                )
        finally:
            batch_df.unpersist()
        row_counts = {valid: row_count for valid, row_count, _ in validity_stats}
        report(
            IngestReport(
                batch, valid=row_counts.get(True, 0), invalid=row_counts.get(False, 0)
            )
        )

    return start_stream(
        parsed_df, write_batch, lake.checkpoint("bronze"), trigger_interval
    )


def start_stage_ingest(
    stream_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of staged records or file metadata, using the same rules and load history as a manual load."""

    def load_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        counts = load_records(
            batch_df if "file_row" in batch_df.columns else stage_records(batch_df),
            warehouse,
        )
        log.info("Stage batch %s: %s", batch.label, counts)

    return start_stream(
        stream_df, load_batch, warehouse.checkpoint("stage"), trigger_interval
    )
