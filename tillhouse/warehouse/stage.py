"""Load staged files into the typed raw table.

A file may be delivered several times; only its earliest readable delivery is loaded. Invalid records go to
the rejects table with a reason and don't fail their file, and a bad file doesn't fail the load. The staged
files are never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from tillhouse.functions.text import read_integer, read_number
from tillhouse.functions.times import read_time, timestamp_literal, utc_now
from tillhouse.layers.bronze import SOURCE_SYSTEM
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.session import run_concurrently, scoped_settings
from tillhouse.sources.landing import DELIVERY_KEY, SMALL_FILE_SETTINGS
from tillhouse.sources.scratch import materialized
from tillhouse.warehouse.tables import Warehouse

# Maximum length, in characters, of each string column in the raw table.
MAX_LENGTHS = {
    "order_id": 100,
    "product_id": 50,
    "product_name": 500,
    "category": 100,
    "store_id": 50,
    "store_name": 200,
    "region": 50,
    "state": 10,
    "city": 100,
    "payment_method": 50,
    "customer_segment": 50,
    "event_type": 50,
    "batch_id": 50,
    "row_hash": 256,
}

# Parsers for the numeric and timestamp columns, which are staged as strings.
COLUMN_PARSERS = {
    "quantity": read_integer,
    "unit_price": read_number,
    "total_amount": read_number,
    "transaction_timestamp": read_time,
}


def validate_records(
    records_df: DataFrame, as_text: Sequence[str] = tuple(COLUMN_PARSERS)
) -> DataFrame:
    """Parse the `as_text` columns into a `typed` struct and add a rejection `reason` (null for valid records)."""
    typed_struct = struct(
        *(COLUMN_PARSERS[name](trim(name)).alias(name) for name in as_text)
    )
    parse_errors = (
        when(isnotnull(name) & isnull(f"typed.{name}"), f"unreadable {name}")
        for name in as_text
    )
    length_errors = (
        when(length(name) > limit, f"over-long {name}")
        for name, limit in MAX_LENGTHS.items()
    )
    parsed_df = records_df.withColumns(
        {"typed": typed_struct, "landed_date": col("landed_at").cast("date")}
    )
    return with_column_no_pushdown(
        parsed_df, "reason", coalesce(*parse_errors, *length_errors)
    )


def _to_raw_rows(validated_df: DataFrame, load_ts: Column) -> DataFrame:
    audit_cols = {
        "ingestion_timestamp": load_ts,
        "source_system": lit(SOURCE_SYSTEM),
        "_loaded_at": load_ts,
    }
    typed_cols = {
        name: col(f"typed.{name}")
        for name in validated_df.schema["typed"].dataType.names
    }
    return validated_df.withColumns(typed_cols | audit_cols)


def _summarize_deliveries(validated_df: DataFrame) -> DataFrame:
    return validated_df.groupBy(*DELIVERY_KEY, "landed_date").agg(
        coalesce(F.min("file_row"), lit(0)).alias("first_row"),
        count("file_row").alias("rows_parsed"),
        count("reason").alias("rows_rejected"),
        F.min(when(isnotnull("reason"), col("file_row"))).alias("first_error_row"),
    )


def _get_earliest_readable_deliveries(deliveries_df: DataFrame) -> DataFrame:
    readable_df = deliveries_df.where("rows_parsed > 0")
    return readable_df.groupBy("file_name").agg(
        *(F.min(name).alias(name) for name in ("landed_at", "landed_date"))
    )


def _delete_superseded_records(incoming_df: DataFrame, warehouse: Warehouse) -> None:
    """Delete a file's raw and rejected records when a delivery with an earlier `landed_at` arrives late."""
    if not warehouse.deliveries.exists():
        return
    candidates_df = _get_earliest_readable_deliveries(incoming_df).selectExpr(
        "file_name", "landed_at AS rival_landed_at"
    )
    superseded_df = (
        _get_earliest_readable_deliveries(warehouse.deliveries.read())
        .join(candidates_df, "file_name")
        .where("rival_landed_at < landed_at")
    )
    partitions = warehouse.raw.partitions_of(superseded_df)
    for table in (warehouse.raw, warehouse.raw_rejects):
        table.rewrite(
            lambda df: df.join(superseded_df, DELIVERY_KEY, "left_anti"), partitions
        )


def _write_new_records(
    validated_df: DataFrame,
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    load_ts: Column,
) -> dict[str, int]:
    """Insert the missing records of the given deliveries, scanning only their `landed_date` partitions."""
    to_load_df = validated_df.join(deliveries_df, DELIVERY_KEY, "left_semi")
    partitions = warehouse.raw.partitions_of(deliveries_df)
    return run_concurrently(
        warehouse.spark,
        loaded=lambda: warehouse.raw.insert_missing(
            _to_raw_rows(to_load_df.where("reason IS NULL"), load_ts), partitions
        ),
        rejected=lambda: warehouse.raw_rejects.insert_missing(
            to_load_df.where("reason IS NOT NULL"), partitions
        ),
    )


def load_records(
    records_df: DataFrame, warehouse: Warehouse, loaded_at: datetime | None = None
) -> dict[str, int]:
    """Load a batch of staged records and return the counts of newly `loaded` and `rejected` records.

    The load is idempotent and batches may arrive in any order. The delivery log is written last, so an
    interrupted load is completed by the next run.
    """
    with (
        scoped_settings(records_df.sparkSession, SMALL_FILE_SETTINGS),
        materialized(validate_records(records_df)) as validated_df,
        materialized(_summarize_deliveries(validated_df)) as incoming_df,
    ):
        if incoming_df.isEmpty():
            return {"loaded": 0, "rejected": 0}
        _delete_superseded_records(incoming_df, warehouse)
        existing_df = warehouse.deliveries.read().join(
            incoming_df, "file_name", "left_semi"
        )
        with materialized(
            _get_earliest_readable_deliveries(existing_df.unionByName(incoming_df))
        ) as earliest_df:
            counts = _write_new_records(
                validated_df,
                earliest_df,
                warehouse,
                timestamp_literal(loaded_at or utc_now()),
            )
        warehouse.deliveries.insert_missing(incoming_df)
    return counts


def load_stage(
    records_df: DataFrame, warehouse: Warehouse, loaded_at: datetime | None = None
) -> dict[str, int]:
    """Incrementally load an entire stage, skipping deliveries that are already in the delivery log."""
    processed_df = warehouse.deliveries.read().select(*DELIVERY_KEY)
    return load_records(
        records_df.join(processed_df, DELIVERY_KEY, "left_anti"), warehouse, loaded_at
    )


def load_bronze(
    bronze_df: DataFrame, warehouse: Warehouse, loaded_at: datetime | None = None
) -> dict[str, int]:
    """Overwrite the raw and rejects tables from Bronze, keeping duplicates, and return both row counts.

    Bronze's numeric columns are already typed, so only an unparseable timestamp or an over-long string rejects a row.
    """
    load_ts = timestamp_literal(loaded_at or utc_now())
    lineage_cols = {"file_name": lit(None), "file_row": lit(None), "landed_at": load_ts}
    validated_df = validate_records(
        bronze_df.withColumns(lineage_cols), as_text=["transaction_timestamp"]
    )
    return run_concurrently(
        warehouse.spark,
        loaded=lambda: warehouse.raw.replace(
            _to_raw_rows(validated_df.where("reason IS NULL"), load_ts)
        ),
        rejected=lambda: warehouse.raw_rejects.replace(
            validated_df.where("reason IS NOT NULL")
        ),
    )


def _get_delivery_statuses(warehouse: Warehouse) -> DataFrame:
    delivery_log_df = warehouse.deliveries.read()
    deliveries_df = delivery_log_df.groupBy(*DELIVERY_KEY).agg(
        F.sum("rows_parsed").alias("rows_parsed"),
        F.sum("rows_rejected").alias("rows_rejected"),
        F.min("first_error_row").alias("first_error_row"),
    )
    status = expr(
        """CASE WHEN rows_parsed = 0 THEN 'unreadable' WHEN landed_at > first_readable THEN 'skipped'
                WHEN rows_rejected = 0 THEN 'loaded' WHEN rows_rejected = rows_parsed THEN 'failed'
                ELSE 'partial' END"""
    )
    earliest_df = _get_earliest_readable_deliveries(delivery_log_df).selectExpr(
        "file_name", "landed_at AS first_readable"
    )
    return deliveries_df.join(earliest_df, "file_name", "left").select(
        *deliveries_df.columns, status.alias("status")
    )


def get_delivery_history(warehouse: Warehouse) -> DataFrame:
    """Return each delivery's status, loaded and rejected row counts, total quantity and latest sale time."""
    raw_by_delivery = warehouse.raw.read().groupBy(*DELIVERY_KEY)
    load_stats_df = raw_by_delivery.agg(
        count("*").alias("rows_loaded"),
        F.sum("quantity").alias("total_quantity"),
        F.max("transaction_timestamp").alias("last_sale"),
    )
    return (
        _get_delivery_statuses(warehouse)
        .join(load_stats_df, DELIVERY_KEY, "left")
        .selectExpr(
            *DELIVERY_KEY,
            "status",
            "coalesce(rows_loaded, 0) AS rows_loaded",
            "if(status = 'skipped', 0, rows_rejected) AS rows_rejected",
            "total_quantity",
            "last_sale",
        )
    )


def get_load_history(warehouse: Warehouse) -> DataFrame:
    """Return each file's load result (`unreadable` if no delivery was readable) and count of skipped redeliveries."""
    status = col("status")
    load_result = struct(
        status == "unreadable",
        "landed_at",
        "rows_parsed",
        "rows_rejected",
        "first_error_row",
        status,
    )
    deliveries_by_file = _get_delivery_statuses(warehouse).groupBy("file_name")
    files_df = deliveries_by_file.agg(
        F.min(load_result).alias("loaded"),
        count_if(status == "skipped").alias("skipped_deliveries"),
    )
    return files_df.select("*", "loaded.*").selectExpr(
        "file_name",
        "landed_at",
        "rows_parsed",
        "rows_parsed - rows_rejected AS rows_loaded",
        "rows_rejected",
        "first_error_row",
        "status",
        "skipped_deliveries",
    )
