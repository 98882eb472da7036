"""Load JSON sales exports and CSV reference data for products and stores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    length,
    lit,
    posexplode,
    when,
)

from tillhouse.functions.text import read_number
from tillhouse.operators.dedup import last_per_key
from tillhouse.schemas import DOUBLE, EVENT_SCHEMA
from tillhouse.session import run_concurrently, scoped_settings
from tillhouse.sources.events import with_events
from tillhouse.sources.landing import DELIVERY_KEY, CORRUPT_RECORD_COLUMN
from tillhouse.sources.scratch import materialized
from tillhouse.warehouse.tables import REFERENCE_TABLE_SCHEMAS, Warehouse

log = logging.getLogger(__name__)

EMPTY_JSON_ARRAY = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"

# When each row holds a whole file, Spark's default read batch of 4,096 rows could exhaust executor memory.
_SMALL_READ_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def exported_sales(files: DataFrame) -> DataFrame:
    """Parse `files` (`EXPORT_FILE_SCHEMA`) into one row per JSON object. A file with any malformed JSON yields no rows."""
    return (
        with_events(files, "file_text", EVENT_SCHEMA)
        .select(
            "file_name", "landed_at", posexplode("events").alias("element_no", "event")
        )
        .select(
            "file_name",
            "element_no",
            "event.*",
            col("landed_at").cast("date").alias("landed_date"),
        )
    )


def _get_loaded_file_names(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.export_deliveries.read()
        .where("status = 'loaded'")
        .select("file_name")
    )


def _delete_partial_loads(pending_files: DataFrame, warehouse: Warehouse) -> None:
    """Delete unrecorded sales that an interrupted load left for `pending_files`, possibly from another delivery."""
    sales = warehouse.exported_sales
    partial_loads = (
        sales.read()
        .select("file_name", "landed_date")
        .distinct()
        .join(pending_files, "file_name", "left_semi")
    )
    sales.rewrite(
        lambda existing: existing.join(pending_files, "file_name", "left_anti"),
        sales.partitions_of(partial_loads),
    )


def load_exports(files: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Load each file name at most once; return counts of `loaded` sales, `unreadable_files` and `skipped_files`.

    The first readable delivery of a file name is loaded in full; later ones are recorded as skipped. To avoid
    parsing twice, a file is classified as unreadable if it produced no sales and is not an empty JSON array.
    """
    sales = warehouse.exported_sales
    deliveries = warehouse.export_deliveries
    loaded_files = _get_loaded_file_names(warehouse)
    sales.recover()
    new_files = files.join(deliveries.read(), DELIVERY_KEY, "left_anti")
    file_metadata = new_files.select(
        *DELIVERY_KEY,
        col("landed_at").cast("date").alias("landed_date"),
        length("file_text").alias("characters"),
        col("file_text").rlike(EMPTY_JSON_ARRAY).alias("is_empty_array"),
    ).join(loaded_files.withColumn("is_resent", lit(True)), "file_name", "left")

    with scoped_settings(warehouse.spark, _SMALL_READ_BATCH_SETTINGS), materialized(
        file_metadata
    ) as new_deliveries:
        _delete_partial_loads(new_deliveries.where("is_resent IS NULL"), warehouse)
        loaded_count = sales.append(
            exported_sales(new_files.join(loaded_files, "file_name", "left_anti"))
        )
        files_with_sales = (
            sales.read(sales.partitions_of(new_deliveries))
            .selectExpr("file_name", "true AS has_sales")
            .distinct()
        )
        status = when(col("is_resent"), "skipped").when(
            expr("has_sales OR is_empty_array"), "loaded"
        )
        load_results = new_deliveries.join(
            files_with_sales, "file_name", "left"
        ).withColumn("status", status.otherwise("unreadable"))
        status_counts = dict(load_results.groupBy("status").count().collect())
        deliveries.append(load_results)
    counts = {
        "loaded": loaded_count,
        **{
            f"{name}_files": status_counts.get(name, 0)
            for name in ("unreadable", "skipped")
        },
    }
    log.info("JSON exports: %s", counts)
    return counts


def get_unreadable_exports(warehouse: Warehouse) -> DataFrame:
    """Return the latest delivery of each file that has never loaded successfully and must be resent."""
    failed_deliveries = warehouse.export_deliveries.read().join(
        _get_loaded_file_names(warehouse), "file_name", "left_anti"
    )
    return last_per_key(failed_deliveries, ["file_name"], ["landed_at"]).drop("status")


def load_reference_table(
    records: DataFrame, table_name: str, warehouse: Warehouse
) -> dict[str, int]:
    """Overwrite a reference table and its rejected-rows table from CSV `records`; return both row counts."""
    numeric_columns = {
        field.name: read_number(col(field.name))
        for field in REFERENCE_TABLE_SCHEMAS[table_name]
        if field.dataType == DOUBLE
    }
    parse_errors = (
        when(isnotnull(name) & value.isNull(), f"unreadable {name}")
        for name, value in numeric_columns.items()
    )
    validated = records.withColumn(
        "reason",
        coalesce(
            when(isnotnull(CORRUPT_RECORD_COLUMN), "wrong field count"), *parse_errors
        ),
    )
    counts = run_concurrently(
        warehouse.spark,
        loaded=lambda: warehouse.listed(table_name).replace(
            validated.where("reason IS NULL").withColumns(numeric_columns)
        ),
        rejected=lambda: warehouse.rejected_lines(table_name).replace(
            validated.where("reason IS NOT NULL")
        ),
    )
    log.info("CSV list of %s: %s", table_name, counts)
    return counts
