"""Compaction of the small files produced by streaming appends."""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct

from tillhouse.functions.money import sum_if
from tillhouse.functions.times import month_start
from tillhouse.session import scoped_settings
from tillhouse.sources.tables import PartitionValue, Table

TARGET_FILE_BYTES = 64 * 1024 * 1024
# Limits the size of the query plan and the temporary copy, and the work lost on failure.
MAX_PARTITIONS_PER_BATCH = 32

# Without this, Spark runs a union of single-task partitions as one task.
_PARALLEL_REWRITE_CONF = {"spark.sql.unionOutputPartitioning": "false"}


class RowCountMismatchError(RuntimeError):
    """Raised when the compacted copy's row count differs from that of the original files."""


def get_file_stats(
    table: Table, small_file_threshold: int = TARGET_FILE_BYTES // 2
) -> DataFrame:
    """Return each partition's file count, total bytes and bytes in small files, using only the file listing."""
    files_df = table.spark.read.format("binaryFile").load(table.path)
    file_size = col("length")
    return files_df.groupBy(table.partition_by).agg(
        count("*").alias("files"),
        F.sum(file_size).alias("bytes"),
        sum_if(file_size < small_file_threshold, file_size).alias("small_bytes"),
    )


def _verify_row_count(old: DataFrame, new: DataFrame) -> None:
    expected, actual = old.count(), new.count()
    if expected != actual:
        raise RowCountMismatchError(
            f"{expected} rows are stored, but the compacted copy has {actual}"
        )


def _rewrite_partitions(table: Table, file_counts: dict[PartitionValue, int]) -> None:
    def coalesce_partitions(df: DataFrame) -> DataFrame:
        column = col(table.partition_by)
        return reduce(
            DataFrame.union,
            (
                df.where(column == value).coalesce(num_files)
                for value, num_files in file_counts.items()
            ),
        )

    with scoped_settings(table.spark, _PARALLEL_REWRITE_CONF):
        table.evolved(file_counts).rewrite(
            coalesce_partitions,
            list(file_counts),
            verify=_verify_row_count,
            regroup=False,
        )


def compact(
    table: Table,
    before: PartitionValue,
    order: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[PartitionValue]:
    """Compact closed, fragmented partitions and return their partition values.

    A partition is fragmented if at least half its bytes are in small files and it would fit in half as many files.
    Partitions at or after `before` are skipped, so a stream can keep appending to them. Each output file is
    written by one task that sorts its rows by `order`, without a shuffle. Columns added through schema
    evolution are preserved. The original files are replaced only once a complete copy with the same row
    count exists, and an interrupted compaction is completed by the next one.
    """
    table.recover()
    if not table.exists():
        return []
    closed_df = get_file_stats(table, target_file_bytes // 2).where(
        col(table.partition_by) < before
    )
    file_counts_df = closed_df.withColumn(
        "needed", ceil(col("bytes") / target_file_bytes)
    )
    fragmented_df = file_counts_df.where(
        "files >= 2 * needed AND 2 * small_bytes >= bytes"
    )
    targets = sorted(fragmented_df.select(table.partition_by, "needed").collect())
    for start in range(0, len(targets), MAX_PARTITIONS_PER_BATCH):
        _rewrite_partitions(
            dataclasses.replace(table, cluster_by=[order]),
            dict(targets[start : start + MAX_PARTITIONS_PER_BATCH]),
        )
    return [partition for partition, _ in targets]


def month_summary(bronze_df: DataFrame) -> DataFrame:
    """Return control totals per ingestion month, which compaction must not change."""
    return bronze_df.groupBy(
        month_start(col("ingestion_date")).alias("ingestion_month")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("distinct_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
