"""SCD Type 2 history: rows with `effective_from`, `effective_to` (exclusive) and `is_current`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.money import sum_if


def open_versions(df: DataFrame, run_date: date) -> DataFrame:
    """Mark each row as a current version effective from `run_date`."""
    return df.withColumns(
        {
            "effective_from": lit(run_date),
            "effective_to": lit(None).cast("date"),
            "is_current": lit(True),
        }
    )


def merge_versions(
    history: DataFrame, updates: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge `updates`, which holds one open version per key, into `history` and return the result.

    A current row whose tracked values differ from its update is expired on the update's `effective_from`.
    The update is inserted in the same step, unless a current row already has its values. Comparisons are
    null-safe. `updates` is read twice and joined on `key`, so it should be materialized.
    """
    values = struct(*tracked_cols)
    incoming = updates.select(
        key, values.alias("_values"), col("effective_from").alias("_since")
    )
    is_outdated = (
        col("is_current")
        & col("_values").isNotNull()
        & ~values.eqNullSafe(col("_values"))
    )
    updated_history = history.join(incoming, key, "left").withColumns(
        {
            "effective_to": when(is_outdated, col("_since")).otherwise(
                col("effective_to")
            ),
            "is_current": col("is_current") & ~is_outdated,
        }
    )
    version = struct(key, *tracked_cols)
    current_versions = (
        history.where("is_current").select(version.alias("_version")).distinct()
    )
    inserts = updates.join(current_versions, version == col("_version"), "left_anti")
    return updated_history.select(history.columns).unionByName(
        inserts.select(history.columns)
    )


def build_versions_from_snapshots(
    snapshots: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a numbered version for each change in `tracked_cols`. Expects at most one snapshot per key and date."""
    window = Window.partitionBy(key).orderBy(date_col)
    values = struct(*tracked_cols)
    changes = snapshots.withColumn(
        "_changed", ~values.eqNullSafe(lag(values).over(window))
    ).where("_changed")
    return changes.select(
        key,
        row_number().over(window).alias("version_no"),
        *tracked_cols,
        col(date_col).alias("effective_from"),
        lead(date_col).over(window).alias("effective_to"),
    ).withColumn("is_current", col("effective_to").isNull())


def check_versions(history: DataFrame, key: str, version_key: str) -> DataFrame:
    """Count each key's versions, current rows, duplicate version keys, gaps and overlaps, and flag its validity.

    Rows with the same date range are aggregated before sorting, so a task sorts only one row per distinct
    range for a key. Each duplicate is counted as if it followed a row with the same range.
    """
    start = col("effective_from")
    end = col("effective_to")
    previous_end = col("previous_end")
    duplicate_count = col("count") - 1
    continuity = (
        history.groupBy(key, start, coalesce(end, lit(date.max)).alias("effective_to"))
        .count()
        .withColumn(
            "previous_end", lag(end).over(Window.partitionBy(key).orderBy(start, end))
        )
        .groupBy(key)
        .agg(
            (
                count_if(start > previous_end) + sum_if(start > end, duplicate_count)
            ).alias("gap_count"),
            (
                count_if(start < previous_end) + sum_if(start < end, duplicate_count)
            ).alias("overlap_count"),
        )
    )
    counts = history.groupBy(key).agg(
        count("*").alias("version_count"),
        count_if("is_current").alias("current_rows"),
        (count("*") - count_distinct(version_key)).alias("reused_keys"),
    )
    is_valid = expr("current_rows = 1 AND gap_count = 0 AND overlap_count = 0")
    return counts.join(continuity, key).withColumn("is_sound", is_valid)
