"""Deduplicate a stream across micro-batches using Spark's state store.

Duplicates may arrive arbitrarily far apart, so a watermark cannot be used. Both operators are aggregations:
unlike streaming `dropDuplicates`, they reduce duplicates to one row per task before the shuffle.
A batch is identified by its start timestamp, which Spark preserves on replay. These timestamps are only
compared for equality, so it is safe for the clock to move backward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    current_timestamp,
    struct,
    unix_millis,
)


def _batch_timestamp_ms() -> Column:
    return unix_millis(current_timestamp())


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it."""
    timestamped = stream.withColumn("batch_ms", _batch_timestamp_ms())
    distinct_rows = timestamped.groupBy(*stream.columns).agg(
        (F.min("batch_ms") == F.max("batch_ms")).alias("in_one_batch")
    )
    return distinct_rows.where("in_one_batch").drop("in_one_batch")


def keep_earliest_per_key(
    stream: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's earliest row so far, sorted by `order_by`, in the batch where that row arrives.

    Adds `batch_ms`, this batch's timestamp, and `other_batches`, the timestamps of prior batches containing the key.
    """
    payload_columns = [name for name in stream.columns if name not in (key, *order_by)]
    earliest_rows = (
        stream.withColumn("batch_ms", _batch_timestamp_ms())
        .groupBy(key)
        .agg(
            F.min(struct(*order_by, "batch_ms", *payload_columns)).alias("winner"),
            collect_set("batch_ms").alias("batches"),
        )
    )
    other_batches = array_remove("batches", _batch_timestamp_ms()).alias(
        "other_batches"
    )
    return earliest_rows.select(key, "winner.*", other_batches).where(
        col("batch_ms") == _batch_timestamp_ms()
    )
