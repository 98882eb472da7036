"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by`.

    Spark plans `row_number = 1` with a window group limit on both sides of the shuffle: each map task
    emits only its top row per key. A hot key therefore reaches its reducer as one row per task.
    Unlike `min(struct(...))`, this form allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, treating null as the lowest value."""
    return first_per_key(df, keys, [desc_nulls_last(name) for name in order_by])
