"""Skew-aware joins between a large table with hot keys and a table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    nullif,
    sequence,
    unix_date,
    when,
)

from tillhouse.operators.dedup import last_per_key
from tillhouse.sources.scratch import materialize

# Block size in days for range joins. Also the interval count above which a key's timeline is split into blocks.
BLOCK_DAYS = 32


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a materialized copy of `lookup_df`, which may be of any size.

    Materializing gives `lookup_df` accurate size statistics, so Spark broadcasts it only below the
    broadcast threshold, in which case `df` is not shuffled. Above it, both sides feed the join directly
    from a shuffle, the only plan shape in which adaptive query execution (AQE) splits a skewed key
    across tasks. A join directly on top of an aggregation by the same key gets neither optimization.
    """
    return df.join(materialize(lookup_df), on, how)


def build_validity_timeline(
    versions_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    preference: Sequence[str],
) -> DataFrame:
    """Resolve possibly overlapping versions into disjoint intervals [`valid_from`, `valid_to`).

    A version is valid from the date in `start_col` (inclusive) to `end_col` (exclusive, open-ended if null).
    Overlaps are resolved by the latest start, then the greatest `preference` columns. Versions fully
    superseded by another with the same start are pruned first, and each interval is joined only to the
    candidate versions in its own date block.
    """
    ranges_df = versions_df.withColumn("_end", coalesce(end_col, lit(date.max))).where(
        col(start_col) < col("_end")
    )
    higher_priority_window = (
        Window.partitionBy(key, start_col)
        .orderBy(*(desc_nulls_last(name) for name in (*preference, "_end")))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates_df = (
        last_per_key(ranges_df, [key, start_col, "_end"], preference)
        .repartition(key)
        .withColumn(
            "_hidden_until",
            coalesce(F.max("_end").over(higher_priority_window), start_col),
        )
        .where("_end > _hidden_until")
    )
    intervals_df = (
        candidates_df.select(key, explode(array(start_col, "_end")).alias("valid_from"))
        .distinct()
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")),
        )
    )
    binned_df = intervals_df.withColumn("_block", _block_number("valid_from"))
    joined_df = binned_df.join(
        _explode_candidates_by_block(candidates_df, key, start_col), [key, "_block"]
    )
    matched_df = joined_df.where("valid_from >= _hidden_until AND valid_from < _end")
    return last_per_key(matched_df, [key, "_block", "valid_from"], [start_col]).drop(
        "_block", "_end", "_hidden_until"
    )


def _block_number(date_col: Column | str) -> Column:
    return floor(unix_date(date_col) / BLOCK_DAYS)


def _explode_candidates_by_block(
    candidates_df: DataFrame, key: str, start_col: str
) -> DataFrame:
    """Explode candidates into the blocks they overlap, keeping the latest per key, block and clipped date range."""
    last_change = F.max(greatest(start_col, nullif("_end", lit(date.max)))).over(
        Window.partitionBy(key)
    )
    block_numbers = sequence(
        _block_number("_hidden_until"), _block_number(least("_end", "_last_change"))
    )
    exploded_df = candidates_df.withColumn("_last_change", last_change).withColumn(
        "_block", explode(block_numbers)
    )
    block_start = col("_block") * BLOCK_DAYS
    clipped_start = greatest(unix_date("_hidden_until"), block_start)
    clipped_end = least(unix_date("_end"), block_start + BLOCK_DAYS)
    clipped_df = exploded_df.withColumn("_days", array(clipped_start, clipped_end))
    return last_per_key(clipped_df, [key, "_block", "_days"], [start_col]).drop(
        "_days", "_last_change"
    )


def _timeline_block(date_col: str) -> Column:
    """Return a date's block in its key's timeline. The last block is open-ended; short timelines have only one."""
    return when(
        isnotnull("_last_start"), _block_number(least(date_col, "_last_start"))
    ).otherwise(0)


def join_as_of(
    df: DataFrame, timeline_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left-join each row to the interval from `build_validity_timeline` that contains its `date_col`.

    A key's intervals are disjoint, so the join cannot fan out and needs no deduplication. Each row is compared
    only with the intervals in its own block, so a key that changes daily costs little more than any other.
    """
    key_window = Window.partitionBy(key)
    is_long_timeline = count("*").over(key_window) > BLOCK_DAYS
    marked_df = timeline_df.withColumn(
        "_last_start", when(is_long_timeline, F.max("valid_from").over(key_window))
    )
    blocks_df = materialize(
        marked_df.withColumn(
            "_block",
            explode(
                sequence(_timeline_block("valid_from"), _timeline_block("valid_to"))
            ),
        )
    )

    enriched_df = join_lookup(
        df, blocks_df.select(key, "_last_start").dropna().distinct(), key
    )
    intervals_df = blocks_df.drop("_last_start").withColumnRenamed(key, "_key")
    same_block = (col(key) == col("_key")) & (
        _timeline_block(date_col) == col("_block")
    )
    in_interval = (col(date_col) >= col("valid_from")) & (
        col(date_col) < col("valid_to")
    )
    value_cols = timeline_df.drop(key, "valid_from", "valid_to").columns
    return enriched_df.join(intervals_df, same_block & in_interval, "left").select(
        *df.columns, *value_cols
    )
