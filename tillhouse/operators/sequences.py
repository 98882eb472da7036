"""Gap detection for numeric sequences and sessionization of time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    col,
    expr,
    getbit,
    inline,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
)

from tillhouse.operators.joins import join_lookup

# Runs are compared hierarchically: within blocks of 2^20 numbers, then within blocks of 2^42, then per key.
BLOCK_BITS = (20, 42, None)


def _find_consecutive_runs(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the `first` and `last` number of each consecutive run per key, splitting runs at multiples of 64.

    Each number maps to one bit of a 64-bit word, so adjacent and duplicate numbers collapse into one row
    before the shuffle.
    """
    bit_mask = expr(f"shiftleft(1L, int(`{sequence_col}` & 63))")
    bitmaps_df = df.groupBy(key, col(sequence_col).bitwiseAND(~63).alias("base")).agg(
        bit_or(bit_mask).alias("bits")
    )

    def find_run_boundaries(neighbour_mask: Column) -> Column:
        boundary_bits = col("bits").bitwiseAND(bitwise_not(neighbour_mask))
        positions = F.filter(
            sequence(lit(0), lit(63)), lambda pos: getbit(boundary_bits, pos) == 1
        )
        return transform(positions, lambda pos: col("base") + pos)

    starts = find_run_boundaries(shiftleft("bits", 1))
    ends = find_run_boundaries(shiftrightunsigned("bits", 1))
    return bitmaps_df.select(
        key, inline(arrays_zip(starts, ends)).alias("first", "last")
    )


def _find_gaps_between_runs(runs_df: DataFrame, key: str) -> DataFrame:
    """Return the runs that follow a gap, with the last number before the gap as `previous`.

    A skewed key may account for most of the table, so no task sorts an entire key: each level finds the
    gaps within its blocks and passes one row per block to the next level.
    """
    gap_dfs = []
    for bits in BLOCK_BITS:
        block_window = (
            Window.partitionBy(key, shiftright("first", bits))
            if bits
            else Window.partitionBy(key)
        )
        lagged_df = runs_df.withColumns(
            {
                "previous": lag("last").over(block_window.orderBy("first")),
                "last": F.max("last").over(block_window),
            }
        )
        gap_dfs.append(lagged_df.where("previous + 1 < first"))
        runs_df = lagged_df.where("previous IS NULL").drop("previous")
    return reduce(DataFrame.unionByName, gap_dfs)


def find_gaps(df: DataFrame, key: str, sequence_col: str, seen: str) -> DataFrame:
    """Find the ranges of missing numbers between observed values of `sequence_col` for each key.

    Returns `key`, `first_missing`, `last_missing`, `missing_count`, and the minimum `seen` value for the
    first number after the gap. Looking up that value reads `df` a second time.
    """
    gaps_df = _find_gaps_between_runs(
        _find_consecutive_runs(df, key, sequence_col), key
    ).select(key, col("first").alias(sequence_col), "previous")
    next_number = col(sequence_col)
    previous_number = col("previous")
    return (
        join_lookup(df, gaps_df, [key, sequence_col], "inner")
        .groupBy(
            key,
            (previous_number + 1).alias("first_missing"),
            (next_number - 1).alias("last_missing"),
            (next_number - previous_number - 1).alias("missing_count"),
        )
        .agg(F.min(seen).alias(seen))
    )


def merge_spells(
    intervals_df: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    max_pause_seconds: int,
) -> DataFrame:
    """Merge each key's intervals (`first_seen`, `last_seen`) that overlap or are at most `max_pause_seconds` apart.

    A key's intervals are sorted in a single task, so pre-aggregate individual events into time buckets.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("first_seen", "last_seen")
    max_previous_end = F.max("last_seen").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("first_seen") <= max_previous_end + expr(
        f"INTERVAL {max_pause_seconds} SECONDS"
    )
    return (
        intervals_df.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("_spell", F.sum("_opens").over(ordered_window))
        .groupBy(*keys, "_spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum(weight_col).alias(weight_col),
        )
        .drop("_spell")
    )
