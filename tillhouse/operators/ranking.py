"""Global ranking without a single-partition sort of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    least,
    lit,
    log2,
    when,
)

BANDS_PER_DOUBLING = 256


def with_rank_counts(
    df: DataFrame, value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Add the count of rows with a greater value (`ahead`), with an equal value (`tied`) and in total (`population`).

    `value_col` is an integer column; nulls rank last. Rows are first aggregated by value, so a tie of any
    size becomes one row. The distinct values are then ranked within narrow logarithmic bands. Only the
    band totals, at most about 32,000 for 64-bit values, are moved to a single partition and broadcast.

    If `weight` is given, the three columns are sums of weights instead of counts. `df` is read twice, so it
    should be materialized or cheap to compute.
    """
    rank_value = col("_level")
    magnitude = floor(log2(F.abs(rank_value.cast("double")) + 1) * BANDS_PER_DOUBLING)
    keyed_df = df.withColumn(
        "_level", coalesce(col(value_col).cast("long"), lit(-(2**63)))
    )
    value_counts_df = (
        keyed_df.groupBy("_level")
        .agg(F.sum(lit(weight)).alias("tied"))
        .withColumn(
            "_band",
            coalesce(when(rank_value < 0, -magnitude).otherwise(magnitude), lit(0)),
        )
    )
    band_size = F.sum("tied")
    bands_df = value_counts_df.groupBy("_band").agg(
        (F.sum(band_size).over(Window.orderBy(desc("_band"))) - band_size).alias(
            "_in_higher_bands"
        ),
        F.sum(band_size).over(Window.partitionBy()).alias("population"),
    )
    offset_in_band = F.sum("tied").over(
        Window.partitionBy("_band").orderBy(rank_value.desc())
    ) - col("tied")
    rank_counts_df = value_counts_df.join(broadcast(bands_df), "_band").select(
        "_level",
        (col("_in_higher_bands") + offset_in_band).alias("ahead"),
        "tied",
        "population",
    )
    return keyed_df.join(rank_counts_df, "_level").drop("_level")


def ntile_from_position(
    position: Column, row_count: Column, num_buckets: int
) -> Column:
    """Return the NTILE bucket of a 0-based `position`. Bucket sizes differ by at most one, larger buckets first."""
    base_size = floor(row_count / num_buckets)
    remainder = row_count % num_buckets
    bucket_starts = (
        base_size * bucket + least(lit(bucket), remainder)
        for bucket in range(1, num_buckets)
    )
    return sum(((position >= start).cast("int") for start in bucket_starts), lit(1))
