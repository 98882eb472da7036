"""Per-group aggregates and ranks that use salting to handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64

NUM_SALT_BUCKETS = 256

AggregateSpec = tuple[Callable[[Column], Column], Column]


def salt_bucket(*id_cols: str) -> Column:
    """Hash `id_cols` into one of `NUM_SALT_BUCKETS` buckets, deterministically across task retries."""
    return pmod(xxhash64(*id_cols), lit(NUM_SALT_BUCKETS)).cast("int")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **totals: AggregateSpec
) -> DataFrame:
    """Add aggregates over the rows with the same non-null `keys`, e.g. `size=(F.sum, F.lit(1))`.

    Each aggregate must be able to merge its own partial results, as sum, min and max can. Groups are salted
    on the `salt_by` column, and only one partial row per salt bucket is merged. `rows` is read twice.
    """
    salted = rows.withColumn("_salt", salt_bucket(salt_by))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in totals.items()}
    )
    return salted.join(final_aggs, [*keys, "_salt"]).drop("_salt")


def with_group_rank(
    rows: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive zero-based rank within each non-null `key`, in a deterministic order derived from `id_cols`.

    Rows are ranked within salt buckets, then offset by the total size of the preceding buckets. `rows` is read twice.
    """
    salted = rows.withColumn("_salt", salt_bucket(*id_cols))
    bucket_size = count("*")
    bucket_offsets = salted.groupBy(key, "_salt").agg(
        (
            F.sum(bucket_size).over(Window.partitionBy(key).orderBy("_salt"))
            - bucket_size
        ).alias("_before")
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy(key, "_salt").orderBy(*id_cols)) - 1
    )
    return (
        salted.join(bucket_offsets, [key, "_salt"])
        .withColumn(output_col, col("_before") + rank_in_bucket)
        .drop("_salt", "_before")
    )
