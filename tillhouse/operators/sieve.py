"""Bloom filter pre-filtering to reduce how much of a large table a join shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# The filter has at most 2**20 64-bit words, giving a false positive rate of about 1% at five million keys.
WORD_ADDRESS_BITS = 20
BITS_PER_KEY = 4


def _bloom_word_and_mask(keys: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    positions = (
        shiftrightunsigned(key_hash, WORD_ADDRESS_BITS + 6 * n) % 64
        for n in range(BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    return pmod(key_hash, lit(1 << WORD_ADDRESS_BITS)), reduce(
        lambda a, b: a.bitwiseOR(b), bit_masks
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `lookup_df` on `keys` and rows that cannot.

    The Bloom filter's size is bounded regardless of the number of lookup keys. More keys only raise the
    false positive rate, so an exact join on the first DataFrame always returns every match.
    """
    word_index, mask = _bloom_word_and_mask(
        [col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask([col(key) for key in keys])
    probed_df = df.join(broadcast(bloom_df), word_index == bloom_df["_word"], "left")
    might_match = bloom_df["_bits"].bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.where(might_match).select(df["*"]), probed_df.where(
        ~might_match
    ).select(df["*"])


def has_matching_keys(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a join on `keys` would match any row.

    The result is exact. From `df`, only the keys that pass the Bloom filter are shuffled.
    """
    candidates_df, _ = split_by_bloom_filter(df.select(*keys), other_df, keys)
    return not candidates_df.join(other_df, list(keys), "left_semi").isEmpty()
