"""Column expression helpers for word arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, lit, size, transform, xxhash64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for each array element in a higher-order function.
    """
    return transform(array(value), body)[0]


def window_hashes(
    words: Column, ngram_size: int, make_entry: Callable[[Column, Column], Column]
) -> Column:
    """Return `make_entry(64-bit hash, position)` for each word n-gram. Bind `words` with `let` first."""
    start_words = F.slice(words, 1, greatest(size(words) - (ngram_size - 1), lit(0)))
    return transform(
        start_words,
        lambda word, pos: make_entry(
            xxhash64(word, *(words[pos + i] for i in range(1, ngram_size))), pos
        ),
    )
