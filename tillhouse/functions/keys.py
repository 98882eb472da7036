"""Star schema keys. They are deterministic hashes, so no job needs a key lookup or sequence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    isnotnull,
    lit,
    month,
    sha2,
    when,
    year,
)

# Delimiter between key parts, and the warehouse's placeholder for a null part.
KEY_SEPARATOR = "||"
NULL_PLACEHOLDER = "__NULL__"


def _as_string(part: Column | str) -> Column:
    return (col(part) if isinstance(part, str) else part).cast("string")


def _sha256(text: Column) -> Column:
    """Return the SHA-256 hash of a non-null string.

    The coalesce marks the result non-nullable, so Spark can resolve null checks in joins and validations
    without computing the hash.
    """
    return coalesce(sha2(text, 256), lit(""))


def id_key(natural_id: Column | str) -> Column:
    """Return the SHA-256 hash of a natural key, or null if the key is null."""
    return when(isnotnull(natural_id), _sha256(_as_string(natural_id)))


def hash_key(*parts: Column | str) -> Column:
    """Return the SHA-256 hash of the parts concatenated as strings, skipping nulls."""
    return _sha256(concat_ws(KEY_SEPARATOR, *map(_as_string, parts)))


def surrogate_key(*parts: Column | str) -> Column:
    """Return a `hash_key` with nulls replaced by a placeholder, so (a, null) and (null, a) differ."""
    return hash_key(
        *(coalesce(_as_string(part), lit(NULL_PLACEHOLDER)) for part in parts)
    )


def date_key(day: Column | str) -> Column:
    """Convert a date column to a yyyyMMdd integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_key_of(day: date | None) -> int | None:
    """Convert a Python date to a yyyyMMdd integer key."""
    return None if day is None else day.year * 10000 + day.month * 100 + day.day


def date_of_key(key: int | None) -> date | None:
    """Convert a yyyyMMdd integer key to a Python date."""
    return None if key is None else date(key // 10000, key // 100 % 100, key % 100)
