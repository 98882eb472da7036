"""Helpers for adding expensive columns and comparing structs field by field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, explode, when


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, and block predicate pushdown for filters that use it.

    Spark pushes a filter below a projection by inlining the expression into each of its terms, so
    filtering on two parsed fields would parse every row three times. It doesn't push such a filter
    through a generator, and exploding a single-element array has negligible cost.
    """
    return df.withColumn(name, explode(array(value)))


def differing_fields(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of the `fields` that differ between two structs, using null-safe equality."""
    return concat_ws(
        ",", *(when(~left[field].eqNullSafe(right[field]), field) for field in fields)
    )
