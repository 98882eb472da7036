"""Strict parsing of JSON sales events.

Spark's `from_json` handles type conversion but is too permissive. It ignores content after the first value,
so the input is wrapped as `[text,null]` and must parse through to the trailing null. It also treats a syntax
error inside a string as one bad field and continues, so syntax is validated separately. A type mismatch
nulls only the affected field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    json_array_length,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.operators.columns import with_column_no_pushdown

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_OBJECT_START_PATTERN = r"\A\s*\{"
# Strings must be terminated and free of unescaped control characters, which `json_array_length` would accept.
VALID_JSON_STRINGS_PATTERN = r'\A[^"]*+(?:"(?:[^"\\\x00-\x1F]++|\\.)*+"[^"]*+)*+\z'


def _is_single_json_value(text: Column) -> Column:
    return (json_array_length(concat(lit("["), text, lit("]"))) == 1) & text.rlike(
        VALID_JSON_STRINGS_PATTERN
    )


def _with_strict_json(
    df: DataFrame, col_name: str, text: Column, data_type: DataType
) -> DataFrame:
    wrapped = concat(lit("["), text, lit(",null]"))
    parsed_df = with_column_no_pushdown(
        df, col_name, from_json(wrapped, ArrayType(data_type), STRICT_JSON_OPTIONS)
    )
    is_fully_parsed = (size(col_name) == 2) & get(col_name, 1).isNull()
    return parsed_df.withColumn(
        col_name, when(is_fully_parsed & _is_single_json_value(text), get(col_name, 0))
    )


def with_event(rows: DataFrame, text_column: str, fields: StructType) -> DataFrame:
    """Add an `event` struct with schema `fields`, null unless the text is exactly one well-formed JSON object."""
    return _with_strict_json(rows, "event", col(text_column), fields)


def with_events(rows: DataFrame, text_column: str, fields: StructType) -> DataFrame:
    """Add an `events` array of `fields` structs, null unless the text is one JSON object or one array of objects."""
    text = col(text_column)
    is_object = text.rlike(JSON_OBJECT_START_PATTERN)
    array_text = when(is_object, concat(lit("["), text, lit("]"))).otherwise(text)
    parsed_df = _with_strict_json(rows, "events", array_text, ArrayType(fields))
    is_valid = forall("events", isnotnull) & (~is_object | (size("events") == 1))
    return parsed_df.withColumn("events", when(is_valid, col("events")))
