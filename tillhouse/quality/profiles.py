"""Column profiling (nulls, blanks and cardinality) and schema conformance checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, length, trim, when
from pyspark.sql.types import StructType

from tillhouse.functions.money import sum_if
from tillhouse.schemas import TEXT, conform_to_schema, schema, field_types


def profile_columns(df: DataFrame, columns: Sequence[str], per: str) -> DataFrame:
    """Compute each column's row, null, exact distinct and blank counts and max length, grouped by `per`.

    All columns share one scan, and identical values are pre-aggregated before the shuffle.
    """
    column_types = field_types(df.schema)

    def cast_to_string(name: str) -> Column:
        """Cast a non-string column to string, adding zero first to normalize -0.0 to 0.0."""
        return (
            col(name)
            if column_types[name] == TEXT
            else (col(name) + 0).cast("string").alias(name)
        )

    unpivoted = df.select(per, *map(cast_to_string, columns)).unpivot(
        per, list(columns), "column_name", "value"
    )
    value, count = col("value"), col("count")
    is_text = col("column_name").isin(
        [name for name in columns if column_types[name] == TEXT]
    )
    return (
        unpivoted.groupBy(per, "column_name", value)
        .count()
        .groupBy(per, "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_if(value.isNull(), count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            when(is_text, sum_if(trim(value) == "", count)).alias("blank_count"),
            when(is_text, F.max(length(value))).alias("max_length"),
        )
    )


def check_schema_conformance(
    df: DataFrame, layer_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Report each declared column's position, nullability, null count and conformance, per layer.

    `df` holds the columns of all `layer_schemas`, so one pass covers every layer. Raises
    `SchemaError` if a column is missing.
    """
    column_stats_sql = ", ".join(
        f"('{layer}', '{field.name}', {position}, {not field.nullable}, count_if(`{field.name}` IS NULL))"
        for layer, layer_schema in layer_schemas.items()
        for position, field in enumerate(layer_schema, start=1)
    )
    combined_schema = schema(
        {
            field.name: field.dataType
            for layer_schema in layer_schemas.values()
            for field in layer_schema
        }
    )
    return (
        conform_to_schema(df, combined_schema)
        .selectExpr(f"array({column_stats_sql}) AS findings")
        .select(
            inline("findings").alias(
                "layer", "column_name", "column_no", "required", "null_count"
            )
        )
        .withColumn("conforms", expr("NOT required OR null_count = 0"))
    )
