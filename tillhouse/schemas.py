"""Declared schemas of the messages and tables. All timestamps are without a zone and mean UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(columns: dict[str, DataType], required: tuple[str, ...] = ()) -> StructType:
    """Build a schema from column names and types. Nulls in `required` columns are reported by checks, never dropped."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


def extend_schema(base_schema: StructType, **extra_fields: DataType) -> StructType:
    """Return `base_schema` with `extra_fields` appended."""
    return StructType([*base_schema, *schema(extra_fields)])


def drop_fields(base_schema: StructType, *names: str) -> StructType:
    """Return `base_schema` without the named fields."""
    return StructType([field for field in base_schema if field.name not in names])


def field_types(struct_type: StructType) -> dict[str, DataType]:
    """Map each field name in a schema to its data type."""
    return {field.name: field.dataType for field in struct_type}


def text_fields(*names: str) -> dict[str, DataType]:
    """Map each name to the string type, for use with `schema`."""
    return dict.fromkeys(names, TEXT)


class SchemaError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `target_schema`. Raise `SchemaError` if any are missing."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in target_schema.names if name not in actual_cols]
    if missing_cols:
        raise SchemaError(f"missing declared columns: {', '.join(missing_cols)}")
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in target_schema
        )
    )


STORE_ATTRIBUTES = ("store_name", "region", "state", "city")
PRODUCT_ATTRIBUTES = ("product_name", "category", "current_unit_price")

_SALE_FIELDS = {
    **text_fields("order_id", "product_id", "product_name", "category"),
    "quantity": INT,
    "unit_price": DOUBLE,
    "total_amount": DOUBLE,
    **text_fields("store_id", *STORE_ATTRIBUTES, "payment_method", "customer_segment"),
}
_EVENT_FIELDS = {**_SALE_FIELDS, **text_fields("transaction_timestamp", "event_type")}

# A single-product sale, as emitted by a point-of-sale terminal.
EVENT_SCHEMA = schema(_EVENT_FIELDS)

TOPIC_MESSAGE_SCHEMA = schema(
    {
        "msg_key": BINARY,
        "msg_value": BINARY,
        "msg_topic": TEXT,
        "msg_partition": INT,
        "msg_offset": LONG,
        "msg_timestamp": TIMESTAMP_NTZ,
    }
)

BRONZE_SCHEMA = schema(
    {
        **text_fields("kafka_key", "raw_json", "source_topic"),
        "kafka_partition": INT,
        "kafka_offset": LONG,
        "kafka_timestamp": TIMESTAMP_NTZ,
        **_EVENT_FIELDS,
        "_is_duplicate": TEXT,
        "ingestion_timestamp": TIMESTAMP_NTZ,
        **text_fields("batch_id", "source_system", "row_hash"),
    }
)

SILVER_SCHEMA = schema(
    {
        **_SALE_FIELDS,
        "transaction_timestamp": TIMESTAMP_NTZ,
        "transaction_date": DATE,
        "event_type": TEXT,
        "ingestion_timestamp": TIMESTAMP_NTZ,
        **text_fields("batch_id", "row_hash"),
        "is_late_arrival": BOOLEAN,
        "processed_timestamp": TIMESTAMP_NTZ,
    },
    required=("order_id", "product_id", "store_id"),
)

FACT_KEYS = ("sale_key", "order_id", "product_key", "store_key", "date_key")

FACT_SALES_SCHEMA = schema(
    {
        **text_fields("sale_key", "order_id", "product_key", "store_key"),
        "date_key": INT,
        "quantity": INT,
        "unit_price": DOUBLE,
        "total_amount": DOUBLE,
        **text_fields("payment_method", "customer_segment"),
        "transaction_timestamp": TIMESTAMP_NTZ,
    },
    required=FACT_KEYS,
)

_PRODUCT_VERSION_FIELDS = {
    **text_fields("product_name", "category"),
    "current_unit_price": DOUBLE,
    "effective_from": DATE,
    "effective_to": DATE,
    "is_current": BOOLEAN,
}
DIM_PRODUCT_SCHEMA = schema(
    {**text_fields("product_key", "product_id"), **_PRODUCT_VERSION_FIELDS}
)
PRODUCT_HISTORY_SCHEMA = schema(
    {"product_id": TEXT, "version_no": INT, **_PRODUCT_VERSION_FIELDS}
)

DIM_STORE_SCHEMA = schema(text_fields("store_key", "store_id", *STORE_ATTRIBUTES))

DIM_DATE_SCHEMA = schema(
    {
        "date_key": INT,
        "full_date": DATE,
        "year": INT,
        "quarter": INT,
        "month": INT,
        "month_name": TEXT,
        "week_of_year": INT,
        "day_of_month": INT,
        "day_of_week": INT,
        "day_name": TEXT,
        "is_weekend": BOOLEAN,
    }
)

RAW_TRANSACTIONS_SCHEMA = schema(
    {
        **_EVENT_FIELDS,
        "transaction_timestamp": TIMESTAMP_NTZ,
        "ingestion_timestamp": TIMESTAMP_NTZ,
        **text_fields("batch_id", "source_system", "row_hash"),
        "_loaded_at": TIMESTAMP_NTZ,
    }
)

# Lineage of a staged record: the source file, its delivery time and the row within it.
STAGE_LINEAGE_FIELDS = {"file_name": TEXT, "landed_at": TIMESTAMP_NTZ, "file_row": LONG}
STAGED_FIELDS_SCHEMA = schema(text_fields(*_EVENT_FIELDS, "batch_id", "row_hash"))
STAGE_RECORD_SCHEMA = schema(
    {**STAGE_LINEAGE_FIELDS, **field_types(STAGED_FIELDS_SCHEMA)}
)

EXPORT_FILE_SCHEMA = schema(
    {"file_name": TEXT, "landed_at": TIMESTAMP_NTZ, "file_text": TEXT}
)
CSV_LINE_SCHEMA = schema(
    {**text_fields("file_name", "list_name"), "line_no": LONG, "line_text": TEXT}
)
PRODUCT_LIST_SCHEMA = schema(
    {**text_fields("product_id", "product_name", "category"), "unit_price": DOUBLE}
)
STORE_LIST_SCHEMA = schema(text_fields("store_id", *STORE_ATTRIBUTES))
