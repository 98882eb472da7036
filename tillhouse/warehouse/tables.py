"""Warehouse table definitions: locations, schemas, keys and partitioning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillhouse import schemas
from tillhouse.schemas import (
    DATE,
    INT,
    LONG,
    STAGE_LINEAGE_FIELDS,
    TEXT,
    TIMESTAMP_NTZ,
    extend_schema,
    schema,
    text_fields,
    field_types,
)
from tillhouse.sources.tables import Table, TableSet

STORED_RAW_SCHEMA = schema(
    {
        **STAGE_LINEAGE_FIELDS,
        **field_types(schemas.RAW_TRANSACTIONS_SCHEMA),
        "landed_date": DATE,
    }
)
REJECTED_RECORD_SCHEMA = extend_schema(
    schemas.STAGE_RECORD_SCHEMA, reason=TEXT, landed_date=DATE
)

# Delivery log: one row per delivery per batch; `first_row` distinguishes the parts of a delivery split across batches.
# An unreadable delivery has no parsed rows.
DELIVERY_SCHEMA = schema(
    {
        "file_name": TEXT,
        "landed_at": TIMESTAMP_NTZ,
        "first_row": LONG,
        "rows_parsed": LONG,
        "rows_rejected": LONG,
        "first_error_row": LONG,
        "landed_date": DATE,
    }
)

EXPORTED_SALE_SCHEMA = schema(
    {
        "file_name": TEXT,
        "element_no": INT,
        **field_types(schemas.EVENT_SCHEMA),
        "landed_date": DATE,
    }
)
EXPORT_DELIVERY_SCHEMA = schema(
    {"file_name": TEXT, "landed_at": TIMESTAMP_NTZ, "characters": INT, "status": TEXT}
)

# Partition by date and cluster by store, since most sales queries filter on them.
FACT_LAYOUT = {
    "key": ["sale_key"],
    "partition_by": "date_key",
    "cluster_by": ["store_key"],
}

# Manually maintained reference tables, delivered as CSV.
REFERENCE_TABLE_SCHEMAS = {
    "products": schemas.PRODUCT_LIST_SCHEMA,
    "stores": schemas.STORE_LIST_SCHEMA,
}


class Warehouse(TableSet):
    """The warehouse tables. Each is stored at `<root>/<name>` unless `paths` overrides its location."""

    def __init__(
        self, spark: SparkSession, root: str, paths: Mapping[str, str] | None = None
    ):
        super().__init__(spark, root, paths)
        raw_layout = {"key": ["file_name", "file_row"], "partition_by": "landed_date"}
        self.raw = self.table("raw_transactions", STORED_RAW_SCHEMA, **raw_layout)
        self.raw_rejects = self.table(
            "raw_rejects", REJECTED_RECORD_SCHEMA, **raw_layout
        )
        self.deliveries = self.table(
            "raw_deliveries",
            DELIVERY_SCHEMA,
            key=["file_name", "landed_at", "first_row"],
        )
        self.exported_sales = self.table(
            "exported_sales", EXPORTED_SALE_SCHEMA, partition_by="landed_date"
        )
        self.export_deliveries = self.table("export_deliveries", EXPORT_DELIVERY_SCHEMA)
        self.marts = {
            "fact_sales": self.table(
                "mart_fact_sales", schemas.FACT_SALES_SCHEMA, **FACT_LAYOUT
            ),
            "dim_product": self.table("mart_dim_product", schemas.DIM_PRODUCT_SCHEMA),
            "dim_store": self.table("mart_dim_store", schemas.DIM_STORE_SCHEMA),
            "dim_date": self.table("mart_dim_date", schemas.DIM_DATE_SCHEMA),
        }

    def listed(self, reference_name: str) -> Table:
        return self.table(
            f"listed_{reference_name}",
            schema(
                {
                    "file_name": TEXT,
                    **field_types(REFERENCE_TABLE_SCHEMAS[reference_name]),
                }
            ),
        )

    def rejected_lines(self, reference_name: str) -> Table:
        return self.table(
            f"listed_{reference_name}_rejects",
            schema(
                text_fields(
                    "file_name",
                    *REFERENCE_TABLE_SCHEMAS[reference_name].names,
                    "reason",
                )
            ),
        )
