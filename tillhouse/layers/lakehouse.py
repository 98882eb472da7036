"""Storage locations and layouts of the Bronze, Silver and Gold tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.schemas import (
    DATE,
    DOUBLE,
    LONG,
    TIMESTAMP_NTZ,
    extend_schema,
    schema,
    field_types,
)
from tillhouse.sources.tables import TableSet

STORED_BRONZE_SCHEMA = extend_schema(schemas.BRONZE_SCHEMA, ingestion_date=DATE)
STORED_FACT_SCHEMA = extend_schema(schemas.FACT_SALES_SCHEMA, _loaded_at=TIMESTAMP_NTZ)
# Fact keys are hex-encoded hashes, which Zstandard compresses by half and Snappy cannot compress.
FACT_COMPRESSION = "zstd"
SILVER_MERGE_SCHEMA = schema(
    {"merged_at": TIMESTAMP_NTZ, "bronze_rows": LONG, "orders": LONG, "inserted": LONG}
)
DAILY_REVENUE_SCHEMA = schema(
    {
        "full_date": DATE,
        "total_orders": LONG,
        "total_revenue": DOUBLE,
        "active_stores": LONG,
        "refreshed_at": TIMESTAMP_NTZ,
    }
)


def _latest_sale_schema(*columns: str) -> StructType:
    silver_types = field_types(schemas.SILVER_SCHEMA)
    return schema(
        {
            name: silver_types[name]
            for name in (*columns, "transaction_timestamp", "order_id")
        }
    )


LATEST_PRODUCT_SALE_SCHEMA = _latest_sale_schema(
    "product_id", "product_name", "category", "unit_price"
)
LATEST_STORE_SALE_SCHEMA = _latest_sale_schema("store_id", *schemas.STORE_ATTRIBUTES)


class Lakehouse(TableSet):
    """The Bronze, Silver and Gold tables. Each is stored at `<root>/<name>` unless overridden in `paths`."""

    def __init__(
        self, spark: SparkSession, root: str, paths: Mapping[str, str] | None = None
    ):
        super().__init__(spark, root, paths)
        self.bronze = self.table(
            "bronze", STORED_BRONZE_SCHEMA, partition_by="ingestion_date"
        )
        self.dead_letter = self.table(
            "bronze_dead_letter", STORED_BRONZE_SCHEMA, partition_by="ingestion_date"
        )
        self.silver = self.table(
            "silver",
            schemas.SILVER_SCHEMA,
            key=["order_id"],
            partition_by="transaction_date",
        )
        self.silver_merges = self.table("silver_merges", SILVER_MERGE_SCHEMA)
        self.fact_sales = self.table(
            "fact_sales",
            STORED_FACT_SCHEMA,
            key=["sale_key"],
            partition_by="date_key",
            cluster_by=["store_key"],
            compression=FACT_COMPRESSION,
        )
        self.latest_product_sales = self.table(
            "latest_product_sales", LATEST_PRODUCT_SALE_SCHEMA, key=["product_id"]
        )
        self.latest_store_sales = self.table(
            "latest_store_sales", LATEST_STORE_SALE_SCHEMA, key=["store_id"]
        )
        self.dim_product = self.table("dim_product", schemas.DIM_PRODUCT_SCHEMA)
        self.dim_store = self.table("dim_store", schemas.DIM_STORE_SCHEMA)
        self.dim_date = self.table("dim_date", schemas.DIM_DATE_SCHEMA)
        self.product_history = self.table(
            "product_history", schemas.PRODUCT_HISTORY_SCHEMA
        )
        self.daily_revenue = self.table(
            "daily_revenue", DAILY_REVENUE_SCHEMA, partition_by="full_date"
        )
