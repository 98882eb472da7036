"""Snapshot table access and the snapshot's as-of timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.layers.silver import silver_orders
from tillhouse.quality.results import QualityStore
from tillhouse.reports.star import DerivedStar
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.topic import read_parquet_stream
from tillhouse.warehouse.tables import Warehouse

NOW = datetime(2024, 4, 10, 16)
RUN_DATE = NOW.date()

# Each table is a file or directory named `<table>.parquet`.
TABLE_SCHEMAS = {
    "topic_messages": schemas.TOPIC_MESSAGE_SCHEMA,
    "bronze_transactions": schemas.BRONZE_SCHEMA,
    "silver_loaded": schemas.SILVER_SCHEMA,
    "product_versions": schemas.DIM_PRODUCT_SCHEMA,
    "raw_transactions": schemas.RAW_TRANSACTIONS_SCHEMA,
    "stage_records": schemas.STAGE_RECORD_SCHEMA,
    "export_files": schemas.EXPORT_FILE_SCHEMA,
    "csv_lines": schemas.CSV_LINE_SCHEMA,
    "product_catalog": schemas.PRODUCT_LIST_SCHEMA,
    "store_directory": schemas.STORE_LIST_SCHEMA,
}

# Number of files per cluster core in each streaming micro-batch.
FILES_PER_CORE = 8


def table_path(data_dir: str, table: str) -> str:
    """Return the snapshot path of a table listed in `TABLE_SCHEMAS`."""
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a snapshot table with its declared schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_stream(
    spark: SparkSession, data_dir: str, table: str = "topic_messages"
) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` as a streaming DataFrame."""
    files_per_batch = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    return read_parquet_stream(
        spark, table_path(data_dir, table), TABLE_SCHEMAS[table], files_per_batch
    )


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot's Bronze rows, including duplicates."""
    return read(spark, data_dir, "bronze_transactions")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Silver orders on the fly from the snapshot's Bronze table."""
    return silver_orders(bronze(spark, data_dir))


def star(spark: SparkSession, data_dir: str) -> DerivedStar:
    """Derive the star schema on the fly from the orders in the snapshot's Bronze table."""
    return DerivedStar(silver(spark, data_dir), RUN_DATE)


def create_scratch_lakehouse(spark: SparkSession, **path_overrides: str) -> Lakehouse:
    """Create an empty lakehouse in scratch space; `path_overrides` points individual tables at existing data."""
    return Lakehouse(spark, create_scratch_folder(spark, "lakehouse"), path_overrides)


def create_lakehouse_with_silver(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse backed by the snapshot's Bronze table, with Silver preloaded with orders from earlier runs."""
    lake = create_scratch_lakehouse(
        spark, bronze=table_path(data_dir, "bronze_transactions")
    )
    lake.silver.append(read(spark, data_dir, "silver_loaded"))
    return lake


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_scratch_quality_store(spark: SparkSession) -> QualityStore:
    """Create an empty store for data quality results in scratch space."""
    return QualityStore(spark, create_scratch_folder(spark, "quality"))


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as the temporary view `name` and return it."""
    df.createOrReplaceTempView(name)
    return df
