"""Publish the Gold star schema and its reporting views to the Spark catalog for SQL users.

The views are not materialized, so they reflect the current table contents and time. Other applications can
see the database only if they share a persistent catalog, such as a Hive metastore, with the publisher.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from tillhouse.functions.times import timestamp_literal, utc_now
from tillhouse.layers.gold import with_load_time
from tillhouse.layers.lakehouse import FACT_COMPRESSION, STORED_FACT_SCHEMA, Lakehouse
from tillhouse.reports.star import TABLE_NAMES, StarSchema, StoredStar
from tillhouse.schemas import (
    DIM_DATE_SCHEMA,
    DIM_PRODUCT_SCHEMA,
    DIM_STORE_SCHEMA,
    FACT_KEYS,
    TEXT,
    TIMESTAMP_NTZ,
    extend_schema,
    schema,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.increments import increment
from tillhouse.sources.tables import TableSet
from tillhouse.warehouse.tables import FACT_LAYOUT

REJECTED_SALES_TABLE = "fact_sales_rejected"
REPORT_CLOCK_TABLE = "report_clock"
# Maps each reporting view to its order count and revenue columns.
VIEWS = {
    "v_daily_revenue": ("total_orders", "total_revenue"),
    "v_top_products": ("total_orders", "total_revenue"),
    "v_store_performance": ("total_orders", "total_revenue"),
    "v_revenue_by_region_month": ("total_orders", "total_revenue"),
    "v_payment_analysis": ("order_count", "total_revenue"),
    "v_recent_transactions": ("transaction_count", "hourly_revenue"),
}


class Publication(TableSet):
    """A catalog database whose tables are stored under `location`."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        super().__init__(spark, location)
        self._database = "`" + database.replace("`", "``") + "`"
        product_schema = extend_schema(DIM_PRODUCT_SCHEMA, product_version_key=TEXT)
        store_schema = DIM_STORE_SCHEMA
        table_specs = {
            "fact_sales": (
                STORED_FACT_SCHEMA,
                {**FACT_LAYOUT, "compression": FACT_COMPRESSION},
            ),
            REJECTED_SALES_TABLE: (STORED_FACT_SCHEMA, {"partition_by": "date_key"}),
            "dim_product": (
                extend_schema(product_schema, _loaded_at=TIMESTAMP_NTZ),
                {"key": ["product_key"], "cluster_by": ["category", "is_current"]},
            ),
            "dim_store": (
                extend_schema(store_schema, _loaded_at=TIMESTAMP_NTZ),
                {"key": ["store_key"], "cluster_by": ["region"]},
            ),
            "dim_date": (DIM_DATE_SCHEMA, {}),
            REPORT_CLOCK_TABLE: (schema({"stopped_at": TIMESTAMP_NTZ}), {}),
        }
        self.tables = {
            name: self.table(name, table_schema, **options)
            for name, (table_schema, options) in table_specs.items()
        }

    def read(self, name: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(f"{self._database}.{name}")

    def star(self) -> StoredStar:
        return StoredStar(*map(self.read, TABLE_NAMES))

    def publish(
        self, star: StarSchema, date_keys: Sequence[int | None] | None = None
    ) -> dict[str, int]:
        """Overwrite the dimensions and the sales partitions for `date_keys` (all if None); return rows written per table.

        Sales with a null key go to `fact_sales_rejected`. Each date partition is written in full so that its
        files hold disjoint store ranges, and it keeps its old rows until the new ones are fully written.
        """
        loaded_at, tables = utc_now(), self.tables
        facts = with_load_time(star.fact_sales, loaded_at)
        if date_keys is not None:
            facts = facts.where(
                coalesce(
                    col("date_key").isin(list(date_keys)),
                    isnull("date_key") & (None in date_keys),
                )
            )
        has_all_keys = expr(" AND ".join(f"{name} IS NOT NULL" for name in FACT_KEYS))
        # Write dimensions first so that a published sale never references a missing store or product.
        counts = run_concurrently(
            self.spark,
            dim_product=lambda: tables["dim_product"].replace(
                with_load_time(star.dim_product, loaded_at)
            ),
            dim_store=lambda: tables["dim_store"].replace(
                with_load_time(star.dim_store, loaded_at)
            ),
            dim_date=lambda: tables["dim_date"].replace(star.dim_date),
            fact_sales_rejected=lambda: tables[REJECTED_SALES_TABLE].replace(
                facts.where(~has_all_keys), date_keys
            ),
        )
        self._register(*counts)
        counts["fact_sales"] = tables["fact_sales"].replace(
            facts.where(has_all_keys), date_keys
        )
        self._register("fact_sales")
        self._define_views()
        return counts

    def catch_up(self, lakehouse: Lakehouse) -> dict[str, int]:
        """Publish the Gold fact partitions that have changed since the last successful incremental publish."""
        with increment(lakehouse.fact_sales, self.tables["fact_sales"]) as changes:
            return self.publish(StoredStar.of(lakehouse), changes.partitions())

    def set_clock(self, as_of: datetime | None) -> None:
        """Pin the views' current time to `as_of`, e.g. to report on a past date. None restores the system clock."""
        self.tables[REPORT_CLOCK_TABLE].replace(
            self.spark.range(1).select(
                lit(as_of and timestamp_literal(as_of)).alias("stopped_at")
            )
        )
        self._register(REPORT_CLOCK_TABLE)

    def _register(self, *table_names: str) -> None:
        """Create the database and tables if missing, and refresh catalog metadata to pick up new files."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION :path",
            {"path": self.root},
        )
        for name in table_names:
            table = self.tables[name]
            qualified_name = f"{self._database}.{name}"
            partition_clause = (
                f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
            )
            table_ddl = f"{qualified_name} ({table.schema.toNullable().toDDL()}) USING parquet {partition_clause}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_ddl} LOCATION :path",
                {"path": table.folder.full_path},
            )
            if table.partition_by:
                self.spark.catalog.recoverPartitions(qualified_name)
            self.spark.catalog.refreshTable(qualified_name)

    def _define_views(self) -> None:
        if not self.tables[REPORT_CLOCK_TABLE].exists():
            self.set_clock(None)
        self._register(REPORT_CLOCK_TABLE)
        for name in ("sales_in_cents", *VIEWS):
            view_sql = (files(__package__) / "views" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self._database}.{name} AS\n{view_sql.format(db=self._database)}"
            )
