"""Star schema for reports, backed by stored tables or derived on the fly from Silver.

Every report takes a `StarSchema`, so the same report code runs on either implementation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, try_divide

from tillhouse.functions.keys import date_key, id_key
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.layers.dates import CALENDAR, Period, build_date_dimension
from tillhouse.layers.gold import build_fact_rows, build_store_dimension
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.layers.products import get_latest_versions
from tillhouse.layers.silver import SALE_ORDER
from tillhouse.operators.dedup import last_per_key
from tillhouse.schemas import EVENT_SCHEMA, STORE_ATTRIBUTES
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

TABLE_NAMES = ("fact_sales", "dim_product", "dim_store", "dim_date")
PRODUCT_LABELS = ("product_name", "category")


def totals() -> list[Column]:
    """Return the additive sales aggregates. The fact grain is one row per order, so `orders` is a row count."""
    return [
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("cents").alias("cents"),
    ]


def revenue() -> Column:
    """Return the revenue expression for rows aggregated with `totals`."""
    return from_cents("cents")


def average_order_value() -> Column:
    """Return the average order value expression for rows aggregated with `totals`."""
    return try_divide(revenue(), col("orders"))


@cache
def _amount_in_cents() -> Column:
    return to_cents(col("total_amount"))


def _rekey_by_product(versions_df: DataFrame) -> DataFrame:
    """Rekey the SCD Type 2 dimension by product to match the fact; its surrogate key becomes `product_version_key`."""
    return versions_df.withColumns(
        {"product_version_key": col("product_key"), "product_key": id_key("product_id")}
    )


class StarSchema(ABC):
    """The sales fact table and its three dimensions."""

    fact_sales: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_date: DataFrame

    @abstractmethod
    def sales(self) -> DataFrame:
        """Return all sales with `store_key`, `date_key` and the amount in `cents`."""

    @abstractmethod
    def store_totals(
        self, period: Period | None = None, per: Sequence[str] = ()
    ) -> DataFrame:
        """Return `totals` and current attributes per store.

        If `period` is given, filter to it and also group by the date columns in `per`.
        """

    @abstractmethod
    def product_totals(self, period: Period | None = None) -> DataFrame:
        """Return `totals` and the current name and category per product, optionally filtered to `period`."""

    def calendar(self, period: Period = CALENDAR) -> DataFrame:
        """Return the date dimension for `period`. Safe to broadcast: one small row per day at any sales volume."""
        return broadcast(self.dim_date.where(period.holds_key()))

    def dated_sales(self, period: Period = CALENDAR) -> DataFrame:
        """Return sales in `period` joined to the date dimension. Other fact partitions are pruned."""
        return (
            self.sales()
            .where(period.holds_key())
            .join(self.calendar(period), "date_key")
        )

    def register(self) -> None:
        """Register the tables as temp views under `TABLE_NAMES`. Dates are broadcast to avoid shuffling sales."""
        for name, df in zip(
            TABLE_NAMES,
            (self.fact_sales, self.dim_product, self.dim_store, self.calendar()),
        ):
            df.createOrReplaceTempView(name)

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run SQL against the tables. `:name` markers are bound to `parameters`, never interpolated."""
        self.register()
        return self.dim_date.sparkSession.sql(statement, args=dict(parameters or {}))


@dataclass(frozen=True)
class StoredStar(StarSchema):
    """A star schema with materialized dimension tables.

    Sales are pre-aggregated by key before joining the store or product dimension. The join then sees one
    row per key and period regardless of skew, and Spark picks the join strategy from measured sizes.
    """

    fact_sales: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_date: DataFrame

    @classmethod
    def of(cls, lakehouse: Lakehouse) -> StoredStar:
        """Build a star schema from the current Gold tables."""
        products_df = _rekey_by_product(lakehouse.dim_product.read())
        return cls(
            lakehouse.fact_sales.read(),
            products_df,
            lakehouse.dim_store.read(),
            lakehouse.dim_date.read(),
        )

    def sales(self) -> DataFrame:
        return self.fact_sales.withColumn("cents", _amount_in_cents())

    def store_totals(
        self, period: Period | None = None, per: Sequence[str] = ()
    ) -> DataFrame:
        sales_df = self.dated_sales(period) if period else self.sales()
        return (
            sales_df.groupBy("store_key", *per)
            .agg(*totals())
            .join(self.dim_store, "store_key")
        )

    def product_totals(self, period: Period | None = None) -> DataFrame:
        """Return product totals, deduplicating the dimension in case a product wrongly has several current rows."""
        sales_df = self.dated_sales(period) if period else self.sales()
        current_df = self.dim_product.where("is_current")
        products_df = last_per_key(
            current_df, ["product_key"], ["effective_from", *PRODUCT_LABELS]
        )
        joined_df = (
            sales_df.groupBy("product_key")
            .agg(*totals())
            .join(products_df, "product_key")
        )
        return joined_df.select(
            "product_id", *PRODUCT_LABELS, "orders", "units", "cents"
        )


class DerivedStar(StarSchema):
    """A star schema derived from `silver` without being materialized.

    Deriving a dimension and the fact separately would compute `silver` twice, so store and product totals
    select the latest attributes in the same aggregation that sums the sales.
    """

    # Silver columns required to build the star schema.
    SOURCE_COLUMNS = tuple(
        name
        for name in (*EVENT_SCHEMA.names, "transaction_date")
        if name != "event_type"
    )

    def __init__(self, silver: DataFrame, run_date: date):
        self._silver = silver
        self._run_date = run_date

    @cached_property
    def fact_sales(self) -> DataFrame:
        return build_fact_rows(self._silver)

    @cached_property
    def dim_product(self) -> DataFrame:
        return _rekey_by_product(get_latest_versions(self._silver, self._run_date))

    @cached_property
    def dim_store(self) -> DataFrame:
        return build_store_dimension(self._silver)

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_date_dimension(self._silver.sparkSession)

    def with_stored_dimensions(self) -> StoredStar:
        """Return this star schema with materialized dimensions, for SQL that joins the unaggregated fact.

        Spark only broadcasts a dimension or applies skew join optimization if the dimension is materialized.
        """
        dimensions = run_concurrently(
            self._silver.sparkSession,
            dim_product=lambda: materialize(self.dim_product),
            dim_store=lambda: materialize(self.dim_store),
        )
        return StoredStar(
            self.fact_sales,
            dimensions["dim_product"],
            dimensions["dim_store"],
            self.dim_date,
        )

    def sales(self) -> DataFrame:
        """Return all sales, using `store_id` as `store_key` to avoid computing a hash per row."""
        return self._silver.withColumns(
            {
                "store_key": col("store_id"),
                "date_key": date_key("transaction_date"),
                "cents": _amount_in_cents(),
            }
        )

    def store_totals(
        self, period: Period | None = None, per: Sequence[str] = ()
    ) -> DataFrame:
        return self._totals_with_latest("store_id", STORE_ATTRIBUTES, period, per)

    def product_totals(self, period: Period | None = None) -> DataFrame:
        return self._totals_with_latest("product_id", PRODUCT_LABELS, period)

    def _totals_with_latest(
        self,
        key: str,
        attributes: Sequence[str],
        period: Period | None,
        per: Sequence[str] = (),
    ) -> DataFrame:
        sales_df = self.sales().where(col(key).isNotNull())
        agg_exprs = [*totals(), F.max(struct(*SALE_ORDER, *attributes)).alias("latest")]
        if period is None:
            totals_df = sales_df.groupBy(key).agg(*agg_exprs)
        else:
            # Sales outside the period form one extra group per key, which may contain the key's latest sale.
            totals_df = (
                sales_df.join(self.calendar(period), "date_key", "left")
                .groupBy(key, col("full_date").isNotNull().alias("in_period"), *per)
                .agg(*agg_exprs)
                .withColumn("latest", F.max("latest").over(Window.partitionBy(key)))
                .where("in_period")
            )
        return totals_df.select(
            key,
            *(f"latest.{name}" for name in attributes),
            *per,
            "orders",
            "units",
            "cents",
        )
