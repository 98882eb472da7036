"""Audits that reconcile warehouse totals with each other and with Gold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tillhouse.functions.money import from_cents, to_cents
from tillhouse.warehouse.publish import VIEWS, Publication


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def view_totals(database: Publication) -> DataFrame:
    """Return row, order and revenue totals for each reporting view, as a sanity check after publishing."""
    totals = (
        database.read(name).agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            _sum_or_zero(orders_col).alias("order_count"),
            from_cents(_sum_or_zero(to_cents(col(revenue_col)))).alias("revenue"),
        )
        for name, (orders_col, revenue_col) in VIEWS.items()
    )
    return reduce(DataFrame.union, totals)


def compare_gold_to_marts(
    gold_facts: DataFrame, raw: DataFrame, mart_facts: DataFrame
) -> DataFrame:
    """Reconcile orders and revenue between Gold and marts built from the same Bronze data, by Gold date and outcome.

    An order is `rejected` by the raw load, dropped for a `missing_id`, or `repeated` in the mart; otherwise its
    outcome is `amount_differs` or `same`. The three tables are unioned and aggregated by order ID, so partial
    aggregation reduces a heavily duplicated order to one row per task.
    """
    cents = to_cents(col("total_amount"))
    one = lit(1)
    sources = [
        gold_facts.select("order_id", "date_key", cents.alias("gold_cents")),
        raw.select("order_id", one.alias("raw_rows")),
        mart_facts.select(
            "order_id", one.alias("mart_rows"), cents.alias("mart_cents")
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("gold_cents", "raw_rows", "mart_rows", "mart_cents")
    )
    orders = combined.groupBy("order_id").agg(
        F.max("date_key").alias("date_key"), *sum_exprs
    )
    outcome = (
        when(isnull("raw_rows"), "rejected")
        .when(isnull("mart_rows"), "missing_id")
        .when(col("mart_rows") > 1, "repeated")
        .when(col("mart_cents") == col("gold_cents"), "same")
        .otherwise("amount_differs")
    )
    return orders.groupBy("date_key", outcome.alias("outcome")).agg(
        count("*").alias("order_count"),
        _sum_or_zero("mart_rows").alias("mart_rows"),
        from_cents(_sum_or_zero("gold_cents")).alias("gold_revenue"),
        from_cents(_sum_or_zero("mart_cents")).alias("mart_revenue"),
    )
