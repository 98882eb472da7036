"""Reconcile warehouse and Gold revenue by running Bronze through the warehouse's transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.audits.warehouse import compare_gold_to_marts
from tillhouse.warehouse.marts import build_sales_fact
from tillhouse.warehouse.stage import load_bronze
from tillhouse.warehouse.staging import build_staging_transactions
from tillhouse.warehouse.tables import Warehouse


def reconcile_marts(
    bronze_df: DataFrame, gold_facts_df: DataFrame, scratch_warehouse: Warehouse
) -> DataFrame:
    """Overwrite the raw table and sales fact of `scratch_warehouse` from Bronze, then compare with Gold."""
    load_bronze(bronze_df, scratch_warehouse)
    raw_df = scratch_warehouse.raw.read()
    mart = scratch_warehouse.marts["fact_sales"]
    mart.replace(build_sales_fact(build_staging_transactions(raw_df)))
    return compare_gold_to_marts(gold_facts_df, raw_df, mart.read())
