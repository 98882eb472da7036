"""Build the star schema marts as a full refresh from the raw table, and run the data tests on their models."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.keys import id_key, surrogate_key
from tillhouse.layers.dates import build_date_dimension
from tillhouse.layers.gold import SALE_KEY_COLUMNS, build_fact_rows, with_store_key
from tillhouse.operators.history import open_versions
from tillhouse.quality.checks import load_suite, run_suite
from tillhouse.quality.results import QualityStore, all_passed
from tillhouse.session import run_concurrently
from tillhouse.warehouse.staging import (
    build_staging_products,
    build_staging_stores,
    build_staging_transactions,
    with_catalog_price,
)
from tillhouse.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


def build_staging_models(raw: DataFrame) -> dict[str, DataFrame]:
    """Build the three staging models, keyed by view name."""
    transactions = build_staging_transactions(raw)
    return {
        "stg_transactions": transactions,
        "stg_products": build_staging_products(transactions),
        "stg_stores": build_staging_stores(transactions),
    }


def build_sales_fact(transactions: DataFrame) -> DataFrame:
    """Build one fact row per staged transaction, without deduplicating."""
    return build_fact_rows(transactions).withColumn(
        "sale_key", surrogate_key(*SALE_KEY_COLUMNS)
    )


def build_product_dimension(products: DataFrame, run_date: date) -> DataFrame:
    """Build a dimension containing only current rows from the staged products."""
    return open_versions(
        products.withColumn("product_key", id_key("product_id")), run_date
    )


def build_marts(raw: DataFrame, warehouse: Warehouse, run_date: date) -> dict[str, int]:
    """Register the staging views, overwrite the four mart tables, and return their row counts.

    Enriched sales are exposed as the temporary view `enriched_transactions` and are not persisted.
    """
    staging = build_staging_models(raw)
    for name, model in staging.items():
        model.createOrReplaceTempView(name)

    marts = {
        "fact_sales": build_sales_fact(staging["stg_transactions"]),
        "dim_product": build_product_dimension(staging["stg_products"], run_date),
        "dim_store": with_store_key(staging["stg_stores"]),
        "dim_date": build_date_dimension(warehouse.spark),
    }
    write_tasks = {
        name: partial(warehouse.marts[name].replace, df) for name, df in marts.items()
    }
    counts = run_concurrently(warehouse.spark, **write_tasks)

    enriched = with_catalog_price(
        staging["stg_transactions"], warehouse.marts["dim_product"].read()
    )
    enriched.createOrReplaceTempView("enriched_transactions")
    log.info("Mart row counts: %s", counts)
    return counts


def run_model_tests(
    raw: DataFrame, warehouse: Warehouse, quality_store: QualityStore, run_name: str
) -> tuple[DataFrame, bool]:
    """Run all tests on the raw table, the staging models and the stored marts, and record the results.

    Return the results and whether all tests passed.
    """
    marts = {name: table.read() for name, table in warehouse.marts.items()}
    models = {"raw_transactions": raw, **build_staging_models(raw), **marts}
    results = quality_store.record(run_name, run_suite(load_suite("warehouse"), models))
    passed = all_passed(results)
    log.info("Model tests of run %s %s", run_name, "passed" if passed else "failed")
    return results, passed


def get_negative_sales(facts: DataFrame) -> DataFrame:
    """Return the sales with a negative amount, which fail the `positive_revenue` test."""
    return facts.where("total_amount < 0").select("sale_key", "total_amount")
