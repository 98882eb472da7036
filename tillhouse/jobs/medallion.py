"""The medallion pipeline: from the Kafka topic through Bronze, Silver and Gold."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.layers.gold import build_gold, correct_facts, refresh_daily_revenue
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.layers.products import refresh_products
from tillhouse.layers.silver import (
    MergeReport,
    apply_corrections,
    catch_up,
    merge_new_orders,
)
from tillhouse.reports.star import StoredStar
from tillhouse.streaming.ingest import start_bronze_ingest


def build_silver(
    lake: Lakehouse, run_date: date, bronze_df: DataFrame | None = None
) -> MergeReport:
    """Merge new orders into Silver, then update the product dimension.

    Orders are read from `bronze_df` if provided, otherwise from the rows ingested since the last run.
    """
    report = (
        catch_up(lake)
        if bronze_df is None
        else merge_new_orders(bronze_df, lake.silver)
    )
    refresh_products(lake, run_date)
    return report


def correct_layers(
    bronze_df: DataFrame, lake: Lakehouse, run_date: date
) -> dict[str, int]:
    """Upsert the latest version of each order into Silver, then update the star schema and any stored daily revenue.

    Each table is reconciled with Silver on every run, so a run interrupted between tables is completed by the next.
    """
    corrections = apply_corrections(bronze_df, lake.silver)
    rebuilt_days = correct_facts(lake)
    refresh_products(lake, run_date)
    build_gold(lake)
    if lake.daily_revenue.exists():
        refresh_daily_revenue(lake)
    return {
        "updated_orders": corrections.updated.count(),
        "inserted_orders": corrections.inserted,
        "rebuilt_fact_days": rebuilt_days,
    }


def run_all_layers(
    messages_df: DataFrame, lake: Lakehouse, run_date: date, replay: bool = False
) -> StoredStar:
    """Process the stream's available messages through all layers and return the stored star schema.

    With `replay`, rows are backdated to the time their messages were sent.
    """
    start_bronze_ingest(messages_df, lake, replay=replay).awaitTermination()
    build_silver(lake, run_date)
    build_gold(lake)
    return StoredStar.of(lake)
