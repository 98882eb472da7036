"""CLI command handlers. Each function's docstring is used as the command's help text.

A handler returns a DataFrame to display, a value to print, or a boolean indicating whether validation passed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.cli.context import Context
from tillhouse.cli.reports import REPORTS
from tillhouse.functions.times import utc_now
from tillhouse.jobs.medallion import build_silver, correct_layers, run_all_layers
from tillhouse.jobs.reconcile import reconcile_marts
from tillhouse.jobs.refresh import RefreshRun, build_refresh_stages
from tillhouse.layers import compaction
from tillhouse.layers.dead_letters import replay_dead_letters
from tillhouse.layers.gold import build_gold, refresh_daily_revenue
from tillhouse.layers.products import build_scd2_history
from tillhouse.layers.silver import MergeReport
from tillhouse.plans.catalog import discover_plans
from tillhouse.quality.checks import load_suite
from tillhouse.quality.gate import run_quality_gate
from tillhouse.reports import views
from tillhouse.sources import landing
from tillhouse.streaming import monitors, sales, stores
from tillhouse.streaming.ingest import start_bronze_ingest, start_stage_ingest
from tillhouse.streaming.runner import TopicJob
from tillhouse.warehouse import files, stage
from tillhouse.warehouse.marts import build_marts, run_model_tests
from tillhouse.warehouse.publish import Publication
from tillhouse.warehouse.tables import REFERENCE_TABLE_SCHEMAS, Warehouse

# A batch that started before midnight may keep writing to that day's partition for this long.
MAX_BATCH_DURATION = timedelta(hours=6)

TOPIC_JOBS: dict[str, Callable[[Context], TopicJob]] = {
    "silver": lambda run: sales.LiveSilver(run.lake),
    "hourly-revenue": lambda run: sales.HourlyRevenue(run.lake),
    "hourly-close": lambda run: sales.HourlyClose(run.lake),
    "trailing-volume": lambda run: sales.SlidingWindowVolume(run.lake),
    "health": lambda run: monitors.IngestHealthMonitor(run.lake),
    "price-check": lambda run: monitors.PriceMismatchMonitor(
        run.lake, run.lake.dim_product.read()
    ),
    "store-activity": lambda run: monitors.StoreActivityMonitor(run.lake),
    "stores": lambda run: stores.LiveStores(run.lake, run.listed("stores")),
}


def ingest(run: Context) -> None:
    """Stream the topic into Bronze and its dead-letter table."""
    start_bronze_ingest(
        run.messages(), run.lake, run.trigger_interval(), run.options.extra_field
    ).awaitTermination()


def stream(run: Context) -> DataFrame:
    """Run a streaming job that updates a live table from the topic."""
    job = TOPIC_JOBS[run.options.job](run)
    job.start(run.messages(), run.trigger_interval()).awaitTermination()
    return job.read()


def compact(run: Context) -> dict[str, list[str]]:
    """Compact small files in closed Bronze date partitions. Safe to run during ingestion."""
    cutoff_date = (utc_now() - MAX_BATCH_DURATION).date()
    return {
        "compacted_days": list(
            map(
                str,
                compaction.compact(run.lake.bronze, cutoff_date, "ingestion_timestamp"),
            )
        )
    }


def recover_sales(run: Context) -> DataFrame:
    """Replay dead letters missing only an order ID into Bronze, and count the outcomes. Stop ingestion first."""
    return replay_dead_letters(run.lake).groupBy("outcome").count()


def silver(run: Context) -> MergeReport:
    """Merge orders ingested since the last run (or the --since timestamp) into Silver and the product dimension."""
    return build_silver(
        run.lake, run.options.run_date, run.bronze() if run.options.since else None
    )


def gold(run: Context) -> dict[str, int]:
    """Update the fact table and the store and date dimensions from Silver."""
    return build_gold(run.lake)


def correct(run: Context) -> dict[str, int]:
    """Update amended orders to their latest version in Silver and all downstream tables."""
    return correct_layers(run.bronze(), run.lake, run.options.run_date)


def product_history(run: Context) -> dict[str, int]:
    """Backfill the full SCD Type 2 product history from Silver."""
    return {
        "versions": run.lake.product_history.replace(build_scd2_history(run.silver()))
    }


def daily_revenue(run: Context) -> dict[str, int]:
    """Refresh the daily revenue table for dates with added or removed orders."""
    return {"refreshed_days": refresh_daily_revenue(run.lake)}


def all_layers(run: Context) -> DataFrame:
    """Process the available messages through Bronze, Silver and Gold, and show the daily revenue."""
    star = run_all_layers(
        run.messages(), run.lake, run.options.run_date, run.options.replay
    )
    return views.daily_revenue(star).orderBy(desc("full_date"))


def refresh(run: Context) -> bool:
    """Run the Silver, products, Gold, marts and test stages in order; reuse a --run-name to resume that run."""
    options = run.options
    stages = build_refresh_stages(
        run.lake, run.warehouse.raw.read(), run.warehouse, run.quality, options.run_date
    )
    return (
        RefreshRun(run.lake, options.run_name, options.retry_delay).execute(
            stages, options.stop_after
        )
        != "failed"
    )


def gate(run: Context) -> bool:
    """Run data quality checks on Bronze, Silver, Gold and daily volume; fail if any check fails."""
    options, lake = run.options, run.lake
    overrides = load_suite(options.suite) if options.suite else None
    layers = (
        table.read().drop(*table.absent_columns())
        for table in (lake.bronze, lake.silver, lake.fact_sales)
    )
    result = run_quality_gate(
        *layers, run.quality, options.run_name, options.run_date, overrides
    )
    result.show()
    return result.first().gate_passed


def quarantine(run: Context) -> DataFrame:
    """Record Silver orders that fail a quality check in the quarantine table."""
    return run.quality.hold_back(run.silver())


def load_stage(run: Context) -> dict[str, int]:
    """Load the staged Parquet files that are not yet in the raw table."""
    new_records = landing.read_stage(
        run.spark, run.options.folder, run.warehouse.deliveries.read()
    )
    return stage.load_records(new_records, run.warehouse)


def follow_stage(run: Context) -> DataFrame:
    """Load staged Parquet files as they land."""
    records = landing.stream_stage(run.spark, run.options.folder)
    start_stage_ingest(
        records, run.warehouse, run.trigger_interval()
    ).awaitTermination()
    return stage.get_load_history(run.warehouse)


def load_exports(run: Context) -> dict[str, int]:
    """Load JSON export files, each containing an array of sales."""
    new_exports = landing.read_exports(
        run.spark, run.options.folder, run.warehouse.export_deliveries.read()
    )
    return files.load_exports(new_exports, run.warehouse)


def load_list(run: Context) -> dict[str, int]:
    """Overwrite the product or store reference table from CSV files."""
    records = landing.read_csv_records(
        run.spark, run.options.folder, REFERENCE_TABLE_SCHEMAS[run.options.list]
    )
    return files.load_reference_table(records, run.options.list, run.warehouse)


def marts(run: Context) -> dict[str, int]:
    """Rebuild the marts from the raw table."""
    return build_marts(run.warehouse.raw.read(), run.warehouse, run.options.run_date)


def check_marts(run: Context) -> bool:
    """Test the raw table, staging models and marts; fail if any test fails."""
    results, passed = run_model_tests(
        run.warehouse.raw.read(), run.warehouse, run.quality, run.options.run_name
    )
    results.where("NOT success").show(truncate=False)
    return passed


def compare_marts(run: Context) -> DataFrame:
    """Load Bronze into a scratch warehouse and reconcile its daily revenue with Gold."""
    scratch_warehouse = Warehouse(run.spark, run.lake.path("trial_warehouse"))
    return reconcile_marts(
        run.lake.bronze.read(), run.lake.fact_sales.read(), scratch_warehouse
    ).orderBy("date_key", "outcome")


def publish(run: Context) -> dict[str, int]:
    """Publish the Gold star schema (changed dates only) and its six views to a Spark catalog database."""
    database = run.options.database
    return Publication(run.spark, database, run.lake.path(database)).catch_up(run.lake)


def report(run: Context) -> DataFrame:
    """Compute a view, analysis, dashboard panel, audit, estimate or model from the stored tables."""
    return REPORTS[run.options.report](run)


def sql(run: Context) -> DataFrame:
    """Run SQL against the stored star schema and its six views."""
    star = run.star()
    views.register_views(star)
    return star.sql(run.options.statement, run.options.parameters)


def plan(run: Context) -> DataFrame:
    """Run a predefined plan against the table snapshot in the root directory."""
    return discover_plans()[run.options.plan](run.spark, run.options.root)
