"""Data quality checks and anomaly detection for Bronze and its downstream layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.times import month_start
from tillhouse.layers.gold import FACT_SOURCE_COLUMNS, build_fact_rows, with_fact_keys
from tillhouse.plans import snapshot
from tillhouse.plans.snapshot import RUN_DATE, bronze, silver
from tillhouse.quality import anomalies, checks, gate, profiles
from tillhouse.schemas import EVENT_SCHEMA, FACT_SALES_SCHEMA, SILVER_SCHEMA
from tillhouse.sources.scratch import materialized


def _read_bronze_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Bronze with an inferred schema, since the declared schema would mask missing columns."""
    return spark.read.parquet(snapshot.table_path(data_dir, "bronze_transactions"))


def _run_layer_suite(layer: str, rows: DataFrame) -> DataFrame:
    results = checks.run_suite(checks.load_suite(layer), {layer: rows})
    stored_df = snapshot.create_scratch_quality_store(rows.sparkSession).record(
        f"{layer}-{RUN_DATE}", results
    )
    return stored_df.select(
        "expectation", "column_name", "element_count", "unexpected_count", "success"
    )


def dq_bronze_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Bronze's row count, columns, order IDs and event types, and return the stored results."""
    return _run_layer_suite("bronze", _read_bronze_without_schema(spark, data_dir))


def dq_silver_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Silver's row count, IDs, quantities, prices and payment methods, and return the stored results."""
    return _run_layer_suite("silver", silver(spark, data_dir))


def dq_gold_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fact table's row count, keys, dates and amounts, and return the stored results."""
    return _run_layer_suite("gold", build_fact_rows(silver(spark, data_dir)))


def quality_gate_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the quality gate on Bronze, Silver, Gold and recent daily volume, returning one row per stage.

    The first stage with violations fails and blocks the later stages, whose violations are still reported.
    """
    bronze_df = _read_bronze_without_schema(spark, data_dir)
    store = snapshot.create_scratch_quality_store(spark)
    with materialized(
        silver(spark, data_dir).select(*FACT_SOURCE_COLUMNS)
    ) as orders_df:
        return gate.run_quality_gate(
            bronze_df,
            orders_df,
            build_fact_rows(orders_df),
            store,
            f"gate-{run_date}",
            run_date,
        )


def dq_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid orders for repair, returning one row per order and failed Silver check."""
    quarantine_df = snapshot.create_scratch_quality_store(spark).hold_back(
        silver(spark, data_dir)
    )
    return quarantine_df.select(
        "order_id", "expectation", "column_name", "store_id", "batch_id"
    )


def dq_daily_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Silver check's failure rate per ingestion date, to show when an issue began and if it persists."""
    orders_df = silver(spark, data_dir).withColumn(
        "ingestion_date", col("ingestion_timestamp").cast("date")
    )
    return checks.compute_failure_rates(
        orders_df, checks.load_suite("silver")["silver"], per="ingestion_date"
    )


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks and cardinality for each event column per ingestion month, to help set thresholds."""
    bronze_df = bronze(spark, data_dir).withColumn(
        "ingestion_month", month_start(col("ingestion_timestamp"))
    )
    return profiles.profile_columns(
        bronze_df, EVENT_SCHEMA.names, per="ingestion_month"
    )


def layer_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null count of each declared Silver and fact table column against its nullability."""
    orders_df = with_fact_keys(silver(spark, data_dir))
    return profiles.check_schema_conformance(
        orders_df, {"silver": SILVER_SCHEMA, "fact_sales": FACT_SALES_SCHEMA}
    )


def anomaly_daily_counts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback: int = 30,
    threshold: float = 2,
) -> DataFrame:
    """Find recent days whose sales count is more than `threshold` standard deviations from the trailing baseline."""
    return anomalies.detect_volume_anomalies(
        silver(spark, data_dir), run_date, lookback, threshold
    )


def anomaly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a store's revenue is over two standard deviations from that of its previous 30 trading days."""
    return anomalies.detect_store_revenue_anomalies(silver(spark, data_dir))


def anomaly_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's baseline daily volume, excluding outlier days so that past spikes don't mask new ones."""
    return anomalies.compute_clipped_baselines(silver(spark, data_dir))
