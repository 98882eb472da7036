"""Z-score anomaly detection for daily sales volume and revenue."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnotnull, size, when

from tillhouse.functions.money import from_cents, to_cents
from tillhouse.layers.dates import CALENDAR
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.operators.deviations import Baseline, clip_outliers, trailing_sums

# Number of days before the run date to score, in addition to those read only for the baseline.
RECENT_DAYS = 10
CRITICAL_DEVIATIONS = 3


def _score_against_baseline(
    daily_totals: DataFrame,
    metric_col: str,
    window: WindowSpec,
    lookback: int,
    threshold: float,
) -> DataFrame:
    """Score each day that has `lookback` preceding days, skipping those whose baseline has zero variance."""
    value = col(metric_col)
    baseline = Baseline(col("_sums"))
    with_baseline = daily_totals.withColumn(
        "_sums", trailing_sums(value, window, lookback)
    )
    return with_baseline.where((baseline.size == lookback) & baseline.varies).select(
        *daily_totals.columns,
        baseline.mean.alias("mean"),
        baseline.std.alias("std"),
        baseline.z_score(value).alias("z_score"),
        when(value > baseline.mean, "spike").otherwise("drop").alias("direction"),
        when(baseline.is_beyond(value, CRITICAL_DEVIATIONS), "CRITICAL")
        .otherwise("WARNING")
        .alias("severity"),
        baseline.is_beyond(value, threshold).alias("is_anomaly"),
    )


def score_recent_days(
    silver: DataFrame, run_date: date, lookback: int = 30, threshold: float = 2
) -> DataFrame:
    """Score each recent day's transaction count against the preceding `lookback` sales days.

    The window is unpartitioned, but its input is only one row per date.
    """
    recent_sales = silver.where(
        col("transaction_date") >= run_date - timedelta(lookback + RECENT_DAYS)
    )
    daily_counts = recent_sales.groupBy(col("transaction_date").alias("sale_date")).agg(
        count("*").alias("txn_count")
    )
    return _score_against_baseline(
        daily_counts, "txn_count", Window.orderBy("sale_date"), lookback, threshold
    )


def detect_volume_anomalies(
    silver: DataFrame, run_date: date, lookback: int = 30, threshold: float = 2
) -> DataFrame:
    """Return the recent days whose volume is more than `threshold` standard deviations from their baseline."""
    anomalies = (
        score_recent_days(silver, run_date, lookback, threshold)
        .where("is_anomaly")
        .drop("is_anomaly")
    )
    return anomalies.withColumns(
        {name: F.round(name, 2) for name in ("mean", "std", "z_score")}
    )


def _aggregate_by_store_day(silver: DataFrame) -> DataFrame:
    """Aggregate orders and revenue to at most one row per store and calendar day, regardless of volume."""
    return (
        silver.where(isnotnull("store_id") & CALENDAR.holds("transaction_date"))
        .groupBy("store_id", col("transaction_date").alias("sale_date"))
        .agg(
            count("*").alias("orders"),
            F.sum(to_cents(col("total_amount"))).alias("cents"),
        )
    )


def detect_store_revenue_anomalies(
    silver: DataFrame, lookback: int = 30, threshold: float = 2
) -> DataFrame:
    """Return the days on which a store's revenue is an outlier relative to its own previous trading days."""
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    scores = _score_against_baseline(
        _aggregate_by_store_day(silver), "cents", store_window, lookback, threshold
    )
    return scores.where("is_anomaly").select(
        "store_id",
        "sale_date",
        from_cents("cents").alias("revenue"),
        from_cents("mean").alias("mean"),
        from_cents("std").alias("std"),
        "z_score",
        "direction",
        "severity",
    )


def compute_clipped_baselines(silver: DataFrame, threshold: float = 3) -> DataFrame:
    """Compute each store's baseline daily volume by sigma clipping until no outlier days remain.

    Each store's array holds at most one count per calendar day, so it stays small at any sales volume, and
    the iterations need no additional Spark jobs.
    """
    store_counts = (
        _aggregate_by_store_day(silver)
        .groupBy("store_id")
        .agg(collect_list("orders").alias("days"))
    )
    baseline = Baseline(col("clipped.sums"))
    return with_column_no_pushdown(
        store_counts, "clipped", clip_outliers(col("days"), threshold)
    ).select(
        "store_id",
        size("days").cast("long").alias("day_count"),
        baseline.size.alias("kept_days"),
        col("clipped.passes").alias("rounds"),
        baseline.mean.alias("mean"),
        baseline.std.alias("std"),
    )
