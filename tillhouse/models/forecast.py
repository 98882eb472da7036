"""Daily revenue forecasts per store, using a linear trend and weekly seasonality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    lit,
    sequence,
    zeroifnull,
)

from tillhouse.functions.money import from_cents, sum_if, to_cents
from tillhouse.layers.dates import Period
from tillhouse.sources.scratch import materialize

DAYS_PER_WEEK = 7


def forecast_store_revenue(
    silver: DataFrame, history: Period, horizon_days: int = 14
) -> DataFrame:
    """Fit per-weekday intercepts and a linear trend by least squares, and extrapolate past `history`.

    Days without orders count as 0, so all stores share one design matrix and the fit has a closed form:
    the slope regresses revenue on each day's offset from the mean date of its weekday. This needs eight
    sums per store, computed in a single aggregation over the orders.
    """
    if history.days <= DAYS_PER_WEEK:
        raise ValueError("a trend needs more than one week of history")

    # Days are indexed from the start of the history. Offsets are doubled so that they stay integers.
    days_by_weekday = [
        range(start, history.days, DAYS_PER_WEEK) for start in range(DAYS_PER_WEEK)
    ]
    doubled_midpoints = [days[0] + days[-1] for days in days_by_weekday]
    sum_of_squares = sum(
        (2 * i - doubled_midpoints[i % DAYS_PER_WEEK]) ** 2 for i in range(history.days)
    )

    day, cents = col("day"), col("cents")
    weekday = day % DAYS_PER_WEEK
    doubled_offset = 2 * day - lit(doubled_midpoints)[weekday]
    coefficients = (
        silver.where(isnotnull("store_id") & history.holds("transaction_date"))
        .withColumn("day", datediff("transaction_date", lit(history.first)))
        .withColumn("cents", to_cents(col("total_amount")))
        .groupBy("store_id")
        .agg(
            array(
                *(
                    sum_if(weekday == days[0], cents) / len(days)
                    for days in days_by_weekday
                )
            ).alias("levels"),
            (F.sum(cents * doubled_offset) / sum_of_squares * 2).alias("slope"),
        )
    )

    forecast_days = sequence(lit(history.days), lit(history.days + horizon_days - 1))
    return coefficients.withColumn("day", explode(forecast_days)).select(
        "store_id",
        date_add(lit(history.first), day).alias("forecast_date"),
        from_cents(col("levels")[weekday] + col("slope") * doubled_offset / 2).alias(
            "forecast_revenue"
        ),
        from_cents("slope").alias("daily_trend"),
    )


def backtest(silver: DataFrame, history: Period, horizon_days: int = 14) -> DataFrame:
    """Hold out the last `horizon_days` of `history`, forecast them from the earlier days, and evaluate per store.

    `mean_error` is the daily mean absolute error. `bias` is the mean signed error, positive when over-forecasting.
    """
    daily_revenue = materialize(
        silver.where(history.holds("transaction_date"))
        .groupBy("store_id", "transaction_date")
        .agg(from_cents(F.sum(to_cents(col("total_amount")))).alias("total_amount"))
    )
    train_range = Period(history.first, history.last - timedelta(horizon_days))
    forecast_vs_actual = forecast_store_revenue(
        daily_revenue, train_range, horizon_days
    ).join(
        daily_revenue.withColumnRenamed("transaction_date", "forecast_date"),
        ["store_id", "forecast_date"],
        "left",
    )
    actual = zeroifnull("total_amount")
    error = col("forecast_revenue") - actual
    return forecast_vs_actual.groupBy("store_id").agg(
        avg(actual).alias("mean_revenue"),
        avg(F.abs(error)).alias("mean_error"),
        avg(error).alias("bias"),
    )
