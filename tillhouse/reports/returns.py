"""Returns and exchanges. The fact table doesn't distinguish them from purchases, so this report reads Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from tillhouse.functions.money import from_cents, sum_if, to_cents
from tillhouse.functions.times import month_start
from tillhouse.layers.dates import CALENDAR


def return_rates(silver: DataFrame) -> DataFrame:
    """Compute purchases, returns, exchanges, returns per purchase and returned value by category and month.

    Some point-of-sale terminals send returns with a positive amount, which the revenue reports count as sales.
    `counted_as_revenue` is the portion of the returned value affected by this.
    """
    is_purchase, is_return, is_exchange = (
        col("event_type") == event_type
        for event_type in ("purchase", "return", "exchange")
    )
    cents = to_cents(col("total_amount"))
    return (
        silver.where(CALENDAR.holds("transaction_date"))
        .groupBy("category", month_start(col("transaction_date")).alias("sale_month"))
        .agg(
            count_if(is_purchase).alias("purchases"),
            count_if(is_return).alias("returns"),
            count_if(is_exchange).alias("exchanges"),
            try_divide(count_if(is_return), count_if(is_purchase)).alias("return_rate"),
            from_cents(sum_if(is_return, F.abs(cents))).alias("returned_value"),
            from_cents(sum_if(is_return & (cents > 0), cents)).alias(
                "counted_as_revenue"
            ),
        )
    )
