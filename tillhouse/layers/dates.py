"""The reporting calendar and date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from tillhouse.functions.keys import date_key, date_key_of


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, date_column: str) -> Column:
        return col(date_column).between(self.first, self.last)

    def holds_key(self, key_column: str = "date_key") -> Column:
        return col(key_column).between(date_key_of(self.first), date_key_of(self.last))


CALENDAR = Period(date(2020, 1, 1), date(2030, 12, 31))


def build_date_dimension(spark: SparkSession, period: Period = CALENDAR) -> DataFrame:
    """Build one row per day, with English month and day names, ISO weeks, and weekdays numbered from Sunday = 1."""
    offsets_df = spark.range(period.days, numPartitions=1)
    dates_df = offsets_df.select(
        date_add(lit(period.first), col("id").cast("int")).alias("full_date")
    )
    return dates_df.select(
        date_key("full_date").alias("date_key"), "full_date"
    ).selectExpr(
        "*",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "weekofyear(full_date) AS week_of_year",
        "day(full_date) AS day_of_month",
        "dayofweek(full_date) AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
    )
